"""Assign documents to shards of nearly equal byte size with the largest differencing method (Karmarkar and Karp, 1982).

Identical texts form a group that stays in one shard. Each task partitions a bounded number of items.
Larger inputs are first partitioned within hash buckets, and the resulting subsets become the indivisible
items of the next level. A very large group stays nearly alone in its subset, so the last level can still
balance it against the rest. These coarse items leave the shards slightly unbalanced, so each level holds
out one task's worth of its own items and partitions them together with the shard totals in a final pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.llm.corpus import TEXT, checkpoint, join_results, unwrap_rows
from candleodds.operators.ordered import with_scans, running_count
from candleodds.operators.skew import join_by_key
from candleodds.sources.scratch import release_materialized

# Approximate number of items per shard that a single task partitions.
ITEMS_PER_SHARD = 512

# Hash collisions are harmless: the colliding texts just end up in the same shard.
_GROUP_KEY = f"xxhash64({TEXT})"
_ROW_SIZE = f"octet_length({TEXT}) + 1L"


def assign_shards(
    docs: DataFrame, shards: int, *, items_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Return a manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Slots are numbered from 0 within each
    shard, ordered by ``doc_id`` with nulls first. Ties between groups of equal size are broken by text hash,
    so the result does not depend on how the input is partitioned.

    Null text is treated as empty. Duplicate rows belong to the same group and each get a slot. A group or
    text larger than the average shard size produces an oversized shard, and the rest is balanced across the
    other shards. With fewer groups than shards, some shards stay empty. Other columns are ignored, and
    empty input produces empty output.
    """
    rows = project(
        docs,
        doc_id="bigint(doc_id)",
        size=_ROW_SIZE,
        text_crc32=f"crc32({TEXT})",
        item=_GROUP_KEY,
    )
    rows = checkpoint(add_columns(rows, row_id="monotonically_increasing_id()"))
    assignments = _assign_groups_to_shards(rows, shards, items_per_shard)
    assigned_rows = checkpoint(join_by_key(rows, assignments, ["item"], "row_id"))
    release_materialized(rows, assignments)
    numbered = with_scans(
        assigned_rows, ["shard"], ["doc_id", "item", "row_id"], slot=running_count()
    )
    return project(numbered, "doc_id", "size", "text_crc32", "shard", slot="slot - 1")


def write_shards(
    docs: DataFrame, path: str, shards: int, *, items_per_shard: int = ITEMS_PER_SHARD
) -> None:
    """Write the rows to a new Parquet directory partitioned by ``shard``, assigned as in :func:`assign_shards`.

    An existing ``shard`` column is replaced. A large shard is written by multiple tasks, each covering an ID range.
    """
    assignments = _assign_groups_to_shards(
        project(docs, item=_GROUP_KEY, size=_ROW_SIZE), shards, items_per_shard
    )
    rows = unwrap_rows(join_results(docs, assignments, item=_GROUP_KEY), shard="shard")
    ordered = rows.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)
    release_materialized(assignments)


def partition_by_differencing(sizes: Sequence[int], shards: int) -> np.ndarray:
    """Return each item's subset index under the largest differencing method. Subset 0 has the largest total.

    Every item starts as its own partition with all subsets but one empty. The two partitions with the
    largest spread are merged, pairing the largest subset of one with the smallest of the other, until
    one remains. A partition stores only its non-empty subsets, as (total, items), by descending total.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        (_, tie_break, subsets), (_, _, other_subsets) = heappop(heap), heappop(heap)
        num_empty = shards - len(subsets)
        for reverse_index, (total, items) in enumerate(other_subsets[num_empty:], 1):
            target_total, target_items = subsets[-reverse_index]
            shorter, longer = sorted((items, target_items), key=len)
            longer += shorter
            subsets[-reverse_index] = (target_total + total, longer)
        subsets = sorted(
            subsets + other_subsets[:num_empty], key=lambda subset: -subset[0]
        )
        spread = subsets[0][0] - (subsets[-1][0] if len(subsets) == shards else 0)
        heappush(heap, (-spread, tie_break, subsets))
    assignments = np.zeros(len(sizes), np.int32)
    for subset_index, (_, items) in enumerate(heap[0][2] if heap else []):
        assignments[items] = subset_index
    return assignments


def _assign_groups_to_shards(
    rows: DataFrame, shards: int, items_per_shard: int
) -> DataFrame:
    """Sum ``size`` per ``item``, assign each item a ``shard`` and checkpoint the result."""
    if shards < 1 or items_per_shard < 2:
        raise ValueError("There must be at least one shard, and two items for each.")

    items = checkpoint(aggregate(rows, ["item"], size="sum(size)"))
    num_tasks = math.ceil(items.count() / (shards * items_per_shard))
    if num_tasks <= 1:
        assignments = checkpoint(
            _partition_within_buckets(items, 1, shards).select("item", "shard")
        )
    else:
        is_held_out = f"(pmod(hash(item), {num_tasks}) = 0)"
        # Use at least items_per_shard buckets, or the last level would get needlessly few, coarse items.
        subsets = _partition_within_buckets(
            items.filter(f"NOT {is_held_out}"), max(num_tasks, items_per_shard), shards
        )
        members = checkpoint(
            project(subsets, "size", member="item", item=f"bucket * {shards} + shard")
        )
        subset_assignments = _assign_groups_to_shards(members, shards, items_per_shard)
        assigned_items = join_by_key(members, subset_assignments, ["item"], "member")
        assigned_items = checkpoint(
            project(assigned_items, "size", item="member", pile="shard")
        )
        assignments = _rebalance_shards(
            assigned_items, items.filter(is_held_out), shards
        )
        release_materialized(members, subset_assignments, assigned_items)
    release_materialized(items)
    return assignments


def _rebalance_shards(
    assigned_items: DataFrame, held_out_items: DataFrame, shards: int
) -> DataFrame:
    """Assign each ``item`` its final ``shard`` and checkpoint the result.

    Runs one differencing pass over ``held_out_items`` and the provisional shards (``pile``), each kept intact.
    """
    final_pass = checkpoint(
        _partition_within_buckets(
            union_by_name(
                held_out_items, aggregate(assigned_items, ["pile"], size="sum(size)")
            ),
            1,
            shards,
        )
    )
    reassigned = assigned_items.join(
        final_pass.filter("pile IS NOT NULL").select("pile", "shard").hint("broadcast"),
        "pile",
    )
    assignments = checkpoint(
        union_by_name(reassigned, final_pass.filter("pile IS NULL")).select(
            "item", "shard"
        )
    )
    release_materialized(final_pass)
    return assignments


def _partition_within_buckets(
    items: DataFrame, num_buckets: int, shards: int
) -> DataFrame:
    """Hash each item into a ``bucket`` and assign its ``shard`` by partitioning each bucket independently."""
    sort_keys = [(name, "ascending") for name in items.columns]

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(sort_keys)
        return bucket.append_column(
            "shard",
            pa.array(partition_by_differencing(bucket["size"].to_pylist(), shards)),
        )

    bucketed = add_columns(items, bucket=f"pmod(xxhash64(item), {num_buckets})")
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*bucketed.dtypes, ("shard", "int")]
    )
    return bucketed.groupBy("bucket").applyInArrow(partition_bucket, schema)
