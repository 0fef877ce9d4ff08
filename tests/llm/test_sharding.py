from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from candleodds.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents


def test_differencing_matches_hand_computed_partitions():
    # Differencing steps: 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2. Greedy assignment would leave an imbalance of 4.
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(partition_by_differencing(sizes, 2), sizes).tolist() == [16, 14]
    assert np.bincount(partition_by_differencing(sizes, 3), sizes).tolist() == [
        11,
        11,
        8,
    ]
    assert partition_by_differencing([3, 9], 4).tolist() == [1, 0]
    assert partition_by_differencing([], 4).tolist() == []


def test_multilevel_sharding_stays_balanced_with_large_duplicate_group(spark):
    rng = random.Random(0)
    texts = [str(i).ljust(rng.randint(5, 200)) for i in range(3_000)] + [
        "copied" * 9
    ] * 1_500
    manifest = assign_shards(
        documents(spark, list(enumerate(texts))), 4, items_per_shard=100
    ).collect()
    shard_sizes = np.bincount(
        [row.shard for row in manifest], [row.size for row in manifest]
    )
    assert shard_sizes.max() - shard_sizes.min() < 0.01 * shard_sizes.mean()
    assert len({row.shard for row in manifest if row.doc_id >= 3_000}) == 1


def test_multilevel_sharding_imbalance_is_smaller_than_shortest_text(spark):
    rng = random.Random(1)
    texts = [str(i).ljust(rng.randint(10, 200)) for i in range(4_000)] + [
        "long" * 3_000
    ]
    docs = documents(spark, list(enumerate(texts)))
    manifest = assign_shards(docs, 16, items_per_shard=16).collect()
    assert sorted(row.doc_id for row in manifest) == list(range(len(texts)))
    assert (
        np.ptp(
            np.bincount([row.shard for row in manifest], [row.size for row in manifest])
        )
        < 10
    )
    assert to_multiset(
        assign_shards(docs.repartition(3), 16, items_per_shard=16).collect()
    ) == to_multiset(manifest)


def test_edge_case_rows_get_contiguous_slots_and_are_written_to_assigned_shards(
    spark, any_size, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((doc_id, f"text {doc_id % 9}") for doc_id in range(90))]
    docs = documents(spark, rows)
    manifest = assign_shards(docs, 3).collect()
    expected = [
        (doc_id, len(data := (text or "").encode()) + 1, zlib.crc32(data))
        for doc_id, text in rows
    ]
    assert to_multiset(row[:3] for row in manifest) == to_multiset(expected)
    assert len({(row.text_crc32, row.shard) for row in manifest}) == len(
        {row.text_crc32 for row in manifest}
    )
    for shard, count in Counter(row.shard for row in manifest).items():
        assert sorted(row.slot for row in manifest if row.shard == shard) == list(
            range(count)
        )

    write_shards(docs.repartition(5), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards")).selectExpr(
        "doc_id", "crc32(coalesce(text, ''))", "shard"
    )
    assert to_multiset(written_df) == to_multiset(
        (row.doc_id, row.text_crc32, row.shard) for row in manifest
    )


@pytest.mark.parametrize("seed", range(12))
def test_differencing_matches_reference_and_meets_approximation_bound(seed):
    rng, n_shards = random.Random(seed), 2 + seed % 3
    sizes = [rng.randrange(1, 10**9) for _ in range(7)]
    partitions = [[size] + [0] * (n_shards - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, left, right = sorted(partitions, key=np.ptp)
        partitions.append(sorted(np.add(left, right[::-1]), reverse=True))
    shard_sizes = np.bincount(partition_by_differencing(sizes, n_shards), sizes)
    assert shard_sizes.tolist() == partitions[0]

    # Worst-case approximation ratio of the largest differencing method (Michiels et al., 2003).
    optimum = min(
        np.bincount(assignment, sizes).max()
        for assignment in product(range(n_shards), repeat=len(sizes))
    )
    assert optimum <= shard_sizes.max() <= optimum * (4 / 3 - 1 / (3 * n_shards))
