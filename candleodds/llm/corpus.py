"""Shared helpers for the corpus operators: batching texts, checkpointing and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from candleodds.functions.expressions import add_columns, aggregate
from candleodds.llm.arrays import bounded_slices
from candleodds.llm.memory import release_freed_memory
from candleodds.operators.skew import join_by_key
from candleodds.sources import scratch

TEXT = "coalesce(text, '')"
UNICODE_TEXT = f"make_valid_utf8({TEXT})"

# Identifies and orders documents even when ids are null or duplicated.
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOCUMENT_KEY = f"CAST(struct(doc_id, xxhash64(text)) AS {DOCUMENT_KEY_TYPE})"

EMPTY_SPANS = "CAST(array() AS array<struct<start: bigint, stop: bigint>>)"

# A task processes about this much text at a time, regardless of Spark's batch size.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD_BYTES = 32

# For megabyte-sized rows that are already compressed. Small row groups limit reader and writer memory use.
_PACKED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def checkpoint(df: DataFrame, packed: bool = False, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, with any Parquet ``options``, and return a scan of it.

    Upstream shuffle files are released immediately rather than at a later garbage collection.
    """
    return scratch.checkpoint(
        df, **(_PACKED_PARQUET_OPTIONS if packed else {}), **options
    )


def on_all_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input files are too small for the scan to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if scratch.is_small(df, parallelism // 2) else df


def to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to the fraction its decimal literal represents, for exact comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes``. An oversized text gets its own slice."""
    return bounded_slices(_estimate_row_bytes(texts), target_bytes)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that each holds about ``target_bytes`` in its ``text`` column.

    Data is copied only when an output batch spans several input batches.
    """
    remainder = None
    for batch in batches:
        release_freed_memory()
        output_batches = []
        if remainder is not None:
            available_bytes = (
                target_bytes - _estimate_row_bytes(remainder["text"]).sum()
            )
            split_index = (
                _estimate_row_bytes(batch["text"])
                .cumsum()
                .searchsorted(available_bytes, "right")
            )
            output_batches, batch = [
                pa.concat_batches([remainder, batch[:split_index]])
            ], batch[split_index:]
        output_batches += [
            batch[row_slice] for row_slice in text_slices(batch["text"], target_bytes)
        ]
        if output_batches:
            remainder = output_batches.pop()
            yield from output_batches
    if remainder is not None:
        yield remainder


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel``, which returns a dict of columns, to size-bounded batches. ``text`` must not be null."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(kernel(batch))
            for batch in rebatch_by_bytes(batches, target_bytes)
        ),
        schema,
    )


def wrap_rows(docs: DataFrame, **key: str) -> DataFrame:
    """Nest the document columns in a ``row`` struct to avoid name collisions, and add a computed key."""
    return docs.select(
        struct("*").alias("row"), *(expr(sql).alias(name) for name, sql in key.items())
    )


def join_results(docs: DataFrame, results: DataFrame, **key: str) -> DataFrame:
    """Left-join checkpointed ``results`` to the wrapped ``docs`` on a computed key, salting hot keys."""
    return join_by_key(wrap_rows(docs, **key), results, list(key), "row.doc_id", "left")


def unwrap_rows(joined: DataFrame, **computed: str) -> DataFrame:
    """Flatten the ``row`` struct. Each ``computed`` column replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in joined.schema["row"].dataType.names
    }
    return joined.select(
        *(
            columns | {name: expr(sql).alias(name) for name, sql in computed.items()}
        ).values()
    )


def merge_spans(spans: DataFrame, key: str, **aggregations: str) -> DataFrame:
    """Merge overlapping or adjacent half-open ``start``..``stop`` intervals per key. Each key identifies one text."""
    window_spec = f"PARTITION BY {key} ORDER BY start, stop"
    previous_max_stop = f"max(stop) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = add_columns(
        spans.distinct(), opens=f"IF(start <= {previous_max_stop}, 0, 1)"
    )
    numbered = add_columns(flagged, run=f"sum(opens) OVER ({window_spec})")
    return aggregate(
        numbered, [key, "run"], start="min(start)", stop="max(stop)", **aggregations
    ).drop("run")


def collect_spans(spans: DataFrame, key: str) -> DataFrame:
    """Collect each key's merged spans into a ``spans`` array in ascending order."""
    merged = merge_spans(spans.select(key, "start", "stop"), key)
    return aggregate(
        merged, [key], spans="sort_array(collect_list(struct(start, stop)))"
    )


def total_span_length(spans: str) -> str:
    """Return a SQL expression for the total length of an array of disjoint spans."""
    return f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"
