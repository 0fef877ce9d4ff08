"""Handle data skew by detecting groups too large for one task and splitting them for sorts and joins.

Any market, series or strategy may hold a large share of all rows. Groups are therefore counted first,
in a pass over the key columns alone. Only hot groups are split, and all others use the
standard plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, from_json, lit, size, to_json

from candleodds.functions.buckets import add_bin_index_by_bisection
from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.sources.scratch import is_small

SLICE_COLUMN = "_slice"
IS_HOT_KEY = "_hot IS NOT NULL"

# Groups with more rows than this are split into slices of about this size.
SLICE_ROWS_SETTING = "spark.candleodds.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

# Approximate cap on the slice count; beyond it, slices grow instead. Bounds everything collected or broadcast here.
MAX_SLICES_SETTING = "spark.candleodds.maxSlices"
DEFAULT_MAX_SLICES = 32_768

_SAMPLES_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to assign to a task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


class HotGroups:
    """The oversized groups of a table, their total row count (``rows``) and the number of ``slices`` they need.

    The number of hot groups is capped at the maximum slice count. Any group beyond the cap holds too small
    a share of the rows to matter and is processed without splitting.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        max_slice_rows = get_max_slice_rows(df.sparkSession)
        max_slices = int(
            df.sparkSession.conf.get(MAX_SLICES_SETTING, str(DEFAULT_MAX_SLICES))
        )
        # Wrap the keys in a struct to make the join null-safe.
        self._group = f"struct({', '.join(keys)})" if keys else None
        self.rows = 0
        if not is_small(df):
            group_sizes = aggregate(df, keys, _rows="count(*)").filter(
                f"_rows > {max_slice_rows}"
            )
            largest_groups = group_sizes.orderBy(desc("_rows")).limit(max_slices)
            hot_keys = project(
                largest_groups, "_rows", _group=self._group or "0"
            ).toArrow()
            self._found = hot_keys.append_column(
                "_hot", pa.array(range(hot_keys.num_rows), pa.int64())
            )
            self.rows = sum(hot_keys["_rows"].to_pylist())
        self.slices = min(max_slices, math.ceil(self.rows / max_slice_rows))

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the ID (``_hot``) and size (``_rows``) of each row's group, or nulls if the group is not hot."""
        if self._group is None:
            return add_columns(df, _hot="0L", _rows=f"{self.rows}L")
        hot_keys = df.sparkSession.createDataFrame(self._found)
        return add_columns(df, _group=self._group).join(
            broadcast(hot_keys), "_group", "left"
        )


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Range-partition hot groups into slices, with IDs in ``SLICE_COLUMN``. Return None if no group is hot.

    Slice IDs increase with ``order_by`` and are unique across groups. ``IS_HOT_KEY`` is true for rows that have one.
    """
    hot_groups = HotGroups(df, keys)
    if not hot_groups.rows:
        return None
    keyed = add_columns(
        hot_groups.tag(df), _point=f"struct(_hot, {', '.join(order_by)})"
    )
    boundaries, num_boundaries = _sample_range_boundaries(
        keyed.filter(IS_HOT_KEY), hot_groups
    )
    # Cast once to the boundaries' nullable type; otherwise Spark would cast on every comparison.
    keyed = keyed.withColumns(
        {
            "_cuts": boundaries,
            "_point": col("_point").cast(dict(keyed.dtypes)["_point"]),
        }
    )
    binned = add_bin_index_by_bisection(
        keyed,
        "_cut",
        num_boundaries,
        lambda index: f"{IS_HOT_KEY} AND _cuts[{index} - 1] <= _point",
    )
    return project(binned, *df.columns, "_hot", **{SLICE_COLUMN: "_hot + _cut"})


def _sample_range_boundaries(
    df: DataFrame, hot_groups: HotGroups
) -> tuple[Column, int]:
    """Return a constant array of evenly spaced ``_point`` values from a bounded sample, and its length.

    The boundaries are embedded in the query plan, so they stay the same across task retries.
    """
    stride = min(_SAMPLES_PER_SLICE, hot_groups.rows // hot_groups.slices)
    sample = df.sample(stride * hot_groups.slices / hot_groups.rows, seed=0)
    boundaries = aggregate(
        sample,
        [],
        cuts=f"filter(sort_array(collect_list(_point)), (point, i) -> (i + 1) % {stride} = 0)",
    )
    boundaries_json, num_boundaries = boundaries.select(
        to_json("cuts", _LOSSLESS_JSON_OPTIONS), size("cuts")
    ).first()
    return (
        from_json(
            lit(boundaries_json),
            boundaries.schema["cuts"].dataType,
            _LOSSLESS_JSON_OPTIONS,
        ),
        num_boundaries,
    )


def join_by_key(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    counted_as: DataFrame | None = None,
) -> DataFrame:
    """Join a large DataFrame, ``rows``, to a ``table`` with few rows per key. Supports inner and all left join types.

    A table known to be small is broadcast, so pass one from ``materialize_for_reuse``. Otherwise both
    sides are shuffled, with hot keys salted by ``row_id``. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with a similar key distribution as ``counted_as`` to use for hot key detection.
    """
    if is_small(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, row_id, how, counted_as)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    counted_as: DataFrame | None = None,
) -> DataFrame:
    """Join to a table that may be too large to broadcast, salting hot keys. See :func:`join_by_key`."""
    keys = list(keys)
    hot_groups = HotGroups(rows if counted_as is None else counted_as, keys)
    if not hot_groups.rows:
        return rows.join(table, keys, how)
    num_salts = f"coalesce(ceil(_rows / {hot_groups.rows} * {hot_groups.slices}), 1)"
    salted = project(
        hot_groups.tag(rows),
        *rows.columns,
        _salt=f"pmod(xxhash64({row_id}), {num_salts})",
    )
    replicated = project(
        hot_groups.tag(table),
        *table.columns,
        _salt=f"explode(sequence(0, {num_salts} - 1))",
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
