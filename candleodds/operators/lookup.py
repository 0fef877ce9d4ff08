"""Empirical lookup model: the YES win rate, bucketed by time remaining and price move."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candleodds.functions import buckets, clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.operators.ordered import (
    with_scans,
    filled,
    group_first,
    group_last,
    running_sum,
)
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import SPOT_PRICE_EXPR, with_market_scans
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources.schemas import TICK_ORDER
from candleodds.sources.scratch import materialize_for_reuse

CELL_KEY = ("time_bucket", "pct_index")
TABLE_SCHEMA = {
    "time_bucket": "int",
    "pct_index": "bigint",
    "n": "bigint",
    "sum_yes": "bigint",
    "prob_yes": "double",
}


@dataclass(frozen=True)
class Grid:
    """Bucket widths for the lookup table and the minimum tick count a cell needs for a prediction."""

    seconds: int = 30
    move: float = 0.001
    min_count: int = 10

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the cell of each row's ``time_remaining`` and ``pct_change_binance``."""
        return add_columns(
            df,
            time_bucket=buckets.floor_to("time_remaining", self.seconds),
            pct_index=buckets.nearest_index("pct_change_binance", self.move),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Compute each row's probability from its cell's ``n`` and ``sum_yes`` counts."""
        return add_columns(
            df,
            raw_prob="sum_yes / n",
            predicted_prob=f"IF(n >= {self.min_count}, sum_yes / n, NULL)",
        )


DEFAULT_GRID = Grid()


def build_observations(
    archive: DataFrame, candle_seconds: int = CANDLE_SECONDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive each tick's time remaining, price move and market outcome from tick data alone.

    The outcome is YES if the market's last spot price exceeds its first or, without spot prices, if its last YES quote is at least 0.5.
    """
    filled_ticks = with_market_scans(
        project(
            archive, "market_id", *TICK_ORDER, "yes_price", *keep, spot=SPOT_PRICE_EXPR
        ),
        spot=filled("spot"),
        first_tick=group_first("datetime"),
        first_spot=group_first("spot"),
        last_spot=group_last("spot"),
        last_yes_price=group_last("yes_price"),
    )
    return project(
        filled_ticks,
        "market_id",
        "first_tick",
        *keep,
        time_remaining=clock.time_remaining_from_start(
            "datetime", "first_tick", candle_seconds
        ),
        pct_change_binance=f"coalesce({pricing.move('spot', 'first_spot')}, 0)",
        resolved_yes="int(coalesce(last_spot > first_spot, last_yes_price >= 0.5))",
    ).filter("resolved_yes IS NOT NULL")


def build_table(
    observations: DataFrame, grid: Grid = DEFAULT_GRID, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the tick count and YES rate per cell from :func:`build_observations` output or training features."""
    return merge_tables(
        add_columns(grid.locate(observations), n="1", sum_yes="resolved_yes"),
        group_keys,
    )


def merge_tables(cells: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Sum the cell counts of unioned lookup tables. Negative counts retract ticks, and empty cells are dropped."""
    totals = aggregate(
        cells, [*group_keys, *CELL_KEY], n="sum(n)", sum_yes="sum(sum_yes)"
    )
    return add_columns(totals.filter("n > 0"), prob_yes="sum_yes / n")


def look_up(
    df: DataFrame, table: DataFrame, grid: Grid = DEFAULT_GRID, row_id: str = "seq"
) -> DataFrame:
    """Add the matching cell's ``n`` and ``raw_prob`` to each row, plus ``predicted_prob`` if ``n >= grid.min_count``."""
    return grid.predict(
        join_by_key(
            grid.locate(df),
            materialize_for_reuse(table.drop("prob_yes")),
            CELL_KEY,
            row_id,
            "left",
        )
    )


def look_up_as_of(
    df: DataFrame,
    observations: DataFrame,
    grid: Grid = DEFAULT_GRID,
    period_seconds: int = CANDLE_SECONDS,
    query_time: str = "first_tick",
    available_time: str = "first_tick",
) -> DataFrame:
    """Run a point-in-time :func:`look_up`, using only observations from earlier periods.

    An observation counts if its ``available_time`` is in an earlier period than the row's ``query_time``.
    Running sums per cell avoid rebuilding the table for each period. Query rows sort just before their
    own period's counts, which excludes those counts.
    """
    with_period = add_columns(
        observations, _candle=clock.period_start_epoch(available_time, period_seconds)
    )
    counts = build_table(with_period, grid, ["_candle"]).drop("prob_yes")
    queries = add_columns(
        grid.locate(df),
        _candle=clock.period_start_epoch(query_time, period_seconds),
        _counts="false",
    )
    timeline = materialize_for_reuse(
        union_by_name(queries, add_columns(counts, _counts="true"))
    )
    cumulative_counts = with_scans(
        timeline,
        CELL_KEY,
        ["_candle", "_counts", "seq"],
        n=running_sum("n"),
        sum_yes=running_sum("sum_yes"),
    )
    return grid.predict(
        cumulative_counts.filter("NOT _counts").drop("_candle", "_counts")
    )
