"""Strategy-independent reports on prices, quotes and bars."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from candleodds.functions import buckets, clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    aggregate_rows,
    all_not_null,
    literal,
    project,
)
from candleodds.operators import ticks as tick_ops
from candleodds.operators.bars import attach_opens
from candleodds.operators.binning import EqualWidthBins, histogram
from candleodds.operators.distributions import (
    compute_box_plot_stats,
    describe,
    describe_columns,
)
from candleodds.settings import CANDLE_SECONDS, EMA_SPANS
from candleodds.sources.schemas import (
    MOVE_COLUMNS,
    OPEN_COLUMNS,
    QUOTE_COLUMNS,
    SPOT_COLUMNS,
)
from candleodds.sources.scratch import materialize_for_reuse, materialize

IS_COMPLETE = all_not_null((*QUOTE_COLUMNS, "pct_change_binance"))

COMPARED_AVERAGES = ("sma9", "sma20", "ema9", "ema20")

# Tolerance, relative to the open, for treating an open and a moving average as equal despite floating-point noise.
_PRICE_TOLERANCE = literal(1e-10)
_SIDE_KEY = ("series", "average", "open_side")


def with_moves(
    ticks: DataFrame, opens: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Add the candle, time remaining, spread and moves from each venue's open to raw ticks. Nulls are not filled."""
    return project(
        attach_opens(ticks, opens, candle_seconds),
        *ticks.columns,
        "candle_ts",
        time_remaining=clock.time_remaining_in_candle("datetime", candle_seconds),
        spread=pricing.round_float_noise(pricing.SPREAD),
        **{
            move_col: pricing.move(spot_col, open_col)
            for move_col, spot_col, open_col in zip(
                MOVE_COLUMNS, SPOT_COLUMNS, OPEN_COLUMNS
            )
        },
    )


def row_attrition(moves: DataFrame) -> DataFrame:
    """Summarize each series before and after dropping incomplete ticks."""
    candle_stats = aggregate(
        moves,
        ["series", "market_id", "candle_ts"],
        ticks="count(*)",
        complete=f"count_if({IS_COMPLETE})",
        first_tick="min(datetime)",
        last_tick="max(datetime)",
    )
    return aggregate(
        candle_stats,
        ["series"],
        ticks="sum(ticks)",
        markets="count(DISTINCT market_id)",
        candles="count(DISTINCT candle_ts)",
        first_tick="min(first_tick)",
        last_tick="max(last_tick)",
        duration_seconds=clock.seconds_between("min(first_tick)", "max(last_tick)"),
        complete_ticks="sum(complete)",
        complete_markets="count(DISTINCT IF(complete > 0, market_id, NULL))",
        pct_dropped="100 * sum(ticks - complete) / sum(ticks)",
    )


def stats_by_time_bucket(
    complete_ticks: DataFrame,
    bucket_seconds: int = 10,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Compute summary statistics for the move, quotes and spread in each time-remaining bucket."""
    ticks_after_open = complete_ticks.filter(f"time_remaining < {candle_seconds}")
    bucketed = add_columns(
        ticks_after_open, time_bucket=buckets.floor_to("time_remaining", bucket_seconds)
    )
    metrics = {name: name for name in ("pct_change_binance", *QUOTE_COLUMNS, "spread")}
    return describe_columns(bucketed, metrics, "metric", ["time_bucket"]).selectExpr(
        "time_bucket",
        "metric",
        "n",
        "mean_value",
        "std_value",
        "q50 AS median_value",
        "min_value",
        "max_value",
    )


def get_closing_moves(complete_ticks: DataFrame) -> DataFrame:
    """Return each market's ``move`` from the tick nearest its close."""
    return aggregate(
        complete_ticks,
        ["market_id"],
        move="max_by(pct_change_binance, struct(-time_remaining, datetime, seq))",
    )


def closing_direction(closing_moves: DataFrame) -> DataFrame:
    """Count the markets that closed green, red or flat, with the mean move for each direction and overall."""
    direction_predicates = {
        "green": "move > 0",
        "red": "move < 0",
        "doji": "move = 0",
        "all": "true",
    }
    row_exprs = (
        {
            "direction": literal(direction),
            "markets": f"count_if({predicate})",
            "pct_markets": f"try_divide(100 * count_if({predicate}), count(*))",
            "mean_move": f"avg(IF({predicate}, move, NULL))",
        }
        for direction, predicate in direction_predicates.items()
    )
    return aggregate_rows(closing_moves, [], row_exprs)


def closing_move_histogram(closing_moves: DataFrame, bins: int = 40) -> DataFrame:
    """Build a histogram of closing moves, including empty bins."""
    return histogram(
        closing_moves,
        [],
        "move",
        EqualWidthBins(bins, closed="left", pad=0.5),
        keep_empty=True,
    )


def _explode_bars_by_open_side(moving_averages: DataFrame) -> DataFrame:
    """Return one row per bar and moving average where the open is above or below it by more than the tolerance."""
    stack_args = ", ".join(f"'{name}', previous_{name}" for name in COMPARED_AVERAGES)
    unpivoted = moving_averages.selectExpr(
        "series",
        "open",
        "return_pct",
        "direction",
        f"stack({len(COMPARED_AVERAGES)}, {stack_args}) AS (average, level)",
    )
    outside_tolerance = unpivoted.filter(
        f"open != 0 AND abs(open - level) > {_PRICE_TOLERANCE} * open"
    )
    return add_columns(
        outside_tolerance, open_side="IF(open > level, 'above', 'below')"
    ).drop("open", "level")


def direction_by_moving_average(moving_averages: DataFrame) -> DataFrame:
    """Summarize direction and returns for bars that open above or below the previous bar's moving averages."""
    direction_flags = {
        direction: f"int(direction = '{direction}')" for direction in ("green", "red")
    }
    return project(
        describe(
            _explode_bars_by_open_side(moving_averages),
            _SIDE_KEY,
            "return_pct",
            **direction_flags,
        ),
        *_SIDE_KEY,
        "n",
        "green",
        "red",
        green_pct="100 * green / n",
        red_pct="100 * red / n",
        mean_return="mean_value",
        median_return="q50",
        std_return="std_value",
    )


def return_histogram_by_average(
    moving_averages: DataFrame, bins: int = 59
) -> DataFrame:
    """Build return histograms for bars opening above and below each moving average, using the same bins for both."""
    shared_bins = EqualWidthBins(bins, per=("series", "average"), closed="left")
    return histogram(
        materialize(_explode_bars_by_open_side(moving_averages)),
        _SIDE_KEY,
        "return_pct",
        shared_bins,
    )


def direction_by_ema_regime(moving_averages: DataFrame) -> DataFrame:
    """Summarize bar direction by regime (which of the three EMAs the open is above), including empty regimes."""
    flag_exprs = {
        f"above_ema{span}": f"IF(open != 0, open - previous_ema{span} > {_PRICE_TOLERANCE} * open, NULL)"
        for span in EMA_SPANS
    }
    observed_regimes = aggregate(
        add_columns(
            moving_averages, **{f"_{name}": expr for name, expr in flag_exprs.items()}
        ),
        ["series", *(f"_{name}" for name in flag_exprs)],
        n="count(*)",
        green="count_if(direction = 'green')",
        red="count_if(direction = 'red')",
        returns="sum(return_pct)",
    )
    regime_structs = ", ".join(
        f"struct({', '.join(regime)})"
        for regime in product(("true", "false"), repeat=len(flag_exprs))
    )
    matches_regime = " AND ".join(f"{name} = _{name}" for name in flag_exprs)
    totals = aggregate(
        observed_regimes.selectExpr(
            "*", f"inline(array({regime_structs})) AS ({', '.join(flag_exprs)})"
        ),
        ["series", *flag_exprs],
        **{
            name: f"sum(IF({matches_regime}, {name}, 0))"
            for name in ("n", "green", "red", "returns")
        },
    )
    numerators = {
        "green_pct": "100 * green",
        "red_pct": "100 * red",
        "mean_return": "returns",
    }
    return add_columns(
        totals,
        **{
            name: f"{numerator} / greatest(n, 1)"
            for name, numerator in numerators.items()
        },
    ).drop("returns")


def opening_profile(ticks: DataFrame, num_ticks: int = 20) -> DataFrame:
    """Profile quote level, dispersion and availability by position over each market's first ``num_ticks`` ticks."""
    opening_ticks = materialize_for_reuse(
        project(
            tick_ops.get_first_ticks(ticks, num_ticks),
            "tick_position",
            *QUOTE_COLUMNS,
            spread=pricing.round_float_noise(pricing.SPREAD),
        )
    )
    position_stats = aggregate(
        opening_ticks,
        ["tick_position"],
        markets="count(*)",
        no_mean="avg(no_price)",
        spread_mean="avg(spread)",
        spread_std="stddev_samp(spread)",
    )
    # Every market has a first tick, so the maximum count across positions is the total number of markets.
    return (
        compute_box_plot_stats(opening_ticks, ["tick_position"], "yes_price")
        .join(position_stats, "tick_position")
        .selectExpr(
            "tick_position",
            "n AS n_valid",
            "100 * n / max(markets) OVER () AS availability_pct",
            "mean_value AS yes_mean",
            "std_value AS yes_std",
            "q25 AS yes_q25",
            "q50 AS yes_median",
            "q75 AS yes_q75",
            "whisker_lo",
            "whisker_hi",
            "no_mean",
            "spread_mean",
            "spread_std",
        )
    )


def mispricing_by_move(
    archive: DataFrame, bucket_width: float = 0.001, min_ticks: int = 30
) -> DataFrame:
    """Compute the YES win rate minus the mean YES price per move bucket. Positive means YES was underpriced."""
    move_expr = pricing.move(tick_ops.SPOT_PRICE_EXPR, "open_btc_binance")
    bucketed = add_columns(
        archive, bucket=f"floor({move_expr} / {literal(bucket_width)})"
    ).filter(all_not_null((*QUOTE_COLUMNS, "bucket")))
    market_totals = aggregate(
        bucketed, ["market_id", "bucket"], n="count(*)", paid="sum(yes_price)"
    )
    bucket_stats = aggregate(
        market_totals.join(tick_ops.label_markets(archive), "market_id"),
        ["bucket"],
        bucket_mid=f"(bucket + 0.5D) * {literal(bucket_width)}",
        n="sum(n)",
        mean_yes_price="sum(paid) / sum(n)",
        yes_rate="sum(n * resolved_yes) / sum(n)",
    )
    return add_columns(
        bucket_stats.filter(f"n >= {min_ticks}"), mispricing="yes_rate - mean_yes_price"
    )
