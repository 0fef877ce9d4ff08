"""Moving averages and the indicators available at candle open.

Bar histories are split into overlapping blocks, so a series of any length is distributed across tasks.
All functions expect one row per bar.
"""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from candleodds.functions import pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    all_of,
    literal,
    project,
)
from candleodds.operators.kernels import compute_trailing_emas
from candleodds.operators.ordered import as_of_join, split_into_overlapping_blocks
from candleodds.operators.skew import join_by_key
from candleodds.settings import (
    EMA_HISTORY_BARS,
    EMA_SPANS,
    PRIMARY_VENUE,
    SMA_LENGTHS,
    VOLUME_BARS,
)
from candleodds.sources.schemas import (
    BAR_KEY,
    EMA_FLAG_COLUMNS,
    EMA_VALUE_COLUMNS,
    INDICATORS,
    PREVIOUS_BAR_COLUMNS,
    to_ddl,
)
from candleodds.sources.scratch import is_small, materialize_for_reuse, materialize

BARS_PER_BLOCK = 4096

MOVING_AVERAGE_COLUMNS = (
    *(f"sma{length}" for length in SMA_LENGTHS),
    *(f"ema{span}" for span in EMA_SPANS),
)

_BLOCK_KEY = ("series", "venue", "block")
_POSITION_IN_BLOCK = f"(position - block * {BARS_PER_BLOCK})"
_CANDLE_START = "timestamp_seconds(candle_ts)"
_BAR_SHAPE_COLUMNS = {name: name.removeprefix("prev_") for name in PREVIOUS_BAR_COLUMNS}


def compute_moving_averages(bars: DataFrame) -> DataFrame:
    """Compute each bar's SMAs, full-history EMAs, percentage return and direction.

    Each average also has a ``previous_<name>`` column, lagged by one bar.
    """
    history = materialize_for_reuse(bars.selectExpr(*BAR_KEY, "open", "close"))
    blocks = materialize_for_reuse(
        split_into_overlapping_blocks(
            history,
            ["series", "venue"],
            ["open_time"],
            BARS_PER_BLOCK,
            max(SMA_LENGTHS),
        )
    )
    block_window = f"PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY position"
    average_exprs = {
        f"sma{length}": f"IF(position >= {length}, avg(close) OVER ({block_window} ROWS {length - 1} PRECEDING), NULL)"
        for length in SMA_LENGTHS
    }

    # Dividing each term by its decay factor turns the EMA recurrence into a running sum. Centering the
    # exponent on the block's midpoint keeps the factor within the range of a double.
    for span in EMA_SPANS:
        decay = _ema_decay_expr(span, f"{_POSITION_IN_BLOCK} - {BARS_PER_BLOCK // 2}")
        local_ema = f"{decay} * sum({_ema_term_expr(span)} / {decay}) OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
        average_exprs[f"ema{span}"] = (
            f"IF(position = 1, close, {local_ema} + seed{span} * {_ema_decay_expr(span, _POSITION_IN_BLOCK)})"
        )

    join_condition = all_of(f"{key} <=> seeded_{key}" for key in _BLOCK_KEY)
    with_averages = project(
        add_columns(
            blocks.join(_compute_ema_seeds(blocks), expr(join_condition)),
            **average_exprs,
        ),
        *BAR_KEY,
        "open",
        "close",
        "borrowed",
        *average_exprs,
        return_pct=f"{pricing.move('close', 'open')} * 100",
        direction=pricing.direction("close - open"),
        **{
            f"previous_{name}": f"lag({name}) OVER ({block_window})"
            for name in average_exprs
        },
    )
    return with_averages.filter("NOT borrowed").drop("borrowed")


def _ema_decay_expr(span: int, num_bars: str | int) -> str:
    """Return an expression for the EMA decay factor after ``num_bars`` bars."""
    return f"pow({literal(1 - 2 / (span + 1))}, {num_bars})"


def _ema_term_expr(span: int) -> str:
    """Return an expression for a bar's EMA contribution, zero for overlap rows. The series' first bar seeds the EMA."""
    return f"CASE WHEN borrowed THEN 0 WHEN position = 1 THEN close ELSE {literal(2 / (span + 1))} * close END"


def _compute_ema_seeds(blocks: DataFrame) -> DataFrame:
    """Compute each block's initial EMAs from the full history preceding it.

    A block maps an EMA ``e`` to ``decay * e + gain``, so the fold needs only one row per block. Blocks older
    than ``lookback_blocks`` are skipped, as by then even the largest double decays below the smallest positive one.
    """
    bars_to_end = f"{BARS_PER_BLOCK} - {_POSITION_IN_BLOCK}"
    gain_exprs = {
        f"gain{span}": f"sum({_ema_term_expr(span)} * {_ema_decay_expr(span, bars_to_end)})"
        for span in EMA_SPANS
    }
    lookback_window = "PARTITION BY series, venue ORDER BY block"
    log_double_range = math.log(sys.float_info.max) - math.log(math.ulp(0))
    lookback_blocks = math.ceil(
        log_double_range / -math.log(1 - 2 / (max(EMA_SPANS) + 1)) / BARS_PER_BLOCK
    )
    lookback_window = f"OVER ({lookback_window} ROWS BETWEEN {lookback_blocks} PRECEDING AND 1 PRECEDING)"

    def build_seed_expr(span: int) -> str:
        merge_lambda = (
            f"(ema, gain) -> ema * {_ema_decay_expr(span, BARS_PER_BLOCK)} + gain"
        )
        return (
            f"aggregate(collect_list(gain{span}) {lookback_window}, 0D, {merge_lambda})"
        )

    seed_exprs = {f"seed{span}": build_seed_expr(span) for span in EMA_SPANS}
    return project(
        aggregate(blocks, _BLOCK_KEY, **gain_exprs),
        **{f"seeded_{key}": key for key in _BLOCK_KEY},
        **seed_exprs,
    )


def _compute_bar_indicators(bars: DataFrame) -> DataFrame:
    """Compute the indicators at open and the shape metrics at close for each bar of the primary venue."""
    primary_bars = materialize_for_reuse(bars.filter(f"venue = '{PRIMARY_VENUE}'"))
    blocks = split_into_overlapping_blocks(
        primary_bars, ["series"], ["open_time"], BARS_PER_BLOCK, EMA_HISTORY_BARS
    )
    block_window = "PARTITION BY series, block ORDER BY position"
    bar_shapes = project(
        blocks,
        "series",
        "block",
        "position",
        "borrowed",
        "open",
        "close",
        open_micros="unix_micros(open_time)",
        body_pct=pricing.move("close", "open"),
        wick_ratio="try_divide(high - low, open)",
        rel_volume=f"try_divide(volume, avg(volume) OVER ({block_window} ROWS {VOLUME_BARS - 1} PRECEDING))",
        green="close > open",
    )
    bar_shapes = add_columns(
        bar_shapes,
        **{
            name: f"lag({source}) OVER ({block_window})"
            for name, source in _BAR_SHAPE_COLUMNS.items()
        },
    )

    def with_emas(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        warmup_mask = block["position"].to_numpy() <= max(EMA_SPANS)
        for name, values in zip(
            EMA_VALUE_COLUMNS,
            compute_trailing_emas(
                block["close"].to_numpy(), EMA_SPANS, EMA_HISTORY_BARS
            ),
        ):
            block = block.append_column(name, pa.array(values, mask=warmup_mask))
        return block

    schema = to_ddl(
        dict(bar_shapes.dtypes) | dict.fromkeys(EMA_VALUE_COLUMNS, "double")
    )
    above_ema_exprs = {
        f"above_ema{span}": f"open > ema{span}_value" for span in EMA_SPANS
    }
    return add_columns(
        bar_shapes.groupBy("series", "block")
        .applyInArrow(with_emas, schema)
        .filter("NOT borrowed"),
        open_time="timestamp_micros(open_micros)",
        **above_ema_exprs,
        above_all_emas=" AND ".join(above_ema_exprs.values()),
        below_all_emas=f"NOT ({' OR '.join(above_ema_exprs.values())})",
    )


def compute_candle_indicators(bars: DataFrame) -> DataFrame:
    """Compute trailing EMAs, open-versus-EMA flags and previous-bar metrics for each bar of the primary venue."""
    return _compute_bar_indicators(bars).selectExpr(
        "series", "open_time", "open", *INDICATORS
    )


def attach_indicators(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the indicators to rows keyed by ``series`` and ``candle_ts``.

    If a candle's bar is missing, its EMA columns are null and its previous-bar metrics come from the latest earlier bar.
    """
    if not is_small(bars):
        candles = materialize(candles)
        bars = prune_bar_history(bars.filter(f"venue = '{PRIMARY_VENUE}'"), candles)
    history = _compute_bar_indicators(bars).selectExpr(
        "series", "open_time", *INDICATORS, *_BAR_SHAPE_COLUMNS.values()
    )
    with_latest_bar = as_of_join(
        candles, history, ["series"], _CANDLE_START, "open_time"
    )
    fallbacks = (
        dict.fromkeys(EMA_FLAG_COLUMNS + EMA_VALUE_COLUMNS, "NULL") | _BAR_SHAPE_COLUMNS
    )
    return project(
        with_latest_bar,
        *candles.columns,
        **{
            name: f"IF(open_time = {_CANDLE_START}, {name}, {fallback})"
            for name, fallback in fallbacks.items()
        },
    )


def prune_bar_history(bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Filter a large history to the bars spanning each series' candles, plus the first candle's lookback window."""
    if is_small(bars):
        return bars
    time_ranges = aggregate(
        candles,
        ["series"],
        first_start=f"min({_CANDLE_START})",
        last_start=f"max({_CANDLE_START})",
    )
    candidate_bars = join_by_key(
        bars, materialize(time_ranges), ["series"], "open_time"
    ).filter("open_time <= last_start")
    # All bars up to the first candle share one window partition, so each task applies the limit before the shuffle.
    recency_rank = "row_number() OVER (PARTITION BY series, venue, greatest(open_time, first_start) ORDER BY open_time DESC)"
    return (
        add_columns(candidate_bars, age=recency_rank)
        .filter(f"age <= {EMA_HISTORY_BARS + 1}")
        .selectExpr(*bars.columns)
    )
