"""The 22 model features, computed from whole markets for training and from single ticks for serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candleodds.functions import clock, pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    all_not_null,
    literal,
    project,
)
from candleodds.operators.ordered import (
    with_scans,
    filled,
    group_first,
    group_last,
    group_sum,
    running_count,
)
from candleodds.operators.ticks import (
    LABEL_EXPR,
    LABEL_INPUT_SCANS,
    SPOT_PRICE_EXPR,
    with_market_scans,
    aggregate_by_market,
    coalesce_legacy_spot,
)
from candleodds.settings import CANDLE_SECONDS, MIN_ROWS_TO_SPLIT, TRAIN_FRACTION
from candleodds.sources.schemas import (
    EMA_DISTANCE_COLUMNS,
    EMA_VALUE_COLUMNS,
    FEATURE_COLUMNS,
    INDICATORS,
    MOVE_COLUMNS,
    OPEN_COLUMNS,
    PREVIOUS_BAR_COLUMNS,
    QUOTE_COLUMNS,
    SPOT_COLUMNS,
    TICK_ORDER,
)
from candleodds.sources.scratch import materialize_for_reuse

TICK_KEY = ("seq", "market_id", "datetime")

# Training and serving values within this absolute tolerance are treated as equal.
_FLOAT_TOLERANCE = 1e-12


def get_default_value(feature: str) -> str:
    """Return the SQL literal that imputes a missing feature in serving: no move, no trend or average volume."""
    return "1D" if feature == "prev_rel_volume" else "0D"


def _feature_exprs(time_remaining: str) -> dict[str, str]:
    """Return each feature's SQL expression over a tick's prices, opens and indicators. Null inputs propagate."""
    exprs = {name: name for name in QUOTE_COLUMNS} | {
        "spread": pricing.SPREAD,
        "time_remaining": time_remaining,
    }
    exprs |= {name: f"double({name})" for name in INDICATORS}
    exprs |= {
        name: pricing.move(spot, open_column)
        for name, spot, open_column in zip(MOVE_COLUMNS, SPOT_COLUMNS, OPEN_COLUMNS)
    }
    exprs |= {
        name: pricing.ema_distance("open_btc_binance", ema)
        for name, ema in zip(EMA_DISTANCE_COLUMNS, EMA_VALUE_COLUMNS)
    }
    return {name: exprs[name] for name in FEATURE_COLUMNS}


def _serving_feature_exprs(candle_seconds: int) -> dict[str, str]:
    non_null_features = {*QUOTE_COLUMNS, "spread", "time_remaining"}
    return {
        name: (
            sql
            if name in non_null_features
            else f"coalesce({sql}, {get_default_value(name)})"
        )
        for name, sql in _feature_exprs(
            clock.time_remaining_live("datetime", candle_seconds)
        ).items()
    }


def serving_features(
    archive: DataFrame,
    extra_columns: Sequence[str] = (),
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Compute features for each quoted tick. The transformation is stateless, so it also runs on a stream."""
    quoted_ticks = coalesce_legacy_spot(archive).filter(all_not_null(QUOTE_COLUMNS))
    return project(
        quoted_ticks,
        *TICK_KEY,
        *extra_columns,
        **_serving_feature_exprs(candle_seconds),
    )


def training_features(
    archive: DataFrame,
    extra_columns: Sequence[str] = (),
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Compute labelled features for each usable tick, forward-filling spot prices and propagating constants per market.

    ``extra_columns`` may include other archive columns or ``first_tick``, the time of the market's first tick.
    """
    filled_ticks = with_market_scans(
        coalesce_legacy_spot(archive),
        first_tick=group_first("datetime"),
        **{spot: filled(spot) for spot in SPOT_COLUMNS},
        **{f"first_{spot}": group_first(spot) for spot in SPOT_COLUMNS},
        **{name: group_first(name) for name in (*OPEN_COLUMNS, *INDICATORS)},
        **LABEL_INPUT_SCANS,
    )
    with_opens = add_columns(
        filled_ticks,
        **{
            name: f"coalesce({name}, first_{spot})"
            for name, spot in zip(OPEN_COLUMNS, SPOT_COLUMNS)
        },
    )
    time_remaining = clock.time_remaining_from_start(
        "datetime", "first_tick", candle_seconds
    )
    features = project(
        with_opens,
        *TICK_KEY,
        *extra_columns,
        **_feature_exprs(time_remaining),
        resolved_yes=LABEL_EXPR,
    )
    # A quoted tick always has a label, as its market's last quote is the final fallback.
    return features.filter(all_not_null((*QUOTE_COLUMNS, "pct_change_binance")))


def split_by_order(
    df: DataFrame,
    order: Sequence[str] = TICK_ORDER,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add a ``row_index`` and a ``split`` column that assigns rows sequentially to ``train`` and ``test``.

    If there are too few rows to split, all of them are marked ``both``.
    """
    numbered = with_scans(
        materialize_for_reuse(df),
        [],
        order,
        _position=running_count(),
        _rows=group_sum("1"),
    )
    return project(
        numbered,
        *df.columns,
        row_index="_position - 1",
        split=f"CASE WHEN _rows < {MIN_ROWS_TO_SPLIT} THEN 'both' "
        f"WHEN _position <= floor({literal(train_fraction)} * _rows) THEN 'train' ELSE 'test' END",
    )


def split_train_test(features: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``feature_names`` and split the rest chronologically."""
    return split_by_order(
        features.filter(all_not_null(feature_names)).selectExpr(
            *TICK_KEY, "resolved_yes", *feature_names
        )
    )


def build_next_candle_snapshot(
    archive: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Build the next candle's initial feature row from each closed market's last prices and neutral defaults."""
    last_prices = aggregate_by_market(
        archive,
        {
            "quotes": group_last(f"struct({', '.join(QUOTE_COLUMNS)})"),
            "spot": group_last(SPOT_PRICE_EXPR),
        },
    )
    return project(
        last_prices,
        "market_id",
        **{quote: f"coalesce(quotes.{quote}, 0.5D)" for quote in QUOTE_COLUMNS},
        btc_binance="coalesce(spot, 0D)",
        **{name: get_default_value(name) for name in MOVE_COLUMNS},
        time_remaining=str(candle_seconds),
        **{
            name: get_default_value(name)
            for name in (
                *EMA_VALUE_COLUMNS,
                *EMA_DISTANCE_COLUMNS,
                *PREVIOUS_BAR_COLUMNS,
            )
        },
    )


def compute_train_serve_skew(
    archive: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Measure how often and by how much each feature's training and serving values differ.

    Serving values pass through the training window as extra columns, which avoids joining the two.
    """
    serving_exprs = {
        f"served_{name}": sql
        for name, sql in _serving_feature_exprs(candle_seconds).items()
    }
    paired_features = training_features(
        add_columns(coalesce_legacy_spot(archive), **serving_exprs),
        list(serving_exprs),
        candle_seconds,
    )
    diff_exprs = ", ".join(
        f"double(abs({name} - served_{name}))" for name in FEATURE_COLUMNS
    )
    diffs = paired_features.selectExpr(
        f"posexplode(array({diff_exprs})) AS (place, gap)"
    )
    skew_stats = aggregate(
        add_columns(diffs, gap=f"IF(gap <= {literal(_FLOAT_TOLERANCE)}, 0, gap)"),
        ["place"],
        paired_rows="count(*)",
        defaulted_rows="count(*) - count(gap)",
        differing_rows="count_if(gap > 0)",
        mean_abs_diff="avg(gap)",
        max_abs_diff="max(gap)",
    )
    feature_names = archive.sparkSession.sql(
        f"SELECT posexplode(array{FEATURE_COLUMNS}) AS (place, feature)"
    )
    count_columns = ("paired_rows", "defaulted_rows", "differing_rows")
    return (
        feature_names.join(skew_stats, "place", "left")
        .fillna(0, list(count_columns))
        .drop("place")
    )
