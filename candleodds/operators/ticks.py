"""Tick transformations: schema normalization, enrichment, labels and snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candleodds.functions import clock
from candleodds.functions.expressions import add_columns, aggregate, project
from candleodds.operators.ordered import (
    Scan,
    with_scans,
    filled,
    group_first,
    group_last,
    running_count,
)
from candleodds.operators.skew import join_by_key
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources.schemas import (
    CANDLE_CONSTANTS,
    CANDLE_KEY,
    OPEN_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    SLOT_KEY,
    TICK_ORDER,
)
from candleodds.sources.scratch import is_small, materialize_for_reuse, materialize

# Legacy files store the primary venue's price as btc_usd.
SPOT_PRICE_EXPR = "coalesce(btc_binance, btc_usd)"

_TICK_SORT_KEY = f"struct({', '.join(TICK_ORDER)})"

# The inputs to a market's label, followed by the labelling rules in order of precedence.
LABEL_INPUT_SCANS = {
    "official_verdict": group_first("resolved_yes_gamma"),
    "bar_verdict": group_first("resolved_yes_binance"),
    "first_legacy": group_first(
        f"IF(btc_usd IS NOT NULL, struct({_TICK_SORT_KEY} AS place, btc_usd AS spot), NULL)"
    ),
    "last_legacy_spot": group_last("btc_usd"),
    "last_place": group_last(_TICK_SORT_KEY),
    "last_yes_price": group_last("yes_price"),
}
_LABEL_RULES = {
    "official": "official_verdict",
    "bar": "bar_verdict",
    "spot": "IF(last_place > first_legacy.place, last_legacy_spot > first_legacy.spot, NULL)",
    "quote": "(last_yes_price >= 0.5)",
}
LABEL_EXPR = f"int(coalesce({', '.join(_LABEL_RULES.values())}))"


def coalesce_legacy_spot(archive: DataFrame) -> DataFrame:
    """Fill nulls in ``btc_binance`` from the legacy ``btc_usd`` column."""
    return add_columns(archive, btc_binance=SPOT_PRICE_EXPR)


def with_rounded_quotes(ticks: DataFrame, decimal_places: int) -> DataFrame:
    """Round quotes to remove float32 precision error, which makes a stored 0.19 compare as less than 0.19."""
    return add_columns(
        ticks, **{quote: f"round({quote}, {decimal_places})" for quote in QUOTE_COLUMNS}
    )


def with_candle_ts(ticks: DataFrame, candle_seconds: int = CANDLE_SECONDS) -> DataFrame:
    """Add ``candle_ts``, the start of the candle in which each tick falls."""
    return add_columns(
        ticks, candle_ts=clock.period_start_epoch("datetime", candle_seconds)
    )


def with_slot(
    df: DataFrame, timestamp: str, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Add ``slot``, each row's aligned interval, as the join key for :func:`explode_overlapping_slots`."""
    return add_columns(df, slot=clock.period_start_epoch(timestamp, candle_seconds))


def explode_overlapping_slots(
    markets: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Explode each market into a row per ``slot`` its candle overlaps: one, or two if its start is unaligned.

    This turns a time range join into an equi-join.
    """
    first_slot = f"candle_ts - pmod(candle_ts, {candle_seconds})"
    return add_columns(
        markets,
        slot=f"explode(sequence({first_slot}, candle_ts + {candle_seconds - 1}, {candle_seconds}))",
    )


def with_market_scans(ticks: DataFrame, /, **scans: Scan) -> DataFrame:
    """Add ``scans`` computed over each market's ticks in time order."""
    return with_scans(ticks, ["market_id"], TICK_ORDER, **scans)


def aggregate_by_market(
    ticks: DataFrame, scans: dict[str, Scan], /, **measures: str
) -> DataFrame:
    """Compute whole-group ``scans`` and other ``measures`` per market, with partial aggregation before any shuffle."""
    scan_aggregates = {name: scan.summary(TICK_ORDER) for name, scan in scans.items()}
    return aggregate(ticks, ["market_id"], **scan_aggregates, **measures)


def forward_fill(ticks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill ``columns`` within each market. Leading nulls are preserved."""
    return with_market_scans(ticks, **{column: filled(column) for column in columns})


def with_tick_position(
    ticks: DataFrame, keys: Sequence[str] = ("market_id",)
) -> DataFrame:
    """Add ``tick_position``, the zero-based position of each tick within its group."""
    numbered = with_scans(ticks, keys, TICK_ORDER, tick_position=running_count())
    return add_columns(numbered, tick_position="tick_position - 1")


def get_first_ticks(ticks: DataFrame, count: int) -> DataFrame:
    """Return each market's first ``count`` ticks. Spark applies the limit in every task before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY market_id ORDER BY {', '.join(TICK_ORDER)})"
    )
    first_ticks = add_columns(ticks, tick_position=row_number_expr).filter(
        f"tick_position <= {count}"
    )
    return add_columns(first_ticks, tick_position="tick_position - 1")


def get_distinct_candles(
    ticks: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Return the distinct candles in which each series has ticks."""
    return with_candle_ts(ticks, candle_seconds).selectExpr(*CANDLE_KEY).distinct()


def conform_archive(
    archive: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Conform archived ticks to the current schema, flagging markets that came from legacy files."""
    legacy_markets = project(
        archive.filter("btc_usd IS NOT NULL"), "market_id", is_legacy="true"
    ).distinct()
    return join_by_key(
        coalesce_legacy_spot(archive),
        materialize_for_reuse(legacy_markets),
        ["market_id"],
        "seq",
        "left",
    ).selectExpr(
        "seq",
        "series",
        "market_id",
        "datetime",
        f"{clock.period_start_epoch('datetime', candle_seconds)} AS candle_ts",
        f"{clock.utc_date('datetime')} AS tick_date",
        "is_legacy IS NOT NULL AS is_legacy",
        *PRICE_COLUMNS,
        *CANDLE_CONSTANTS,
    )


def enrich(
    ticks: DataFrame,
    candles: DataFrame,
    candle_seconds: int = CANDLE_SECONDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each tick to its candle's opening prices, outcomes and indicators, dropping ticks outside ``candles``.

    Ticks that already have a ``candle_ts`` are joined to that candle only. ``keep`` lists additional
    candle columns to include.
    """
    candle_attributes = candles.selectExpr(
        *CANDLE_KEY, "market_id", *CANDLE_CONSTANTS, *keep
    )
    if "candle_ts" in ticks.columns:
        return join_by_key(ticks, candle_attributes, [*CANDLE_KEY, "market_id"], "seq")
    slots = explode_overlapping_slots(candle_attributes, candle_seconds)
    candidates = join_by_key(
        with_slot(ticks, "datetime", candle_seconds),
        slots,
        [*SLOT_KEY, "market_id"],
        "seq",
    )
    return candidates.filter(
        f"unix_seconds(datetime) - candle_ts BETWEEN 0 AND {candle_seconds - 1}"
    ).drop("slot")


def get_latest_tick_per_series(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each series, with all columns. Also supports streaming DataFrames."""
    columns = ticks.columns
    if not (ticks.isStreaming or is_small(ticks)):
        # Find the few candidates using two narrow columns to avoid sorting every wide row.
        latest_times = materialize(
            aggregate(ticks, ["series"], datetime="max(datetime)")
        )
        ticks = ticks.join(latest_times, ["series", "datetime"], "left_semi")
    value_columns = ", ".join(column for column in columns if column != "series")
    return aggregate(
        ticks, ["series"], tick=f"max_by(struct({value_columns}), {_TICK_SORT_KEY})"
    ).selectExpr("series", "tick.*")


def label_markets(archive: DataFrame) -> DataFrame:
    """Return each market's outcome label, label source, opening prices and first tick time."""
    open_scans = {name: group_first(name) for name in OPEN_COLUMNS} | {
        "first_spot": group_first(SPOT_PRICE_EXPR)
    }
    market_summary = aggregate_by_market(
        archive,
        LABEL_INPUT_SCANS | open_scans,
        ticks="count(*)",
        first_tick="min(datetime)",
    )
    when_clauses = " ".join(
        f"WHEN {rule} IS NOT NULL THEN '{source}'"
        for source, rule in _LABEL_RULES.items()
    )
    return project(
        market_summary,
        "market_id",
        "ticks",
        resolved_yes=LABEL_EXPR,
        label_source=f"CASE {when_clauses} ELSE 'none' END",
        verdicts_disagree="official_verdict != bar_verdict",
        **{name: name for name in OPEN_COLUMNS}
        | {"open_btc_binance": "coalesce(open_btc_binance, first_spot)"},
        first_tick="first_tick",
    )
