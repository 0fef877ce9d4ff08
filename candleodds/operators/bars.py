"""Exchange bars: decoding response pages, upserting bars into the history and looking up open prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import (
    add_columns,
    add_column_without_inlining,
    aggregate,
    all_not_null,
    project,
    struct_of,
)
from candleodds.functions.payloads import field, finite_number, parse_json
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import with_candle_ts
from candleodds.settings import CANDLE_SECONDS, PRIMARY_VENUE, VENUES
from candleodds.sources.schemas import BAR_KEY, BARS, CANDLE_KEY, OHLCV
from candleodds.sources.scratch import materialize_for_reuse, spread

# A bar, plus the metadata of its source page and its index within that page.
BAR_VERSIONS_SCHEMA = BARS | {
    "received_at": "timestamp",
    "seq": "bigint",
    "place": "int",
}

# Per venue: the field order of a bar, microseconds per timestamp unit, and candidate JSON paths to the bars.
_FIELDS_BY_VENUE = {
    "binance": ("time", "open", "high", "low", "close", "volume"),
    "coinbase": ("time", "low", "high", "open", "close", "volume"),
    "kraken": ("time", "open", "high", "low", "close", "vwap", "volume"),
}
_MICROS_PER_TIME_UNIT = {"binance": 1_000, "coinbase": 1_000_000, "kraken": 1_000_000}
_JSON_PATHS_BY_VENUE = {
    "binance": ("",),
    "coinbase": ("",),
    "kraken": (".result.XXBTZUSD", ".result.XBTZUSD"),
}


def _case_by_venue(values: dict[str, object]) -> str:
    return (
        "CASE venue "
        + " ".join(f"WHEN '{venue}' THEN {value}" for venue, value in values.items())
        + " END"
    )


def decode_bars(pages: DataFrame) -> DataFrame:
    """Decode pages into typed bars, keeping the latest version of each.

    A malformed bar is dropped without affecting the rest of its page.
    """
    return get_latest_bars(decode_bar_versions(pages)).drop("seq", "place")


def get_latest_bars(versions: DataFrame) -> DataFrame:
    """Return the most recently received version of each bar from rows with ``BAR_VERSIONS_SCHEMA``."""
    latest = aggregate(
        versions,
        BAR_KEY,
        bar=f"max(struct(received_at, seq, place, {', '.join(OHLCV)}))",
    )
    return latest.select(*BAR_KEY, "bar.*").select(*BAR_VERSIONS_SCHEMA)


def decode_bar_versions(pages: DataFrame) -> DataFrame:
    """Decode every complete bar on every page into a row with ``BAR_VERSIONS_SCHEMA``."""

    def build_bars_expr(paths: tuple[str, ...]) -> str:
        return f"coalesce({', '.join(field('document', path, 'array<array<string>>') for path in paths)})"

    def build_field_expr(name: str) -> str:
        return f"get(fields, {_case_by_venue({venue: layout.index(name) for venue, layout in _FIELDS_BY_VENUE.items()})})"

    page_columns = ("series", "venue", "received_at", "seq")
    exploded = parse_json(spread(pages, "seq"), document="payload").selectExpr(
        *page_columns,
        f"posexplode({_case_by_venue({venue: build_bars_expr(paths) for venue, paths in _JSON_PATHS_BY_VENUE.items()})}) AS (place, fields)",
    )
    raw_bars = project(
        exploded,
        *page_columns,
        "place",
        **{name: build_field_expr(name) for name in ("time", *OHLCV)},
    )
    open_time = f"timestamp_micros(try_cast(rint({finite_number('time')} * {_case_by_venue(_MICROS_PER_TIME_UNIT)}) AS bigint))"
    bar_struct = struct_of(
        open_time=open_time, **{name: finite_number(name) for name in OHLCV}
    )
    typed_bars = add_column_without_inlining(raw_bars, "bar", bar_struct).selectExpr(
        *page_columns, "place", "bar.*"
    )
    return typed_bars.filter(all_not_null(("open_time", *OHLCV))).select(
        *BAR_VERSIONS_SCHEMA
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate stored bars by ``BAR_KEY``, taking the maximum of each OHLCV column."""
    return aggregate(bars, BAR_KEY, **{name: f"max({name})" for name in OHLCV})


def merge_bars(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored bars and add each bar's ``merge_action``: inserted, updated or unchanged."""
    ohlcv_struct = f"struct({', '.join(OHLCV)})"
    joined = project(deduplicate_bars(stored), *BAR_KEY, old=ohlcv_struct).join(
        project(updates, *BAR_KEY, new=ohlcv_struct), list(BAR_KEY), "full"
    )
    return project(
        joined,
        *BAR_KEY,
        **{name: f"coalesce(new.{name}, old.{name})" for name in OHLCV},
        merge_action="CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END",
    )


def pivot_bars_by_candle(bars: DataFrame) -> DataFrame:
    """Pivot bars to one row per series and candle.

    Each row has every venue's open price and whether the primary venue's bar closed above its open.
    """
    aligned_bars = add_columns(bars, candle_ts="unix_seconds(open_time)").filter(
        "open_time = timestamp_seconds(candle_ts)"
    )
    return aggregate(
        aligned_bars,
        CANDLE_KEY,
        **{
            f"open_btc_{venue}": f"max(IF(venue = '{venue}', open, NULL))"
            for venue in VENUES
        },
        resolved_yes_binance=f"max(IF(venue = '{PRIMARY_VENUE}', close > open, NULL))",
    )


def attach_opens(
    ticks: DataFrame, opens: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Add ``candle_ts`` to each tick and left join that candle's row from :func:`pivot_bars_by_candle`."""
    return join_by_key(
        with_candle_ts(ticks, candle_seconds),
        materialize_for_reuse(opens),
        CANDLE_KEY,
        "seq",
        "left",
    )
