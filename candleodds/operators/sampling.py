"""Resample five price feeds to a fixed interval, taking each feed's latest price per market and step.

Each update, and the candle's end, closes an interval in which no price changed. Only the updates are
shuffled and sorted, once, and the intervals are then exploded into ticks. Skewed markets are split into slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions import clock
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.operators import feeds
from candleodds.operators.ordered import with_scans, group_last, previous_non_null
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import explode_overlapping_slots, with_slot
from candleodds.settings import (
    CANDLE_SECONDS,
    FIRST_QUOTE_WAIT_SECONDS,
    SAMPLE_STEP_SECONDS,
    VENUES,
)
from candleodds.sources.schemas import (
    CANDLE_KEY,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    SLOT_KEY,
    SPOT_COLUMNS,
)
from candleodds.sources.scratch import materialize_for_reuse, materialize

_ARRIVAL_ORDER = ("received_at", "seq", "event_index")
_SPOT_UPDATE_EXPRS = {
    spot: f"IF(venue = '{venue}', price, NULL)"
    for spot, venue in zip(SPOT_COLUMNS, VENUES)
}

CARRIED_SPOT_COLUMNS = {spot: f"carried_{spot}" for spot in SPOT_COLUMNS}


def decode_price_events(
    messages: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Decode messages into events keyed by series and aligned ``slot``. Quotes have a ``token`` even if not yet listed."""
    events = feeds.decode_events(with_slot(messages, "received_at", candle_seconds))
    return project(
        events,
        *SLOT_KEY,
        *_ARRIVAL_ORDER,
        "venue",
        "price",
        token=f"IF({feeds.IS_QUOTE}, asset_id, NULL)",
    )


def build_price_updates(
    events: DataFrame,
    catalog: DataFrame,
    candle_seconds: int = CANDLE_SECONDS,
    counted_as: DataFrame | None = None,
) -> DataFrame:
    """Map each event's price to its feed's column. Quotes apply only within their market's candle.

    Each event is assigned to its aligned candle, listed or not. A market with an unaligned start gets its own
    copy of the events from the preceding slot boundary until its end.
    """
    slots = explode_overlapping_slots(catalog, candle_seconds)
    candles = union_by_name(slots, project(slots, *SLOT_KEY, candle_ts="slot"))
    tokens = aggregate(
        candles,
        [*SLOT_KEY, "candle_ts"],
        yes_token="max(yes_token_id)",
        no_token="max(no_token_id)",
    )
    joined = join_by_key(
        events, materialize_for_reuse(tokens), SLOT_KEY, "seq", "left", counted_as
    )
    elapsed = "unix_seconds(received_at) - candle_ts"
    return project(
        add_columns(joined, candle_ts="coalesce(candle_ts, slot)").filter(
            f"{elapsed} < {candle_seconds}"
        ),
        *CANDLE_KEY,
        *_ARRIVAL_ORDER,
        yes_price=f"IF({elapsed} >= 0 AND token = yes_token, price, NULL)",
        no_price=f"IF({elapsed} >= 0 AND token = no_token, price, NULL)",
        **_SPOT_UPDATE_EXPRS,
    )


def aggregate_slot_activity(events: DataFrame) -> DataFrame:
    """Compute the catalog-independent part of :func:`candle_activity` for aligned candles."""
    null_quotes = dict.fromkeys(QUOTE_COLUMNS, "double(NULL)")
    updates = project(
        events,
        "series",
        *_ARRIVAL_ORDER,
        candle_ts="slot",
        **null_quotes,
        **_SPOT_UPDATE_EXPRS,
    )
    return add_columns(candle_activity(updates), slot="candle_ts")


def candle_activity(updates: DataFrame) -> DataFrame:
    """Return the first quote time, last message time and latest update per venue for each candle with messages."""
    update_activity = project(
        updates,
        *CANDLE_KEY,
        first_quote_at="IF(coalesce(yes_price, no_price) IS NOT NULL, received_at, NULL)",
        last_message_at="received_at",
        **{
            spot: f"IF({spot} IS NOT NULL, struct({', '.join(_ARRIVAL_ORDER)}, {spot} AS price), NULL)"
            for spot in SPOT_COLUMNS
        },
    )
    return merge_activity(update_activity)


def merge_activity(partial_activity: DataFrame) -> DataFrame:
    """Merge partial :func:`candle_activity` aggregates into one row per candle."""
    latest_exprs = {name: f"max({name})" for name in ("last_message_at", *SPOT_COLUMNS)}
    return aggregate(
        partial_activity,
        CANDLE_KEY,
        first_quote_at="min(first_quote_at)",
        **latest_exprs,
    )


def forward_fill_spots(
    activity: DataFrame, candle_seconds: int = CANDLE_SECONDS, *initial_spots: DataFrame
) -> DataFrame:
    """Add each candle's ``slot`` and ``CARRIED_SPOT_COLUMNS``, the latest spot prices from earlier aligned candles.

    ``initial_spots`` optionally provides the prices to forward-fill into each series' first candle in ``activity``.
    """
    slotted = with_slot(
        materialize_for_reuse(activity), "timestamp_seconds(candle_ts)", candle_seconds
    )
    spot_exprs = {
        carried_column: f"IF(candle_ts = slot, {spot}.price, NULL)"
        for spot, carried_column in CARRIED_SPOT_COLUMNS.items()
    }
    combined = union_by_name(
        add_columns(slotted, aligned="candle_ts = slot", **spot_exprs), *initial_spots
    )
    filled = with_scans(
        combined,
        ["series"],
        ["slot", "aligned", "candle_ts"],
        **{name: previous_non_null(name) for name in spot_exprs},
    )
    return filled.filter("slot IS NOT NULL").drop("aligned")


def get_market_starts(filled_activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``first_tick`` and the spot prices from :func:`forward_fill_spots` for each market to sample."""
    return project(
        filled_activity.filter("unix_seconds(last_message_at) >= candle_ts").join(
            catalog, list(CANDLE_KEY)
        ),
        *CANDLE_KEY,
        "market_id",
        *CARRIED_SPOT_COLUMNS.values(),
        first_tick=f"least(first_quote_at, timestamp_seconds(candle_ts + {FIRST_QUOTE_WAIT_SECONDS}))",
    )


def resample_updates(
    updates: DataFrame,
    market_starts: DataFrame,
    step_seconds: float = SAMPLE_STEP_SECONDS,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Resample updates into ticks for each market in ``market_starts``, from its first tick until its candle ends."""
    step_micros = round(step_seconds * clock.MICROS)
    candle_end = f"timestamp_seconds(candle_ts + {candle_seconds})"
    valid_updates = updates.filter(
        f"coalesce({', '.join(PRICE_COLUMNS)}) IS NOT NULL AND received_at < {candle_end}"
    )
    end_markers = project(
        market_starts.filter(f"first_tick < {candle_end}"),
        *CANDLE_KEY,
        received_at=candle_end,
        market=f"struct(market_id, first_tick, {', '.join(CARRIED_SPOT_COLUMNS.values())})",
    )
    intervals = with_scans(
        union_by_name(
            valid_updates.select(*CANDLE_KEY, *_ARRIVAL_ORDER, *PRICE_COLUMNS),
            end_markers,
        ),
        CANDLE_KEY,
        _ARRIVAL_ORDER,
        market=group_last("market"),
        since=previous_non_null("received_at"),
        **{price: previous_non_null(price) for price in PRICE_COLUMNS},
    )

    def ceil_to_step(timestamp: str) -> str:
        first_tick_micros = "unix_micros(market.first_tick)"
        micros = f"unix_micros({timestamp})"
        return f"greatest({first_tick_micros}, {micros} + pmod({first_tick_micros} - {micros}, {step_micros}))"

    intervals = add_columns(
        intervals, since=ceil_to_step("since"), until=ceil_to_step("received_at")
    )
    intervals = intervals.filter("market.market_id IS NOT NULL AND since < until")
    ticks = add_columns(
        intervals, micros=f"explode(sequence(since, until - 1, {step_micros}))"
    )
    price_exprs = {price: price for price in PRICE_COLUMNS} | {
        spot: f"coalesce({spot}, market.{CARRIED_SPOT_COLUMNS[spot]})"
        for spot in SPOT_COLUMNS
    }
    return project(
        ticks,
        *CANDLE_KEY,
        datetime="timestamp_micros(micros)",
        market_id="market.market_id",
        **price_exprs,
    )


def sample_ticks(
    messages: DataFrame,
    catalog: DataFrame,
    step_seconds: float = SAMPLE_STEP_SECONDS,
    candle_seconds: int = CANDLE_SECONDS,
) -> DataFrame:
    """Convert socket messages to ticks. Quotes reset with each market; spot prices are forward-filled within a series."""
    raw_messages = with_slot(messages, "received_at", candle_seconds)
    updates = materialize(
        build_price_updates(
            decode_price_events(messages, candle_seconds),
            catalog,
            candle_seconds,
            raw_messages,
        )
    )
    market_starts = materialize(
        get_market_starts(
            forward_fill_spots(candle_activity(updates), candle_seconds), catalog
        )
    )
    return resample_updates(updates, market_starts, step_seconds, candle_seconds)
