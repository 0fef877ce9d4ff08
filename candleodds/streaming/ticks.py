"""Streaming collector jobs: sample messages, close and export candles, and track the latest tick."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from candleodds.functions import clock
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    all_not_null,
    union_by_name,
    literal,
    project,
)
from candleodds.operators import markets, sampling
from candleodds.operators import ticks as tick_ops
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import LATEST_TICK, SLOT_KEY, TICK_BUFFER
from candleodds.sources.scratch import scratch_scope, materialize
from candleodds.sources.small import create_local_df
from candleodds.sources.tables import by_hour
from candleodds.streaming.exporter import Exporter, make_feed_publisher
from candleodds.streaming.journal import Journal
from candleodds.streaming.runner import Pace, merged, run
from candleodds.streaming.sampler import Sampler

# Watermark delay: a candle closes once any tick's event time is this far past the candle's end.
ALLOWED_LATENESS_SECONDS = 60

_WINDOW_KEY = ("series", "market_id", "candle_start", "candle_end")

# Functions that merge partial aggregates of the same candle.
_WINDOW_MERGE_AGGS = {
    "ticks": "sum",
    "quoted_ticks": "sum",
    "first_tick": "min",
    "last_tick": "max",
    "first_spot": "min",
    "last_spot": "max",
    "last_yes_price": "max",
}
_TIMESTAMPED_COLUMNS = {
    "first_spot": "btc_binance",
    "last_spot": "btc_binance",
    "last_yes_price": "yes_price",
}


def sample_ticks(data: Dataset, out: Outputs, pace: Pace = Pace()) -> DataFrame:
    """Update ``sampled_ticks`` as WebSocket messages and the operator's listings arrive, in any order."""
    out = out.as_only_writer()
    journal = Journal(out, "events_and_listings", SLOT_KEY)
    sampler = Sampler(out, journal, data.candle_seconds)
    streams = merged(
        event=sampling.decode_price_events(
            data.stream("feed_messages", pace.files_per_batch), data.candle_seconds
        ),
        response=build_response_stream(data, pace),
    )
    run(
        streams,
        lambda batch, tag: sampler.handle(journal.record(batch, tag), tag),
        out,
        pace,
    )
    return sampler.ticks.read()


def build_response_stream(data: Dataset, pace: Pace) -> DataFrame:
    """Stream decoded operator responses, with one row for each time slot that a response's candle overlaps."""
    responses = markets.decode_responses(
        data.stream("market_responses", pace.files_per_batch), data.candle_seconds
    )
    return tick_ops.explode_overlapping_slots(responses, data.candle_seconds)


def close_candles(
    data: Dataset,
    out: Outputs,
    pace: Pace = Pace(),
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Aggregate each market's ticks into tumbling windows, and close them as the watermark passes their end.

    Spark's windowed aggregation emits a candle once, when it closes, to the append-only ``closed_candles``
    and drops ticks that arrive later. Every batch is therefore also upserted into ``candles``, which includes
    open candles, marks them ``closed`` later, and counts their ``late_ticks``.
    """
    out = out.as_only_writer()
    window_duration = f"{data.candle_seconds} seconds"
    merge_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in _WINDOW_MERGE_AGGS.items()
    }
    ticks = project(
        data.stream("tick_buffer", pace.files_per_batch),
        *("series", "market_id", "datetime"),
        ticks="1L",
        quoted_ticks=f"bigint({all_not_null(('yes_price', 'no_price'))})",
        first_tick="datetime",
        last_tick="datetime",
        **{
            name: f"IF({column} IS NOT NULL, struct(datetime, seq, {column} AS price), NULL)"
            for name, column in _TIMESTAMPED_COLUMNS.items()
        },
    )

    def with_window_bounds(windowed: DataFrame) -> DataFrame:
        return add_columns(
            windowed, candle_start="window.start", candle_end="window.end"
        ).select(*_WINDOW_KEY, *merge_exprs)

    watermarked_ticks = ticks.withWatermark("datetime", f"{lateness_seconds} seconds")
    closed_windows = with_window_bounds(
        aggregate(
            watermarked_ticks,
            ["series", "market_id", window("datetime", window_duration)],
            **merge_exprs,
        )
    )
    summary_schema = dict(closed_windows.dtypes)
    status_schema = {
        "timely_ticks": "bigint",
        "closed": "boolean",
        "late_ticks": "bigint",
    }
    closed_table = out.table(
        "closed_candles", summary_schema, by_hour("candle_start"), _WINDOW_KEY
    )
    candles_table = out.table(
        "candles", summary_schema | status_schema, by_hour("candle_start"), _WINDOW_KEY
    )
    cutoff_table = out.table("journal/closed_until", {"second": "bigint"})

    def process_batch(batch: DataFrame, tag: str) -> None:
        batch_summaries = materialize(
            aggregate(batch, ["kind", *_WINDOW_KEY], **merge_exprs)
        )
        newly_closed = batch_summaries.filter("kind = 'closing'")
        closed_table.append(newly_closed, tag)
        # Spark never emits a candle with only late ticks. Close it once a candle with the same or a later end closes.
        end_times = union_by_name(
            cutoff_table.read(), project(newly_closed, end="unix_seconds(candle_end)")
        )
        previous_cutoff, cutoff = end_times.selectExpr(
            "max(second)", "greatest(max(second), max(end))"
        ).first()
        is_closed = (
            f"coalesce(candle_end <= timestamp_seconds({literal(cutoff)}), false)"
        )
        affected_partitions = candles_table.partitions_of(batch_summaries)
        open_lower_bound = (
            -math.inf
            if previous_cutoff is None
            else previous_cutoff - clock.HOUR_SECONDS
        )
        stored_candles = candles_table.read(
            lambda hour: hour in affected_partitions or int(hour) > open_lower_bound
        )
        changed_keys = materialize(
            union_by_name(
                batch_summaries, stored_candles.filter(f"NOT closed AND {is_closed}")
            ).select(*_WINDOW_KEY)
        )
        partial_summaries = union_by_name(
            stored_candles.join(changed_keys, list(_WINDOW_KEY), "left_semi"),
            batch_summaries.filter("kind = 'tick'"),
            project(newly_closed, *_WINDOW_KEY, timely_ticks="ticks"),
        )
        updated_candles = aggregate(
            partial_summaries,
            _WINDOW_KEY,
            **merge_exprs,
            timely_ticks="coalesce(max(timely_ticks), 0)",
        )
        updated_candles = add_columns(
            updated_candles,
            closed=is_closed,
            late_ticks=f"IF({is_closed}, ticks - timely_ticks, 0)",
        )
        candles_table.upsert(updated_candles, _WINDOW_KEY, scope=changed_keys, tag=tag)
        cutoff_table.replace(
            create_local_df(data.spark, [{"second": cutoff}], cutoff_table.schema), tag
        )

    windowed_ticks = with_window_bounds(
        ticks.withColumn("window", window("datetime", window_duration))
    )
    run(merged(tick=windowed_ticks, closing=closed_windows), process_batch, out, pace)
    output_exprs = {
        name: f"{name}.price" if name in _TIMESTAMPED_COLUMNS else name
        for name in _WINDOW_MERGE_AGGS
    }
    return project(
        candles_table.read(),
        *_WINDOW_KEY,
        **output_exprs,
        closed="closed",
        late_ticks="late_ticks",
    )


@scratch_scope()
def export_candles(
    data: Dataset, out: Outputs, pace: Pace = Pace(), feed: bool = False
) -> DataFrame:
    """Buffer ticks until a market's official resolution arrives or times out, then archive and announce the market.

    Ticks, operator responses and bar pages are all streams. Timeouts use event time, and all pending ones
    expire when the input ends. A candle is re-exported if it receives a late tick, or if a late response or
    bar changes its opening prices, indicators or outcomes.

    With ``feed``, new rows are also published to the feed for downstream streams. Ticks are published as
    soon as their market is listed and its opening price is known, so that it can be traded while it is open.
    """
    out = out.as_only_writer()
    candle_seconds = data.candle_seconds
    journal = Journal(out, "ticks_and_responses", SLOT_KEY)

    def lookup_ticks(candles: DataFrame) -> DataFrame:
        buffered_rows = journal.lookup(
            tick_ops.explode_overlapping_slots(candles, candle_seconds)
        )
        return buffered_rows.filter("kind = 'tick'").select(*TICK_BUFFER)

    exporter = Exporter(
        data, out, journal, lookup_ticks, [make_feed_publisher(out)] if feed else []
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_rows = journal.record(batch, tag)
        exporter.handle(
            new_rows, new_rows.filter("kind = 'tick'"), tag, pace.all_at_once
        )

    ticks = add_columns(
        data.stream("tick_buffer", pace.files_per_batch), received_at="datetime"
    )
    streams = merged(
        tick=tick_ops.with_slot(ticks, "datetime", candle_seconds),
        response=build_response_stream(data, pace),
        page=data.stream("bar_pages", pace.files_per_batch),
    )
    run(streams, process_batch, out, pace)
    if pace.every is None:
        exporter.flush()
    return out.tick_archive().read()


def track_latest_tick(data: Dataset, out: Outputs, pace: Pace = Pace()) -> DataFrame:
    """Upsert the latest tick for each series into the JSON snapshot. The state is one row per series."""
    snapshot = out.as_only_writer().latest_ticks(LATEST_TICK)
    latest_ticks = tick_ops.get_latest_tick_per_series(
        data.stream("tick_buffer", pace.files_per_batch)
    )
    run(
        latest_ticks,
        lambda batch, _: snapshot.upsert(batch, ["series"]),
        out,
        pace,
        "update",
    )
    return snapshot.read()
