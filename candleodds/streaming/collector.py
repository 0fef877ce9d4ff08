"""The end-to-end live collector as a single restartable streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, aggregate, union_by_name
from candleodds.operators.sampling import decode_price_events
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import (
    get_latest_tick_per_series,
    explode_overlapping_slots,
)
from candleodds.plans.collector import IS_RESOLVED, TICK_SEQ_EXPR
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import (
    CANDLE_KEY,
    EXPORTED_TICKS,
    SLOT_KEY,
    TICK_SNAPSHOT,
)
from candleodds.sources.scratch import (
    is_small,
    keeping_result,
    materialize_for_reuse,
    materialize,
)
from candleodds.sources.tables import by_date, by_hour
from candleodds.streaming.exporter import (
    HAS_VERDICT,
    IS_VERDICT_OVERDUE,
    EnrichFn,
    Exporter,
    make_feed_publisher,
)
from candleodds.streaming.journal import Journal
from candleodds.streaming.runner import Pace, merged, run
from candleodds.streaming.sampler import Sampler
from candleodds.streaming.ticks import build_response_stream

_MARKET_SCHEMA = {"series": "string", "candle_ts": "bigint", "market_id": "string"}
_CANDLE_START_EXPR = "timestamp_seconds(candle_ts)"


@keeping_result
def collect_live(
    data: Dataset, out: Outputs, pace: Pace = Pace(), feed: bool = False
) -> DataFrame:
    """Stream messages, responses and bar pages: sample and enrich ticks, then resolve and archive their candles.

    Until a candle is archived, its ticks up to the current stream time are in ``open_ticks``, ready for scoring.
    If its market gets no verdict, they stay there and the market is listed in ``reports/unresolved_markets``. The
    JSON snapshot holds the latest tick per series. When the input ends, every candle is treated as closed.

    Returns all ticks, with an ``archived`` flag and their market's resolution time.
    """
    out = out.as_only_writer()
    candle_seconds = data.candle_seconds
    journal = Journal(out, "landed", SLOT_KEY)
    sampler = Sampler(out, journal, candle_seconds)
    open_ticks = out.table(
        "open_ticks",
        EXPORTED_TICKS,
        by_hour(_CANDLE_START_EXPR),
        (*CANDLE_KEY, "datetime"),
    )
    unresolved_markets = out.table(
        "reports/unresolved_markets", _MARKET_SCHEMA, by_date(_CANDLE_START_EXPR)
    )
    snapshot = out.latest_ticks(TICK_SNAPSHOT | {"candle_ts": "bigint"})

    def read_ticks(candles: DataFrame) -> DataFrame:
        return add_columns(
            sampler.ticks.read(sampler.ticks.partitions_of(candles).__contains__),
            seq=TICK_SEQ_EXPR,
        )

    def upsert_open_ticks(
        candles: DataFrame, get_enriched_ticks: EnrichFn, tag: str | None
    ) -> None:
        open_ticks.upsert(
            get_enriched_ticks(
                materialize_for_reuse(candles.filter(f"NOT {HAS_VERDICT}"))
            ),
            CANDLE_KEY,
            scope=candles,
            tag=tag,
        )

    def report_unresolved(candles: DataFrame, _: EnrichFn, tag: str | None) -> None:
        unresolved_markets.upsert(
            candles.filter(f"{IS_VERDICT_OVERDUE} AND NOT {IS_RESOLVED}"),
            CANDLE_KEY,
            candles,
            tag,
        )

    def refresh_snapshot(
        candles: DataFrame, get_enriched_ticks: EnrichFn, tag: str | None
    ) -> None:
        unchanged_ticks = snapshot.read().join(candles, list(CANDLE_KEY), "left_anti")
        if not is_small(candles):
            latest_times = aggregate(
                get_enriched_ticks(candles),
                ["series"],
                newest="unix_seconds(max(datetime))",
            )
            candles = materialize(
                candles.join(latest_times, "series").filter(
                    f"newest - candle_ts BETWEEN 0 AND {candle_seconds - 1}"
                )
            )
        snapshot.replace(
            get_latest_tick_per_series(
                unchanged_ticks.unionByName(
                    get_enriched_ticks(candles).select(*snapshot.schema)
                )
            ),
            tag,
        )

    publishers = [
        upsert_open_ticks,
        report_unresolved,
        refresh_snapshot,
        *([make_feed_publisher(out)] if feed else []),
    ]
    exporter = Exporter(data, out, journal, read_ticks, publishers)

    def process_batch(batch: DataFrame, tag: str) -> None:
        def export(resampled: DataFrame) -> None:
            exporter.handle(
                new_rows,
                explode_overlapping_slots(resampled, candle_seconds),
                tag,
                pace.all_at_once,
            )

        new_rows = journal.record(batch, tag)
        sampler.handle(new_rows, tag, then=export)

    streams = merged(
        event=decode_price_events(
            data.stream("feed_messages", pace.files_per_batch), candle_seconds
        ),
        response=build_response_stream(data, pace),
        page=data.stream("bar_pages", pace.files_per_batch),
    )
    run(streams, process_batch, out, pace)
    if pace.every is None:
        exporter.flush()
    resolution_times = materialize_for_reuse(
        out.signals().read().select(*CANDLE_KEY, "resolved_at")
    )
    archived_ticks = join_by_key(
        out.tick_archive().read(), resolution_times, CANDLE_KEY, "seq"
    )
    return union_by_name(
        add_columns(archived_ticks, archived="true"),
        add_columns(open_ticks.read(), archived="false"),
    )
