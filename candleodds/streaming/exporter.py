"""Enrich, resolve and archive candles from streams of market operator responses and bar pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from candleodds.functions import clock
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    literal,
    project,
)
from candleodds.operators import bars as bar_ops
from candleodds.operators.indicators import prune_bar_history
from candleodds.operators.markets import summarize_market_responses
from candleodds.operators.ticks import enrich, explode_overlapping_slots
from candleodds.plans.collector import IS_RESOLVED, enrich_candles, append_to_feed
from candleodds.session import run_concurrently
from candleodds.sources import schemas
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import (
    BAR_KEY,
    BARS,
    CANDLE_KEY,
    SLOT_KEY,
    VERDICT_COLUMNS,
)
from candleodds.sources.scratch import materialize_for_reuse, materialize
from candleodds.sources.tables import by_date, by_hour
from candleodds.streaming.journal import Journal

# Returns the enriched ticks for a subset of the changed candles. A small subset needs no shuffle.
EnrichFn = Callable[[DataFrame], DataFrame]

# Takes the changed candles, an ``EnrichFn`` and the batch tag. Candles that are not yet due have null verdicts.
Publisher = Callable[[DataFrame, EnrichFn, str | None], object]

# ``known_until`` is the stream time reached so far, capped at the candle's verdict time or deadline.
_MARKET_METADATA_SCHEMA = (
    schemas.RESOLVED_MARKETS | schemas.CANDLE_CONSTANTS | {"known_until": "timestamp"}
)
IS_VERDICT_OVERDUE = "(known_until <=> resolved_at)"

HAS_VERDICT = f"(coalesce({', '.join(VERDICT_COLUMNS)}) IS NOT NULL)"


class Exporter:
    """Archives each candle and publishes its signal once its official verdict arrives or is overdue.

    ``journal`` holds rows of kind ``response`` and ``page``, and ``read_ticks`` returns the raw ticks for the given
    candles. Stream time comes from ``received_at``. Whenever a candle gets new ticks, or a response or bar changes
    its metadata, it is exported again and passed to all additional ``publishers``.
    """

    def __init__(
        self,
        data: Dataset,
        out: Outputs,
        journal: Journal,
        read_ticks: Callable[[DataFrame], DataFrame],
        publishers: Sequence[Publisher] = (),
    ):
        self._out = out
        self._seconds = data.candle_seconds
        self._journal = journal
        self._ticks_of, self._publishers = read_ticks, (
            self._archive,
            self._announce,
            *publishers,
        )
        self._history = materialize_for_reuse(
            bar_ops.deduplicate_bars(data.read("bar_history"))
        )
        self._bars = out.table(
            "journal/bars", bar_ops.BAR_VERSIONS_SCHEMA, by_date("open_time"), BAR_KEY
        )
        self._candles = out.table(
            "journal/candles",
            _MARKET_METADATA_SCHEMA,
            by_hour("timestamp_seconds(candle_ts)"),
            CANDLE_KEY,
        )
        self._waiting = out.table(
            "waiting_candles",
            {"series": "string", "candle_ts": "bigint", "slot": "bigint"},
        )
        self._now: int | None = None

    def handle(
        self, batch: DataFrame, new_tick_slots: DataFrame, tag: str, input_ended: bool
    ) -> None:
        """Process a micro-batch already recorded in the journal. ``new_tick_slots`` holds the slots with new ticks."""
        self._now = batch.selectExpr(
            f"greatest(unix_micros(max(received_at)), {literal(self._now)})"
        ).first()[0]
        incoming_bars = materialize(
            bar_ops.get_latest_bars(
                bar_ops.decode_bar_versions(batch.filter("kind = 'page'"))
            )
        )
        stored_bars = self._bars.read(
            self._bars.partitions_of(incoming_bars).__contains__
        )
        latest_bars = materialize(
            bar_ops.get_latest_bars(
                union_by_name(
                    incoming_bars,
                    stored_bars.join(incoming_bars, list(BAR_KEY), "left_semi"),
                )
            )
        )

        # Pages mostly repeat known bars. A new or changed bar may affect every later candle in its series.
        bar_changes = latest_bars.select(*BARS).subtract(stored_bars.select(*BARS))
        bar_changes = materialize(
            aggregate(bar_changes, ["series"], since="unix_seconds(min(open_time))")
        )
        cutoff_ts = bar_changes.selectExpr(
            f"coalesce(min(since) - {clock.HOUR_SECONDS}, double('inf'))"
        ).first()[0]
        affected_candles = (
            self._candles.read(lambda hour: int(hour) > cutoff_ts)
            .join(bar_changes, "series")
            .filter("candle_ts >= since")
        )
        candidate_slots = (
            batch.filter("kind = 'response'"),
            explode_overlapping_slots(affected_candles, self._seconds),
            self._waiting.read(),
        )
        streamed_bars = (
            self._bars.read()
            .join(latest_bars, list(BAR_KEY), "left_anti")
            .unionByName(latest_bars)
        )
        self._export(new_tick_slots, candidate_slots, streamed_bars, tag, input_ended)
        # Write the bars last so that a retry of an interrupted batch detects the same changes.
        self._bars.upsert(latest_bars, BAR_KEY, scope=latest_bars, tag=tag)

    def flush(self) -> None:
        """Export all pending candles as if their deadlines had passed."""
        if not (pending_slots := self._waiting.read()).isEmpty():
            self._export(pending_slots, (), self._bars.read(), None, input_ended=True)

    def _export(
        self,
        new_tick_slots: DataFrame,
        candidate_slots: Sequence[DataFrame],
        streamed_bars: DataFrame,
        tag: str | None,
        input_ended: bool,
    ) -> None:
        """Recompute candle metadata for the given slots, and publish the candles that changed or have new ticks."""
        new_tick_slots = new_tick_slots.select(*SLOT_KEY).distinct()
        slots = union_by_name(
            new_tick_slots, *(df.select(*SLOT_KEY) for df in candidate_slots)
        )
        markets = materialize(
            summarize_market_responses(
                self._journal.lookup(slots).filter("kind = 'response'")
            )
        )
        stored = self._candles.read(self._candles.partitions_of(markets).__contains__)
        candles = self._describe(markets, stored, streamed_bars, input_ended)
        candles_with_new_ticks = (
            explode_overlapping_slots(candles, self._seconds)
            .join(new_tick_slots, list(SLOT_KEY))
            .select(*_MARKET_METADATA_SCHEMA)
        )
        changed_candles = materialize(
            candles.subtract(stored).union(candles_with_new_ticks).distinct()
        )
        ticks = self._ticks_of(changed_candles)

        def get_enriched_ticks(selected_candles: DataFrame) -> DataFrame:
            if input_ended:
                return enrich(ticks, selected_candles, self._seconds)
            enriched_ticks = enrich(
                ticks, selected_candles, self._seconds, ["known_until"]
            )
            return enriched_ticks.filter("datetime <= known_until").drop("known_until")

        run_concurrently(
            self._out.spark,
            [
                partial(publish, changed_candles, get_enriched_ticks, tag)
                for publish in self._publishers
            ],
        )
        self._candles.upsert(
            changed_candles, CANDLE_KEY, scope=changed_candles, tag=tag
        )
        if self._waiting.exists() or not input_ended:
            self._waiting.replace(
                explode_overlapping_slots(
                    candles.filter(f"NOT {IS_VERDICT_OVERDUE}"), self._seconds
                ),
                tag,
            )

    def _describe(
        self,
        markets: DataFrame,
        stored: DataFrame,
        streamed_bars: DataFrame,
        input_ended: bool,
    ) -> DataFrame:
        """Compute the candle metadata for ``markets``.

        Although a restart resets the stream time, it never moves ``known_until`` back or makes a due candle pending.
        """
        bars = materialize(
            bar_ops.merge_bars(
                *(
                    prune_bar_history(df, markets)
                    for df in (self._history, streamed_bars)
                )
            )
        )
        previous_state = project(
            stored,
            *CANDLE_KEY,
            has_waited=IS_VERDICT_OVERDUE,
            known_before="known_until",
        )
        candles = enrich_candles(markets, bars, self._seconds).join(
            previous_state, list(CANDLE_KEY), "left"
        )
        stream_time_expr = f"least(greatest(known_before, timestamp_micros({literal(self._now)})), resolved_at)"
        candles = add_columns(
            candles,
            known_until=f"IF(has_waited OR {literal(input_ended)}, resolved_at, {stream_time_expr})",
        )
        verdict_exprs = {
            name: f"IF({IS_VERDICT_OVERDUE}, {name}, NULL)"
            for name in (*VERDICT_COLUMNS, "resolved_yes")
        }
        return materialize(
            add_columns(candles, **verdict_exprs).select(*_MARKET_METADATA_SCHEMA)
        )

    def _archive(
        self, candles: DataFrame, get_enriched_ticks: EnrichFn, tag: str | None
    ) -> None:
        ticks = get_enriched_ticks(candles).filter(HAS_VERDICT)
        self._out.tick_archive().upsert(
            ticks, CANDLE_KEY, candles.filter(IS_RESOLVED), tag
        )

    def _announce(self, candles: DataFrame, _: EnrichFn, tag: str | None) -> None:
        resolved_candles = candles.filter(IS_RESOLVED)
        self._out.signals().upsert(
            resolved_candles, CANDLE_KEY, scope=resolved_candles, tag=tag
        )


def make_feed_publisher(out: Outputs) -> Publisher:
    """Return a publisher that appends ticks to the feed.

    A market's ticks are published as soon as its opening price is known, so it can be traded while open.
    """

    def publish(
        candles: DataFrame, get_enriched_ticks: EnrichFn, _: str | None
    ) -> None:
        append_to_feed(
            out,
            get_enriched_ticks(candles).filter(
                f"{HAS_VERDICT} OR open_btc_binance IS NOT NULL"
            ),
            candles,
        )

    return publish
