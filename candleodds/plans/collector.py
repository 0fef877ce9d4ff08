"""Build the archive of closed candles from raw messages, market responses and bar pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, project
from candleodds.operators import bars as bar_ops
from candleodds.operators import indicators, markets, sampling
from candleodds.operators import ticks as tick_ops
from candleodds.session import run_concurrently
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import (
    BAR_KEY,
    CANDLE_KEY,
    TICK_SNAPSHOT,
    VERDICT_COLUMNS,
)
from candleodds.sources.scratch import materialize_for_reuse, scratch_scope, materialize

IS_RESOLVED = "resolved_yes IS NOT NULL"

# Archived ticks need a tie-breaker. Hashing the tick's key makes it deterministic across runs.
TICK_SEQ_EXPR = "xxhash64(series, candle_ts, datetime)"


def load_requested_markets(data: Dataset) -> DataFrame:
    """Load every requested market with its metadata from the market operator's responses."""
    return markets.summarize_market_responses(
        markets.decode_responses(data.read("market_responses"), data.candle_seconds)
    )


def load_merged_bars(data: Dataset) -> DataFrame:
    """Load the stored bar history and merge in the raw bar pages."""
    return bar_ops.merge_bars(
        data.read("bar_history"), bar_ops.decode_bars(data.read("bar_pages"))
    )


def build_catalog(data: Dataset, out: Outputs) -> DataFrame:
    """Build the catalog of markets and their tokens, and report markets with no valid response."""
    requested_markets = materialize_for_reuse(load_requested_markets(data))
    out.report("unlisted_markets").replace(
        markets.filter_unlisted_markets(requested_markets)
    )
    return markets.catalog(requested_markets, data.candle_seconds)


@scratch_scope()
def update_bar_history(data: Dataset, out: Outputs) -> DataFrame:
    """Upsert the raw bar pages into the published history, which the first run seeds from ``bar_history``.

    Later runs read and rewrite only the affected monthly partitions. ``merge_action`` records the
    action taken by the last run that wrote each bar.
    """
    history = out.bar_history()
    if not history.exists():
        return history.replace(load_merged_bars(data)).read()
    decoded = materialize(bar_ops.decode_bars(data.read("bar_pages")))
    merged = bar_ops.merge_bars(
        history.read(history.partitions_of(decoded).__contains__), decoded
    )
    return history.upsert(merged.filter("merge_action != 'unchanged'"), BAR_KEY).read()


@scratch_scope()
def resolve_markets(data: Dataset, out: Outputs) -> DataFrame:
    """Publish a signal for each resolved market, and report the unresolved markets."""
    bars = bar_ops.pivot_bars_by_candle(load_merged_bars(data))
    candles = materialize(
        markets.resolve(load_requested_markets(data), bars, data.candle_seconds)
    )
    run_concurrently(data.spark, _build_signal_write_tasks(candles, out))
    return out.signals().read()


@scratch_scope()
def export_closed_candles(data: Dataset, out: Outputs) -> DataFrame:
    """Upsert the buffered ticks of resolved markets into the archive. Re-exporting a candle overwrites it."""
    requested_markets, bars = _decode_markets_and_bars(data)
    resolved = materialize(
        enrich_candles(requested_markets, bars, data.candle_seconds).filter(IS_RESOLVED)
    )
    resolved_ticks = tick_ops.enrich(
        data.read("tick_buffer"), resolved, data.candle_seconds
    )
    return out.tick_archive().upsert(resolved_ticks, CANDLE_KEY).read()


@scratch_scope()
def collect_candles(data: Dataset, out: Outputs, feed: bool = False) -> DataFrame:
    """Run the whole collector: sample, resolve, enrich and archive, then publish signals and the snapshot.

    If ``feed`` is true, new records are also appended to the feed (see :func:`append_to_feed`).
    """
    run_collector(data, out, feed)
    return out.tick_archive().read()


def run_collector(
    data: Dataset, out: Outputs, feed: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Run the :func:`collect_candles` pipeline and return all sampled ticks and enriched candles, resolved or not."""
    requested_markets, bars = _decode_markets_and_bars(data)
    candle_seconds = data.candle_seconds
    messages = data.read("feed_messages")
    catalog = markets.catalog(requested_markets, candle_seconds)
    candles, sampled = run_concurrently(
        data.spark,
        [
            lambda: materialize(
                enrich_candles(requested_markets, bars, data.candle_seconds)
            ),
            lambda: materialize(
                sampling.sample_ticks(messages, catalog, candle_seconds=candle_seconds)
            ),
        ],
    )
    ticks = add_columns(sampled, seq=TICK_SEQ_EXPR)
    resolved_ticks = tick_ops.enrich(ticks, candles.filter(IS_RESOLVED), candle_seconds)

    def refresh_snapshot() -> None:
        snapshot = out.latest_ticks()
        latest_ticks = tick_ops.enrich(
            tick_ops.get_latest_tick_per_series(ticks), candles, candle_seconds
        ).selectExpr(*TICK_SNAPSHOT)
        if snapshot.exists():
            latest_ticks = tick_ops.get_latest_tick_per_series(
                snapshot.read().unionByName(latest_ticks)
            )
        snapshot.replace(latest_ticks)

    run_concurrently(
        data.spark,
        [
            lambda: out.tick_archive().upsert(resolved_ticks, CANDLE_KEY),
            lambda: out.report("unlisted_markets").replace(
                markets.filter_unlisted_markets(requested_markets)
            ),
            refresh_snapshot,
            *_build_signal_write_tasks(candles, out),
        ],
    )
    if feed:
        append_to_feed(out, resolved_ticks, candles.filter(IS_RESOLVED))
    return sampled, candles


def append_to_feed(out: Outputs, ticks: DataFrame, candles: DataFrame) -> None:
    """Append the ticks of ``candles`` and the signals of resolved candles, skipping records already in the feed.

    The archive overwrites re-exported candles, so it cannot be a streaming source. The feed stores
    each tick once, as first exported, and appends a signal again only if it has changed.
    """
    signals = project(
        add_columns(
            candles.filter(IS_RESOLVED),
            body=f"to_json(struct(market_id, candle_ts, {', '.join(VERDICT_COLUMNS)}))",
        ),
        "candle_ts",
        "resolved_at",
        "body",
        seq="xxhash64(body, resolved_at)",
        file_name="concat(market_id, '.json')",
    )
    for name, df, dedup_keys in (
        (
            "tick_archive",
            add_columns(ticks, btc_usd="double(NULL)"),
            ["market_id", "datetime", "seq"],
        ),
        ("resolution_files", signals, ["seq"]),
    ):
        feed = out.feed(name)
        feed.append(
            materialize(
                df.join(
                    feed.read(feed.partitions_of(candles).__contains__),
                    dedup_keys,
                    "left_anti",
                )
            )
        )


@scratch_scope()
def publish_latest_ticks(data: Dataset, out: Outputs) -> DataFrame:
    """Overwrite the JSON snapshot with each series' latest archived tick, excluding the outcome columns."""
    ticks = tick_ops.coalesce_legacy_spot(data.read("tick_archive")).selectExpr(
        *TICK_SNAPSHOT
    )
    return out.latest_ticks().replace(tick_ops.get_latest_tick_per_series(ticks)).read()


def enrich_candles(
    requested_markets: DataFrame, bars: DataFrame, candle_seconds: int
) -> DataFrame:
    """Return every listed market with its opening prices, outcomes and indicators."""
    return indicators.attach_indicators(
        markets.resolve(
            requested_markets, bar_ops.pivot_bars_by_candle(bars), candle_seconds
        ),
        bars,
    )


def _decode_markets_and_bars(data: Dataset) -> list[DataFrame]:
    """Decode and materialize the markets and bars once for reuse by downstream steps."""
    return run_concurrently(
        data.spark,
        [
            lambda: materialize(load_requested_markets(data)),
            lambda: materialize(load_merged_bars(data)),
        ],
    )


def _build_signal_write_tasks(
    candles: DataFrame, out: Outputs
) -> list[Callable[[], object]]:
    """Return write tasks that publish signals for resolved markets and report unresolved markets."""
    resolved = candles.filter(IS_RESOLVED)
    unresolved = candles.filter(f"NOT {IS_RESOLVED}").selectExpr(
        *CANDLE_KEY, "market_id"
    )
    return [
        lambda: out.signals().upsert(resolved, CANDLE_KEY, scope=resolved),
        lambda: out.report("unresolved_markets").replace(unresolved),
    ]
