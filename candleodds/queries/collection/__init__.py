"""Data collection queries, from raw payloads to archived candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.operators import bars, feeds, indicators, markets, sampling
from candleodds.plans import collector, conforming
from candleodds.sources import schemas
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import materialize_for_reuse, materialize


def collect_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector end to end and return the enriched one-second ticks that it archived."""
    archived_ticks = collector.collect_candles(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return archived_ticks.selectExpr(*schemas.SAMPLED_TICKS, *schemas.CANDLE_CONSTANTS)


def export_closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the buffered ticks of resolved markets with their open prices, outcomes and indicators."""
    return collector.export_closed_candles(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )


def sample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each market's latest quotes and spot prices at one-second intervals."""
    data = Dataset(spark, data_dir)
    return sampling.sample_ticks(
        data.read("feed_messages"),
        materialize(markets.catalog(collector.load_requested_markets(data))),
    )


def resolve_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome published in each market's signal, either official or derived from the exchange bar."""
    return collector.resolve_markets(Dataset(spark, data_dir), Outputs.temporary(spark))


def market_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markets listed by the market operator, with their YES and NO tokens."""
    return collector.build_catalog(Dataset(spark, data_dir), Outputs.temporary(spark))


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all quotes from the market operator's socket feed and add their market and side."""
    data = Dataset(spark, data_dir)
    return feeds.decode_quotes(
        data.read("feed_messages"),
        materialize_for_reuse(markets.catalog(collector.load_requested_markets(data))),
    )


def decode_spot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all spot prices from the three exchanges and the market operator."""
    return feeds.decode_spot_prices(Dataset(spark, data_dir).read("feed_messages"))


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode exchange bar pages into a common schema, keeping the latest version of each bar."""
    return bars.decode_bars(Dataset(spark, data_dir).read("bar_pages"))


def upsert_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ingested bar pages into the bar history and return the updated table."""
    return collector.update_bar_history(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and previous-bar indicators as of each stored bar's open."""
    return indicators.compute_candle_indicators(
        bars.deduplicate_bars(Dataset(spark, data_dir).read("bar_history"))
    )


def latest_tick_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived tick per series, as published in the JSON snapshot for scoring."""
    return collector.publish_latest_ticks(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )


def conform_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine tick files from all schema versions into one table with the current schema."""
    return conforming.conform_tick_archive(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
