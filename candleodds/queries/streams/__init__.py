"""Streaming queries. Each runs a streaming job over all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import CANDLE_CONSTANTS, SAMPLED_TICKS
from candleodds.streaming import collector, settlements, ticks


def stream_sample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one-second ticks from streams of socket messages and market listings."""
    return ticks.sample_ticks(Dataset(spark, data_dir), Outputs.temporary(spark))


def stream_candle_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into five-minute windows per market."""
    return ticks.close_candles(Dataset(spark, data_dir), Outputs.temporary(spark)).drop(
        "closed", "late_ticks"
    )


def stream_export_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive from streams of ticks, market operator responses and bar pages."""
    return ticks.export_candles(Dataset(spark, data_dir), Outputs.temporary(spark))


def stream_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ticks sampled and enriched by the live collector, flagging those archived on market resolution."""
    collected_ticks = collector.collect_live(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return collected_ticks.select(
        *SAMPLED_TICKS, *CANDLE_CONSTANTS, "resolved_at", "archived"
    )


def stream_latest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick per series from the tick stream."""
    return ticks.track_latest_tick(Dataset(spark, data_dir), Outputs.temporary(spark))


def stream_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settlement results per market and strategy from the signal stream, with running totals."""
    return settlements.report_settlements(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
