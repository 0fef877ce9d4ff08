"""Data quality queries: profiling and completeness checks for recorded ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.operators import bars, ticks
from candleodds.plans import conforming, studies
from candleodds.reports import quality
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import estimate_sort_partitions


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("tick_archive")


def _load_ticks_with_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.with_recorded_moves(_archive(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality study and return the archive's feature coverage for each strategy."""
    return studies.data_quality_study(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )


def archive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the archive's files, rows, markets and time range per series."""
    return quality.summarize_table(_archive(spark, data_dir), "datetime", ["series"])


def describe_tick_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the five price columns."""
    return quality.describe_prices(
        ticks.coalesce_legacy_spot(_archive(spark, data_dir))
    )


def approx_tick_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market counts and quartiles per day and price column in a single low-cost pass."""
    return quality.compute_approx_profile(
        ticks.coalesce_legacy_spot(_archive(spark, data_dir))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each stored column of the archive."""
    return quality.null_profile(_archive(spark, data_dir))


def null_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the YES price null rate at each tick position within a candle."""
    return quality.null_rate_by_position(_archive(spark, data_dir))


def null_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the run lengths of consecutive ticks with a null YES price."""
    return quality.compute_null_run_lengths(_archive(spark, data_dir))


def market_tick_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten markets by tick count and the top ten by missing quote rate."""
    return quality.rank_markets(_archive(spark, data_dir))


def availability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's coverage per minute."""
    return quality.availability_timeline(_load_ticks_with_moves(spark, data_dir))


def market_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's coverage per market."""
    return quality.compute_market_completeness(_load_ticks_with_moves(spark, data_dir))


def candle_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count markets by coverage level for each venue."""
    return quality.candle_completeness(_load_ticks_with_moves(spark, data_dir))


def cumulative_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts, in tick order, of rows valid for one venue and for all three."""
    return quality.cumulative_valid_rows(_load_ticks_with_moves(spark, data_dir))


def missing_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buffered candles that have no stored bar, per series and venue."""
    data = Dataset(spark, data_dir)
    return quality.missing_opens(
        data.read("tick_buffer"), bars.pivot_bars_by_candle(data.read("bar_history"))
    )


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive bucketed by market, then find each market's sampling gaps without a shuffle."""
    data = Dataset(spark, data_dir)
    # Each bucket is sorted by a single task, so scale the bucket count with the archive size.
    num_buckets = (
        estimate_sort_partitions(data.read("tick_archive"))
        or spark.sparkContext.defaultParallelism
    )
    return quality.compute_sampling_gaps(
        conforming.conform_tick_archive(data, Outputs.temporary(spark, num_buckets))
    )
