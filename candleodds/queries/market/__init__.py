"""Market analysis queries: bar trends and quote patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.operators import bars, indicators
from candleodds.plans import studies
from candleodds.reports import market
from candleodds.settings import PRIMARY_VENUE
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import BAR_KEY
from candleodds.sources.scratch import materialize_for_reuse


def _load_primary_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    history = (
        Dataset(spark, data_dir)
        .read("bar_history")
        .filter(f"venue = '{PRIMARY_VENUE}'")
    )
    return indicators.compute_moving_averages(bars.deduplicate_bars(history))


def _load_complete_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    open_prices = bars.pivot_bars_by_candle(data.read("bar_history"))
    return market.with_moves(data.read("tick_buffer"), open_prices).filter(
        market.IS_COMPLETE
    )


def market_study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the market study and return data volume and completeness per series."""
    return studies.market_study(Dataset(spark, data_dir), Outputs.temporary(spark))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's moving averages, return and direction."""
    averages = indicators.compute_moving_averages(
        bars.deduplicate_bars(Dataset(spark, data_dir).read("bar_history"))
    )
    return averages.selectExpr(
        *BAR_KEY, "close", *indicators.MOVING_AVERAGE_COLUMNS, "return_pct", "direction"
    )


def direction_by_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise closing direction for bars that open above or below each moving average."""
    return market.direction_by_moving_average(
        _load_primary_moving_averages(spark, data_dir)
    )


def direction_by_ema_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise closing direction for the eight regimes defined by a bar's open relative to three EMAs."""
    return market.direction_by_ema_regime(
        _load_primary_moving_averages(spark, data_dir)
    )


def return_histogram_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of returns for bars above and below each moving average."""
    return market.return_histogram_by_average(
        _load_primary_moving_averages(spark, data_dir)
    )


def stats_by_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price move, quote and spread statistics for each ten-second bucket of a candle."""
    return market.stats_by_time_bucket(_load_complete_ticks(spark, data_dir))


def closing_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the markets that were up, down or flat on their last complete tick."""
    return market.closing_direction(
        market.get_closing_moves(_load_complete_ticks(spark, data_dir))
    )


def closing_move_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of closing price moves across markets."""
    return market.closing_move_histogram(
        materialize_for_reuse(
            market.get_closing_moves(_load_complete_ticks(spark, data_dir))
        )
    )


def opening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quotes at each of the first 20 tick positions in a market."""
    return market.opening_profile(Dataset(spark, data_dir).read("tick_archive"))


def mispricing_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure YES underpricing and overpricing by spot price move."""
    return market.mispricing_by_move(Dataset(spark, data_dir).read("tick_archive"))
