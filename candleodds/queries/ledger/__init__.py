"""Ledger analytics queries: strategy performance, calibration and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from candleodds.plans import studies
from candleodds.reports import candles, comparison, scenarios, significance, trades
from candleodds.sources.ledgers import read_ledger
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import materialize_for_reuse

_BIN_COLUMNS = ("bin", "bin_lo", "bin_hi")
_RESULT_COLUMNS = ("trades", "win_rate", "total_pnl")
_AVERAGE_COLUMNS = ("avg_edge", "avg_yes_price", "avg_predicted_prob")


def _read_closed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades with a realised P&L, including those closed by stop-loss."""
    return read_ledger(spark, Dataset(spark, data_dir).path("trade_ledger"), "pnl")


def _read_trades_and_scenarios(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the closed trades and the filter scenarios."""
    return _read_closed_trades(spark, data_dir), Dataset(spark, data_dir).read(
        "filter_scenarios"
    )


def _read_resolved_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trades held until market resolution."""
    return read_ledger(spark, Dataset(spark, data_dir).path("trade_ledger"), "outcome")


def _load_strategy_candle_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per-candle results for closed trades with a non-null ``strategy_id``."""
    closed_trades = read_ledger(
        spark, {Dataset(spark, data_dir).path("trade_ledger"): None}, "pnl"
    )
    return materialize_for_reuse(
        candles.aggregate_candle_results(
            closed_trades.filter("strategy_id IS NOT NULL")
        ).drop("resolved_yes")
    )


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model comparison and return each strategy's results since the baseline's first closed trade."""
    summary = studies.model_comparison_study(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    metric_columns = ("trades", "markets", "wins", "win_rate", "total_pnl", "roi")
    return summary.selectExpr(
        "strategy_id",
        *metric_columns,
        *_AVERAGE_COLUMNS,
        "first_opened_at",
        "last_opened_at",
    )


def edge_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edge study and return each strategy's results by side."""
    return studies.edge_study(Dataset(spark, data_dir), Outputs.temporary(spark))


def filtered_trades_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filtered trades study with the standard entry rules and return each strategy's results."""
    return studies.filtered_trades_study(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    ).drop("profitable_share")


def trade_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``entry_gate_study`` and return each strategy's results above and below the entry thresholds."""
    return studies.entry_gate_study(Dataset(spark, data_dir), Outputs.temporary(spark))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all closed trades per strategy: counts by side, wins, returns and averages."""
    metric_columns = (
        "trades",
        "markets",
        "yes_trades",
        "no_trades",
        "wins",
        "win_rate",
        "total_pnl",
        "roi",
    )
    return trades.summary(_read_closed_trades(spark, data_dir)).selectExpr(
        "strategy_id", *metric_columns, *_AVERAGE_COLUMNS
    )


def pnl_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade results by strategy, side and predicted edge."""
    binned = trades.pnl_by_edge(_read_resolved_trades(spark, data_dir))
    return binned.selectExpr(
        "strategy_id",
        "side",
        *_BIN_COLUMNS,
        "trades",
        "avg_edge",
        "win_rate",
        "total_pnl",
    )


def pnl_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade results by strategy and time remaining at entry."""
    binned = trades.breakdown(
        _read_closed_trades(spark, data_dir), "time_remaining", trades.TIME_BINS
    )
    return binned.selectExpr("strategy_id", "bin_lo", "bin_hi", *_RESULT_COLUMNS)


def pnl_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade results by strategy and YES price at entry."""
    binned = trades.breakdown(
        _read_closed_trades(spark, data_dir), "yes_price", trades.PRICE_BINS
    )
    return binned.selectExpr("strategy_id", *_BIN_COLUMNS, *_RESULT_COLUMNS)


def pnl_by_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade results by strategy, side and spot price move at entry."""
    return trades.pnl_by_move(_read_resolved_trades(spark, data_dir)).selectExpr(
        "strategy_id", "side", *_BIN_COLUMNS, *_RESULT_COLUMNS
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed YES rate per strategy and predicted probability bin."""
    binned = trades.calibration(_read_resolved_trades(spark, data_dir))
    return binned.selectExpr(
        "strategy_id",
        *_BIN_COLUMNS,
        "trades",
        "avg_predicted_prob AS mean_prob",
        "win_rate AS yes_rate",
    )


def edge_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean P&L by time remaining and edge."""
    return trades.edge_time_grid(_read_closed_trades(spark, data_dir))


def win_rate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the traded side by time remaining and edge."""
    return trades.win_rate_grid(_read_resolved_trades(spark, data_dir))


def edge_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted edge with realised P&L per trade."""
    return trades.edge_realisation(_read_resolved_trades(spark, data_dir))


def edge_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 30 minimum edge thresholds and rank the top five per strategy."""
    return trades.edge_sweep(_read_resolved_trades(spark, data_dir))


def probability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 19 minimum probability thresholds."""
    return trades.probability_sweep(_read_resolved_trades(spark, data_dir))


def breakeven_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trades that met both entry thresholds but were not expected to cover the fee."""
    return trades.breakeven_audit(_read_resolved_trades(spark, data_dir))


def no_side_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hypothetical P&L of buying NO where the model favoured that side."""
    return trades.no_side_opportunities(_read_resolved_trades(spark, data_dir))


def cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's trade-level equity curve."""
    return trades.cumulative_pnl(_read_closed_trades(spark, data_dir))


def candle_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each strategy's market-level results and equity curve."""
    return candles.candle_curve(
        candles.aggregate_candle_results(_read_closed_trades(spark, data_dir))
    )


def candle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each strategy's share of profitable candles and its typical, worst and best candle results."""
    return candles.candle_summary(
        candles.aggregate_candle_results(_read_closed_trades(spark, data_dir))
    )


def candle_result_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of P&L and trade count per candle."""
    return candles.result_histograms(
        candles.aggregate_candle_results(_read_closed_trades(spark, data_dir))
    )


def concentration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the relationship between per-candle trade count and P&L for each strategy."""
    return candles.concentration_trend(
        candles.aggregate_candle_results(_read_closed_trades(spark, data_dir))
    )


def filter_scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hypothetical results per strategy and filter scenario."""
    return scenarios.scenario_report(*_read_trades_and_scenarios(spark, data_dir))


def filter_scenario_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity curves per strategy and filter scenario, including each candle's first entry time."""
    curves = scenarios.scenario_curves(*_read_trades_and_scenarios(spark, data_dir))
    candle_columns = (
        "market_id",
        "trades",
        "total_pnl AS candle_pnl",
        "first_opened_at",
        "candle_index",
        "running_pnl",
    )
    return curves.selectExpr(*scenarios.SCENARIO_STRATEGY_KEY, *candle_columns)


def filter_scenario_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each strategy's P&L by edge and YES price, using bins that span each filter scenario's range."""
    return scenarios.compute_range_breakdown(
        *_read_trades_and_scenarios(spark, data_dir)
    )


def scenario_candle_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candle-level cumulative P&L per strategy and filter scenario."""
    curves = scenarios.scenario_curves(*_read_trades_and_scenarios(spark, data_dir))
    candle_columns = ("market_id", "candle_index", "trades", "total_pnl", "running_pnl")
    return curves.selectExpr(*scenarios.SCENARIO_STRATEGY_KEY, *candle_columns)


def scenario_pnl_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades matching each scenario into one-cent edge bins, starting at its minimum edge."""
    binned = scenarios.scenario_breakdown(
        *_read_trades_and_scenarios(spark, data_dir),
        "edge",
        scenarios.SCENARIO_EDGE_BINS,
    )
    return binned.selectExpr(
        *scenarios.SCENARIO_STRATEGY_KEY, *_BIN_COLUMNS, *_RESULT_COLUMNS
    )


def scenario_pnl_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades matching each scenario into five-cent YES price bins, starting at its minimum price."""
    binned = scenarios.scenario_breakdown(
        *_read_trades_and_scenarios(spark, data_dir),
        "yes_price",
        scenarios.SCENARIO_PRICE_BINS,
    )
    return binned.selectExpr(
        *scenarios.SCENARIO_STRATEGY_KEY, *_BIN_COLUMNS, *_RESULT_COLUMNS
    )


def robust_move_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1st to 99th percentile range of spot price moves at entry."""
    return scenarios.compute_percentile_range(_read_closed_trades(spark, data_dir))


def shared_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each strategy's results on the markets traded by all strategies."""
    return comparison.shared_market_summary(
        _load_strategy_candle_results(spark, data_dir)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of strategies on the markets that both traded."""
    return comparison.head_to_head(_load_strategy_candle_results(spark, data_dir))


def strategy_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between the strategies' per-candle results."""
    return comparison.strategy_correlation(
        _load_strategy_candle_results(spark, data_dir)
    )


def ensemble_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined equity curve of all strategies along with their individual curves."""
    return comparison.ensemble_curve(_load_strategy_candle_results(spark, data_dir))


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared markets by the number of profitable strategies."""
    return comparison.ensemble_votes(_load_strategy_candle_results(spark, data_dir))
