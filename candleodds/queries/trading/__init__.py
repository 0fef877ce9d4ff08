"""Trading queries: tick scoring, paper trading, stop-losses, settlement and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.models import scoring
from candleodds.operators import features
from candleodds.plans import backtests, conforming, custom, paper_trading, settlement
from candleodds.reports import trades
from candleodds.sources.ledgers import read_ledger
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import CANDLE_KEY, TRADE_EXIT
from candleodds.strategies import trading_rules_from_configs

DEFAULT_STRATEGY = "logit"

_SCORE_COLUMNS = ("yes_price", "time_remaining", "predicted_prob", "edge")
_LOOKUP_TRADE_COLUMNS = (
    "seq",
    "market_id",
    "opened_at",
    "yes_price",
    "cell_n",
    "predicted_prob",
    "edge",
    "resolved_yes",
    "pnl",
)


def strategy_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tick with each strategy's point-in-time model and flag tradeable ticks."""
    dataset = Dataset(spark, data_dir)
    scored = scoring.strategy_signals(
        features.serving_features(dataset.read("tick_archive")),
        trading_rules_from_configs(dataset.read("strategy_configs")),
        dataset.read("model_versions"),
    )
    return scored.selectExpr(
        "strategy_id", *features.TICK_KEY, "model_id", *_SCORE_COLUMNS, "tradeable"
    )


def score_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability and edge for each prediction request, or the reason it could not be scored."""
    dataset = Dataset(spark, data_dir)
    strategies = trading_rules_from_configs(dataset.read("strategy_configs"))
    return scoring.score_requests(
        dataset.read("predict_requests"),
        strategies,
        dataset.read("model_versions"),
        DEFAULT_STRATEGY,
    )


def backtest_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the configured strategies on the tick archive and return their trades and exits."""
    ledger = backtests.backtest_configured(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return ledger.selectExpr(
        "strategy_id",
        "seq",
        "trade_id",
        "market_id",
        "model_id",
        "opened_at",
        *_SCORE_COLUMNS,
        *TRADE_EXIT,
    )


def collect_and_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper trade the configured strategies on the collector's ticks and settle with its resolution signals."""
    ledger = paper_trading.collect_and_trade(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return ledger.selectExpr(
        "strategy_id",
        *CANDLE_KEY,
        "opened_at",
        "trade_id",
        "market_id",
        "model_id",
        *_SCORE_COLUMNS,
        *TRADE_EXIT,
    )


def backtest_lookup_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an empirical lookup table on the first 80% of markets and return its trades on the holdout set."""
    ledger = backtests.backtest_lookup_holdout(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return ledger.selectExpr(*_LOOKUP_TRADE_COLUMNS)


def backtest_lookup_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an empirical lookup table updated after every candle, with and without a stop-loss."""
    ledger = backtests.backtest_lookup_walk_forward(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return ledger.selectExpr(*_LOOKUP_TRADE_COLUMNS, "stop_price", "pnl_with_stop")


def backtest_logistic_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accuracy and P&L for the baseline logistic model, refitted each day on all prior days."""
    return backtests.backtest_logistic_walk_forward(
        Dataset(spark, data_dir).read("tick_archive")
    )


def resolution_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each market's outcome from its first valid signal file."""
    return settlement.read_signals(Dataset(spark, data_dir), Outputs.temporary(spark))


def settle_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending resolution signals and return every trade with its settlement and archive status."""
    settled = settlement.settle_ledger(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return settled.selectExpr(
        "trade_id",
        "market_id",
        "strategy_id",
        "side",
        *TRADE_EXIT,
        "settled_now",
        "archived",
    )


def apply_stop_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open trades of strategies with a stop-loss, including exit details where it triggers."""
    evaluated_trades = settlement.stop_losses(
        Dataset(spark, data_dir), Outputs.temporary(spark)
    )
    return evaluated_trades.selectExpr(
        "trade_id",
        "strategy_id",
        "market_id",
        "yes_price",
        "exit_reason",
        "exit_price",
        "resolved_at",
        "pnl",
    )


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate closed trades by market and strategy, with overall totals."""
    return trades.settlement_summary(
        read_ledger(spark, Dataset(spark, data_dir).path("trade_ledger"), "pnl")
    )


def conform_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine ledger files of all schema versions into one table with the current schema."""
    return conforming.conform_ledger(Dataset(spark, data_dir), Outputs.temporary(spark))
