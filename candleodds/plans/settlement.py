"""Jobs that close open trades in the ledger by stop-loss or market outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.operators import signals, trading
from candleodds.operators.skew import join_by_key
from candleodds.reports.trades import settlement_summary
from candleodds.session import run_concurrently
from candleodds.sources.ledgers import conform_trades, to_current_schema
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import QUOTE_COLUMNS, TICK_ORDER
from candleodds.sources.scratch import (
    keeping_result,
    materialize_for_reuse,
    materialize,
)


def read_signals(data: Dataset, out: Outputs) -> DataFrame:
    """Return each market's outcome and report temporary, malformed or unresolved signal files as rejected."""
    signal_files = materialize_for_reuse(
        signals.decode_signal_files(data.read("resolution_files"))
    )
    out.report("rejected_signals").replace(signals.rejected_signals(signal_files))
    return signals.earliest_signals(signals.valid_signals(signal_files))


@keeping_result
def settle_ledger(
    data: Dataset, out: Outputs, outcomes: DataFrame | None = None
) -> DataFrame:
    """Settle open trades, archive all trades in resolved markets and keep the rest in the live ledger.

    ``outcomes`` defaults to the dataset's signal files; the collector's ``signals`` table is also accepted.
    """
    if outcomes is None:
        outcomes = signals.market_outcomes(data.read("resolution_files"))
    settled_ledger = materialize(
        trading.settle(trading.with_outcomes(data.read("trade_ledger"), outcomes))
    )
    summary = settlement_summary(
        conform_trades(settled_ledger.filter("archived AND pnl IS NOT NULL"))
    )
    run_concurrently(
        data.spark,
        [
            lambda: out.book_trades(to_current_schema(settled_ledger, "archived")),
            lambda: out.report("settlements").replace(summary),
        ],
    )
    return settled_ledger


def with_stop_loss(trades: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``stop_loss_delta`` from each trade's strategy config, or null if it is not configured."""
    deltas = configs.selectExpr("strategy_id", "stop_loss_delta")
    return join_by_key(trades, deltas, ["strategy_id"], "trade_id", "left")


@keeping_result
def stop_losses(data: Dataset, out: Outputs) -> DataFrame:
    """Apply stop-losses to open trades, upsert the result into the ledger and return the evaluated trades."""
    trades = with_stop_loss(
        to_current_schema(data.read("trade_ledger")), data.read("strategy_configs")
    )
    has_active_stop = f"({trading.IS_OPEN} AND stop_loss_delta IS NOT NULL)"
    candidate_trades = materialize_for_reuse(
        trading.without_stray_exits(trades.filter(has_active_stop))
    )
    quotes = data.read("tick_archive").selectExpr(
        "market_id", *TICK_ORDER, *QUOTE_COLUMNS
    )
    matched_quotes = join_by_key(
        quotes,
        materialize_for_reuse(candidate_trades.select("market_id").distinct()),
        ["market_id"],
        "seq",
        "left_semi",
    )
    evaluated_trades = materialize(
        trading.apply_stops(candidate_trades, materialize_for_reuse(matched_quotes))
    )
    out.ledger().upsert(
        trades.filter(f"NOT {has_active_stop}").unionByName(evaluated_trades),
        ["trade_id"],
        scope=trades,
    )
    return evaluated_trades
