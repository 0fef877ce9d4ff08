"""End-to-end paper trading batch job, from raw feed messages to a settled ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns
from candleodds.models.scoring import ActiveModels
from candleodds.operators import trading
from candleodds.operators.features import serving_features
from candleodds.operators.ordered import with_scans, running_count
from candleodds.operators.signals import earliest_signals
from candleodds.operators.skew import join_by_key
from candleodds.operators.ticks import enrich
from candleodds.plans.collector import run_collector
from candleodds.reports.trades import settlement_summary
from candleodds.session import run_concurrently
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import CANDLE_KEY
from candleodds.sources.scratch import (
    keeping_result,
    materialize_for_reuse,
    materialize,
)
from candleodds.strategies import trading_rules_from_configs

# Hash the series name because it is arbitrary text and may contain the ID delimiter.
_TRADE_ID_EXPR = "concat_ws(':', strategy_id, string(unix_micros(opened_at)), string(candle_ts), md5(series))"


@keeping_result
def collect_and_trade(data: Dataset, out: Outputs) -> DataFrame:
    """Run the collector, paper trade on every sampled tick, and settle trades using the published signals.

    Opening a trade does not require a market outcome. Unresolved markets are traded but not archived, and
    their trades stay in ``live_trades`` until a later run can settle them. Markets that share an ID are
    treated as one market when computing exits. Returns the ledger with each trade's ``series`` and ``candle_ts``.
    """
    sampled_ticks, candles = run_collector(data, out)
    # Break ties between ticks with the same market ID and timestamp by series, then candle.
    ranked_candles = with_scans(
        candles.select(*CANDLE_KEY, "market_id"),
        ["market_id"],
        CANDLE_KEY,
        seq=running_count(),
    )
    ticks = join_by_key(
        sampled_ticks,
        materialize_for_reuse(ranked_candles.drop("market_id")),
        CANDLE_KEY,
        "datetime",
    )
    enriched_ticks = add_columns(
        enrich(ticks, candles, data.candle_seconds), btc_usd="double(NULL)"
    )
    features = serving_features(
        enriched_ticks, [*CANDLE_KEY, "btc_binance"], data.candle_seconds
    )

    strategies = trading_rules_from_configs(
        data.read("strategy_configs"), data.candle_seconds
    )
    eligible_entries = ActiveModels(strategies, data.read("model_versions")).entries(
        features
    )
    opened_trades = materialize(
        add_columns(
            trading.open_trades(eligible_entries, [*CANDLE_KEY, "stop_loss_delta"]),
            trade_id=_TRADE_ID_EXPR,
        )
    )
    outcomes = earliest_signals(
        add_columns(out.signals().read(), seq=f"struct({', '.join(CANDLE_KEY)})")
    )
    ledger = materialize(
        trading.settle(
            trading.apply_stops(trading.with_outcomes(opened_trades, outcomes), ticks)
        )
    )

    summary = settlement_summary(ledger.filter("archived AND pnl IS NOT NULL"))
    run_concurrently(
        data.spark,
        [
            lambda: out.book_trades(ledger),
            lambda: out.report("settlements").replace(summary),
        ],
    )
    return ledger
