"""Tests for stop-losses, settlement and user-defined strategies."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candleodds.functions.expressions import add_columns
from candleodds.operators.kernels import find_previous_at_most
from candleodds.plans import custom
from candleodds.reports import candles, comparison, scenarios
from candleodds.sources import schemas
from candleodds.strategies import EntryRules
from tests.building import at, settings, make_df, values

STOP_LOSS_LEDGER_SCHEMA = schemas.LEDGER | {"stop_loss_delta": "double"}


def _quotes(spark, *prices, **defaults):
    return make_df(
        spark,
        schemas.TICK_ARCHIVE,
        *({"yes_price": price} for price in prices),
        no_price=0.5,
        **defaults,
    )


def _make_outcome_signal(spark, resolved_yes=True):
    return make_df(
        spark, schemas.SIGNALS, {"resolved_yes": resolved_yes, "resolved_at": at(400)}
    )


@given(
    st.lists(st.one_of(st.integers(0, 9), st.just(np.nan)), min_size=1, max_size=70),
    st.integers(-1, 9),
)
def test_find_previous_at_most_matches_linear_search(prices, limit):
    positions = np.arange(len(prices) + 1)
    actual = find_previous_at_most(
        np.array(prices, dtype=float), positions, np.full(len(positions), limit)
    )
    expected = [
        max((i for i in range(position) if prices[i] <= limit), default=-1)
        for position in positions
    ]
    assert np.maximum(actual, -1).tolist() == expected


def test_backtest_skips_ticks_with_null_probability(spark):
    strategy = custom.FormulaStrategy("picky", "IF(yes_price < 0.45, 0.9, NULL)")
    ledger_df = custom.backtest(
        _quotes(spark, 0.4, 0.5, None), _make_outcome_signal(spark), [strategy]
    )
    assert values(ledger_df, "yes_price", "exit_reason") == [(0.4, "resolved")]


@dataclass(frozen=True)
class CountingStrategy:
    """Test strategy that encodes the number of training ticks in its predicted probability."""

    strategy_id: str = "counting"
    entry_rules: EntryRules = EntryRules()
    stop_loss_delta: float | None = None
    seen: int = 0

    def score(self, features):
        return add_columns(features, predicted_prob=f"0.5D + {self.seen} / 10")

    def refit(self, history):
        return replace(self, seen=history.count())


class IncrementalCountingStrategy(CountingStrategy):
    """Variant of CountingStrategy that updates incrementally from newly closed markets."""

    def update(self, newly_closed):
        return replace(self, seen=self.seen + newly_closed.count())


@pytest.mark.parametrize(
    "strategy",
    [CountingStrategy(), IncrementalCountingStrategy()],
    ids=["refit", "update"],
)
def test_refit_uses_only_markets_closed_before_its_period(spark, strategy):
    tick_times = [
        ("first", 10),
        ("first", 20),
        ("straddling", 290),
        ("straddling", 310),
        ("last", 610),
    ]
    ticks = (
        {"market_id": market, "datetime": at(second)} for market, second in tick_times
    )
    archive_df = make_df(
        spark, schemas.TICK_ARCHIVE, *ticks, yes_price=0.4, no_price=0.6
    )
    ledger_df = custom.backtest(
        archive_df, _make_outcome_signal(spark), [strategy], refit_seconds=300
    )
    assert values(ledger_df, "predicted_prob", order="opened_at") == pytest.approx(
        [0.5, 0.5, 0.5, 0.7, 0.9]
    )


def test_empirical_strategy_trades_only_after_fitting(spark):
    ticks = (
        {
            "market_id": f"m{candle}",
            "datetime": at(300 * candle + second),
            "btc_binance": 100 + second / 1000,
        }
        for candle in range(2)
        for second in range(25)
    )
    archive_df = make_df(
        spark,
        schemas.TICK_ARCHIVE,
        *ticks,
        yes_price=0.9,
        no_price=0.1,
        open_btc_binance=100.0,
    )
    ledger_df = custom.backtest(
        archive_df,
        _make_outcome_signal(spark),
        [custom.EmpiricalStrategy()],
        refit_seconds=300,
    )
    assert values(ledger_df, "market_id", "predicted_prob") == [("m1", 1.0)] * 10


def test_filter_trades_drops_null_edge_but_treats_null_move_as_nonzero(spark):
    ledger_df = make_df(
        spark,
        schemas.LEDGER,
        {"edge": 0.05},
        {"edge": None},
        {"edge": 0.05, "pct_change_binance": 0.0},
        {"edge": 0.049},
    )
    assert values(
        scenarios.filter_trades(ledger_df, min_edge=0.05, nonzero_move=True), "trade_id"
    ) == ["t0"]
    with pytest.raises(TypeError):
        scenarios.filter_trades(ledger_df, least_edge=0.05)


def test_pnl_matrix_keeps_markets_traded_by_all_selected_strategies(spark):
    trades = [
        ("a", "m1", 1.0),
        ("a", "m1", 0.5),
        ("b", "m1", -1.0),
        ("a", "m2", 2.0),
        ("c", "m3", 1.0),
    ]
    ledger_df = make_df(
        spark,
        schemas.LEDGER,
        *(dict(zip(("strategy_id", "market_id", "pnl"), trade)) for trade in trades),
    )
    matrix_df = comparison.pnl_matrix(
        candles.aggregate_candle_results(ledger_df), ["a", "b"]
    )
    assert values(matrix_df, "market_id", "a", "b") == [("m1", 1.5, -1.0)]


def test_backtest_handles_many_refits_without_looping(spark):
    ticks = (
        {"market_id": f"m{candle}", "datetime": at(300 * candle)}
        for candle in range(11_000)
    )
    archive_df = make_df(
        spark, schemas.TICK_ARCHIVE, *ticks, yes_price=0.9, no_price=0.1
    )
    strategy = custom.EmpiricalStrategy(entry_rules=EntryRules())
    assert (
        custom.backtest(
            archive_df, _make_outcome_signal(spark), [strategy], refit_seconds=300
        ).count()
        == 11_000 - 10
    )
