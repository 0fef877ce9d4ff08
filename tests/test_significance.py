"""Tests for the binomial upper tail against exact fractions, and for edge significance on synthetic trades."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleodds.functions.binomial import binomial_upper_tail
from candleodds.reports.significance import compute_edge_significance
from candleodds.sources import schemas
from tests.building import at, make_df, values


def _exact_binomial_p_value(successes: int, trials: int, p: float) -> float:
    numer, denom = p.as_integer_ratio()
    terms = (
        math.comb(trials, k) * numer**k * (denom - numer) ** (trials - k)
        for k in range(max(successes, 0), trials + 1)
    )
    return float(Fraction(sum(terms), denom**trials))


@settings(deadline=None, max_examples=300)
@given(st.integers(-1, 121), st.integers(0, 120), st.floats(1e-9, 1) | st.just(0.0))
def test_upper_tail_matches_exact_p_value(successes, trials, p):
    assert binomial_upper_tail(successes, trials, p) == pytest.approx(
        _exact_binomial_p_value(successes, trials, p), 1e-11, 1e-300
    )


@pytest.mark.parametrize("successes", [900, 1_124, 1_125, 1_126, 1_200, 1_400])
def test_upper_tail_is_accurate_on_both_sides_of_mean(successes):
    assert binomial_upper_tail(successes, 3_000, 0.375) == pytest.approx(
        _exact_binomial_p_value(successes, 3_000, 0.375), 1e-12, 0
    )


def test_upper_tail_retains_precision_for_a_trillion_trials():
    half = 5 * 10**11
    assert binomial_upper_tail(half + 1, 2 * half + 1, 0.5) == pytest.approx(0.5, 1e-9)
    assert binomial_upper_tail(half + 10**6, 2 * half, 0.5) == pytest.approx(
        math.erfc((2 - 1e-6) / math.sqrt(2)) / 2, 1e-9
    )


def test_edge_significance_uses_signal_outcomes_at_trade_and_market_level(spark):
    trades = make_df(
        spark,
        schemas.LEDGER,
        {"market_id": "up", "side": "NO", "no_price": 0.245, "opened_at": at(1)},
        {"market_id": "up", "exit_reason": "stop_loss", "pnl": -0.3},
        {"market_id": "up", "yes_price": 0.245},
        {"market_id": "down", "yes_price": 0.0},
        {"market_id": "down", "side": "no"},
        {"market_id": "down", "side": "NO", "no_price": 0.98},
        {"market_id": "unsignalled"},
        {"market_id": "down", "strategy_id": "dear", "yes_price": 0.99},
        *[{"market_id": "up", "strategy_id": "sure"}] * 50,
        **{"strategy_id": "mixed", "side": "YES", "yes_price": 0.49, "no_price": 0.49},
    )
    outcomes = make_df(
        spark,
        schemas.SIGNALS,
        *({"market_id": m, "resolved_yes": m == "up"} for m in ("up", "down")),
    )
    significance = compute_edge_significance(trades, outcomes)
    assert values(significance, *significance.columns, order="strategy_id unit") == [
        ("dear", "market", 1, 0, 0, 1, 1),
        ("dear", "trade", 1, 0, 0, 1, 1),
        pytest.approx(("mixed", "market", 2, 1, 0.5, 0.625, 1 - 0.375**2)),
        pytest.approx(("mixed", "trade", 4, 3, 0.75, 0.5, 5 / 16)),
        pytest.approx(("sure", "market", 1, 1, 1, 0.5, 0.5)),
        ("sure", "trade", 50, 50, 1, pytest.approx(0.5), 1e-12),
    ]
