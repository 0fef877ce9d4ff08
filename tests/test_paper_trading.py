"""Tests for the paper trading loop on synthetic messages: a win, a stop-loss exit and an unresolved market."""

from __future__ import annotations

import pytest

from candleodds.plans.backtests import backtest_configured
from candleodds.plans.paper_trading import collect_and_trade
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from tests.building import at, append_rows, quotes, make_response, values

EXIT_COLUMNS = ("market_id", "opened_at", "exit_reason", "resolved_at", "pnl")


def test_trade_in_unresolved_market_stays_open_until_resolution(landing, out, tmp_path):
    # The model always predicts 0.5, and entries are allowed only with exactly 290 seconds remaining.
    rules = {
        "stop_loss_delta": 0.125,
        "entry_rules": {"min_time": 290, "max_time": 290},
    }
    append_rows(
        landing,
        "strategy_configs",
        {"strategy_id": "even", "features": ["spread"]} | rules,
    )
    version = {
        "model_id": "v",
        "config_id": "even",
        "trained_at": at(-1),
        "feature_names": ["spread"],
    }
    append_rows(
        landing,
        "model_versions",
        version,
        artifact={"intercept": 0, "weights": [0], "means": [0], "scales": [1]},
    )
    opening_quotes = [
        quotes(market, 300 * candle, 0.25)
        for candle, market in enumerate(("won", "fell", "undecided"))
    ]
    append_rows(
        landing,
        "feed_messages",
        *opening_quotes,
        quotes("fell", 399.5, 0.125),
        {"venue": "operator", "payload": '[{"cut'},
    )
    responses = (
        make_response("won", 0, 310, "1"),
        make_response("fell", 1, 610, "1"),
        make_response("undecided", 2, 590),
    )
    append_rows(landing, "market_responses", *responses)

    closed_trades = [
        ("won", at(10), "resolved", at(310), pytest.approx(2.92)),
        ("fell", at(310), "stop_loss", at(400), -0.5),
    ]
    ledger = collect_and_trade(landing, out)
    assert values(ledger, *EXIT_COLUMNS, order="opened_at") == [
        *closed_trades,
        ("undecided", at(610), None, None, None),
    ]
    assert values(out.ledger("live_trades").read(), "market_id") == ["undecided"]
    overall = out.report("settlements").read().filter("scope = 'overall'")
    assert values(overall, "trades", "wins", "roi") == [(2, 1, pytest.approx(121))]

    replay_paths = {
        "tick_archive": out.path("tick_archive"),
        "resolution_files": out.path("signals"),
    }
    replayed = backtest_configured(
        Dataset(out.spark, landing.root, **replay_paths),
        Outputs(out.spark, tmp_path / "replay"),
    )
    assert values(replayed, *EXIT_COLUMNS, order="opened_at") == closed_trades

    append_rows(landing, "market_responses", make_response("undecided", 2, 950, "0"))
    collect_and_trade(landing, out)
    assert out.ledger("live_trades").read().isEmpty()
    losing_trade = ("undecided", at(610), "resolved", at(950), -1)
    assert values(out.booked_trades(), *EXIT_COLUMNS, order="opened_at") == [
        *closed_trades,
        losing_trade,
    ]
    assert (out.tick_archive().read().count(), out.signals().read().count()) == (900, 3)
