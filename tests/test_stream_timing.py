"""Tests for streaming output after each run, using synthetic early, on-time and late data."""

from __future__ import annotations

import json

import pytest

from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import SMALL_INPUT_SETTING
from candleodds.streaming import exporter, settlements, ticks
from candleodds.streaming.collector import collect_live
from tests.building import (
    BASE_CANDLE_TS,
    at,
    append_rows,
    quotes,
    make_response,
    settings,
    signal,
    values,
)

DAY = 86_400
TRADE_DEFAULTS = {
    "side": "YES",
    "stake": 1.0,
    "yes_price": 0.5,
    "no_price": 0.5,
    "strategy_id": "careful",
}


def test_samples_market_listed_before_or_after_its_messages(landing, out):
    def run_sampler():
        counts_df = (
            ticks.sample_ticks(landing, out)
            .groupBy("market_id", "yes_price", "btc_binance")
            .count()
        )
        return values(counts_df, *counts_df.columns, order="market_id")

    append_rows(
        landing,
        "feed_messages",
        {"venue": "binance", "payload": '{"p": "7"}'},
        quotes("late", 10, 0.25),
    )
    append_rows(landing, "market_responses", make_response("early", 1, 200))
    assert run_sampler() == []
    append_rows(landing, "feed_messages", quotes("early", 305, 0.75))
    append_rows(landing, "market_responses", make_response("late", 0, DAY))
    assert run_sampler() == [("early", 0.75, 7, 295), ("late", 0.25, 7, 290)]


def _make_bar_page(received_second, *bars):
    """Build a Binance bar page row from (candle index, open, close) tuples."""
    rows = [
        [(BASE_CANDLE_TS + 300 * candle) * 1_000, open_, 200, 1, close, 5]
        for candle, open_, close in bars
    ]
    return {
        "venue": "binance",
        "received_at": at(received_second),
        "payload": json.dumps(rows),
    }


def test_late_bars_provide_open_prices_indicators_and_fallback_resolution(landing, out):
    def run_export():
        archive_df = ticks.export_candles(landing, out)
        return values(
            archive_df,
            "open_btc_binance",
            "resolved_yes_binance",
            "prev_green",
            "ema9_value",
        )

    append_rows(landing, "tick_buffer", {"yes_price": 0.5})
    append_rows(landing, "market_responses", make_response("m", 0, -5))
    assert run_export() == []
    append_rows(landing, "bar_pages", _make_bar_page(700, (-1, 100, 90), (0, 90, 95)))
    assert run_export() == [(90, True, False, None)]
    assert values(out.signals().read(), "resolved_yes", "resolved_at") == [
        (True, at(590))
    ]
    append_rows(
        landing,
        "bar_pages",
        _make_bar_page(800, *((candle, 80, 90) for candle in range(-40, 0))),
    )
    assert run_export() == [(90, True, True, pytest.approx(90))]


def test_feed_includes_ticks_for_open_market(landing, out, monkeypatch):
    append_rows(landing, "tick_buffer", {"yes_price": 0.5})
    append_rows(landing, "market_responses", make_response("m", 0, -5))
    append_rows(landing, "bar_pages", _make_bar_page(1, (0, 90, 95)))
    monkeypatch.setattr(ticks.Exporter, "flush", lambda _: None)
    assert ticks.export_candles(
        landing, out, ticks.Pace(files_per_batch=9), feed=True
    ).isEmpty()
    feed = Dataset(landing.spark, out.path("feed"))
    assert values(
        feed.read("tick_archive"), "open_btc_binance", "resolved_yes_binance"
    ) == [(90, None)]
    assert feed.read("resolution_files").isEmpty()


def test_live_collector_publishes_open_candle_and_archives_only_when_due(
    landing, out, monkeypatch
):
    def run_collector():
        counts_df = (
            collect_live(landing, out, ticks.Pace(files_per_batch=9))
            .groupBy(*group_columns)
            .count()
        )
        return values(counts_df, *counts_df.columns, order="market_id")

    # Disable the end-of-input flush so the output matches a running stream between micro-batches.
    monkeypatch.setattr(ticks.Exporter, "flush", lambda _: None)
    group_columns = (
        "market_id",
        "open_btc_binance",
        "resolved_yes_binance",
        "archived",
    )
    append_rows(
        landing, "feed_messages", quotes("first", 0, 0.25), quotes("first", 9, 0.75)
    )
    append_rows(landing, "market_responses", make_response("first", 0, -5))
    append_rows(landing, "bar_pages", _make_bar_page(1, (0, 90, 95)))
    assert run_collector() == [("first", 90, None, False, 10)]
    assert values(
        out.latest_ticks().read(), "datetime", "yes_price", "open_btc_binance"
    ) == [(at(9), 0.75, 90)]
    assert out.signals().read().isEmpty()

    append_rows(landing, "feed_messages", quotes("second", 300, 0.5))
    append_rows(landing, "market_responses", make_response("second", 1, 900))
    append_rows(landing, "bar_pages", _make_bar_page(301, (0, 90, 85)))
    assert run_collector() == [
        ("first", 90, False, True, 300),
        ("second", None, None, False, 300),
    ]
    assert values(out.latest_ticks().read(), "market_id", "datetime") == [
        ("second", at(599))
    ]
    assert values(out.signals().read(), "market_id", "resolved_at") == [
        ("first", at(590))
    ]
    assert values(out.report("unresolved_markets").read(), "market_id") == ["second"]


def test_candle_closes_on_watermark_and_still_counts_late_ticks(landing, out):
    def process_ticks(*seconds):
        append_rows(
            landing, "tick_buffer", *({"datetime": at(second)} for second in seconds)
        )
        candles_df = ticks.close_candles(landing, out, lateness_seconds=60)
        return values(
            candles_df,
            "candle_start",
            "ticks",
            "closed",
            "late_ticks",
            order="candle_start",
        )

    assert process_ticks(1, 359) == [(at(0), 1, False, 0), (at(300), 1, False, 0)]
    assert process_ticks(2, 361) == [(at(0), 2, True, 0), (at(300), 2, False, 0)]
    assert process_ticks(3, -DAY) == [
        (at(-DAY), 1, True, 1),
        (at(0), 3, True, 1),
        (at(300), 2, False, 0),
    ]
    assert values(out.table("closed_candles").read(), "candle_start", "ticks") == [
        (at(0), 2)
    ]


def _make_tick(market_id, second, yes_price):
    return {
        "market_id": market_id,
        "datetime": at(second),
        "yes_price": yes_price,
        "no_price": 0.5,
    }


def _collect_exits(ledger_df):
    return values(
        ledger_df, "market_id", "exit_reason", "resolved_at", order="market_id"
    )


def _get_market_ids_in_state(out):
    state_df = (
        out.spark.read.format("statestore")
        .option("stateVarName", "trades")
        .load(out.path("checkpoint"))
    )
    return sorted(values(state_df, "key.market_id"))


def test_overall_record_is_recomputed_from_earliest_change(landing, out):
    def run_report():
        report_df = settlements.report_settlements(landing, out)
        columns = (
            "market_id",
            "strategy_id",
            "total_pnl",
            "overall_trades",
            "overall_wins",
            "overall_pnl",
        )
        return values(report_df, *columns, order="resolved_at strategy_id")

    stopped_trade = {
        "market_id": "b",
        "strategy_id": "",
        "pnl": -0.25,
        "exit_reason": "stop_loss",
    }
    append_rows(
        landing,
        "trade_ledger",
        stopped_trade,
        *({"market_id": market} for market in "abcd"),
        **TRADE_DEFAULTS,
    )
    append_rows(
        landing,
        "resolution_files",
        signal("a", True, 0),
        signal("b", False, 2 * DAY),
        signal("c", False, 3 * DAY),
    )
    first_row = ("a", "careful", 0.96, 1, 1, 0.96)
    initial_rows = [
        ("b", "careful", -1, 3, 1, -0.29),
        ("b", "unknown", -0.25, 3, 1, -0.29),
        ("c", "careful", -1, 4, 1, -1.29),
    ]
    assert run_report() == [first_row, *initial_rows]

    append_rows(
        landing, "resolution_files", signal("c", True, DAY), signal("b", True, 9 * DAY)
    )
    append_rows(landing, "trade_ledger", {"market_id": "b", "trade_id": "sideless"})
    revised_rows = [
        ("c", "careful", 0.96, 2, 2, 1.92),
        ("b", "careful", -1, 5, 2, 0.67),
        ("b", "unknown", -0.25, 5, 2, 0.67),
    ]
    assert run_report() == [first_row, *revised_rows]
    assert not [
        path
        for path in out.table("settlements").superseded()
        if path.endswith("2025-03-01")
    ]
    assert values(out.table("overall_record").read(), "trades", "wins", "roi") == [
        (5, 2, pytest.approx(13.4))
    ]


def test_open_ticks_and_snapshot_are_enriched_only_from_their_own_candles(
    landing, out, monkeypatch
):
    markets = ("unresolved", "resolved", "newest")
    append_rows(
        landing,
        "market_responses",
        *(make_response(market, candle, -5) for candle, market in enumerate(markets)),
    )
    append_rows(
        landing,
        "feed_messages",
        *(
            quotes(market, 300 * candle + 10, 0.5)
            for candle, market in enumerate(markets)
        ),
    )
    append_rows(landing, "bar_pages", _make_bar_page(1_000, (1, 100, 90), (2, 90, 95)))
    enrich_calls = []
    original_enrich = exporter.enrich
    monkeypatch.setattr(
        exporter,
        "enrich",
        lambda *args: enrich_calls.append(values(args[1], "market_id"))
        or original_enrich(*args),
    )
    with settings(landing.spark, {SMALL_INPUT_SETTING: "0"}):
        counts_df = collect_live(landing, out).groupBy("market_id", "archived").count()
        expected = [
            ("newest", True, 290),
            ("resolved", True, 290),
            ("unresolved", False, 290),
        ]
        assert values(counts_df, *counts_df.columns, order="market_id") == expected
    assert ["unresolved"] in enrich_calls and ["newest"] in enrich_calls
    assert values(
        out.latest_ticks().read(), "market_id", "datetime", "open_btc_binance"
    ) == [("newest", at(899), 90)]
