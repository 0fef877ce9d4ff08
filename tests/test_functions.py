"""Test row-level SQL expressions against hand-computed values."""

from __future__ import annotations

import math

import pytest

from candleodds.functions import buckets, clock, payloads, pricing
from candleodds.functions.expressions import literal
from candleodds.strategies import STANDARD_RULES, STARTER_STRATEGIES, EntryRules
from tests.building import BASE_CANDLE_TS


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(sql, **columns):
        select_list = (
            ", ".join(f"{literal(value)} AS {name}" for name, value in columns.items())
            or "0"
        )
        return spark.sql(f"SELECT {sql} FROM (SELECT {select_list})").first()[0]

    return evaluate_expr


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "a\\b",
        "${spark.app.name}",
        "ü\n",
        0.1 + 0.2,
        -math.inf,
        1e-300,
        True,
        2**40,
    ],
)
def test_literals_round_trip(evaluate, value):
    assert evaluate(literal(value)) == value


def test_time_remaining_variants(evaluate):
    now = f"timestamp_seconds({BASE_CANDLE_TS + 10.5})"
    first_tick = f"timestamp_seconds({BASE_CANDLE_TS + 2})"
    assert evaluate(clock.time_remaining_from_start(now, first_tick)) == 291
    assert evaluate(clock.time_remaining_in_candle(now)) == 289
    assert evaluate(clock.time_remaining_live(now)) == 290
    assert (
        evaluate(
            clock.time_remaining_from_start(
                f"timestamp_seconds({BASE_CANDLE_TS + 999})", first_tick
            )
        )
        == 0
    )


def test_pre_epoch_timestamps_round_down(evaluate):
    assert evaluate(clock.period_start_epoch("timestamp_micros(-1)")) == -300
    assert str(evaluate(clock.utc_date("timestamp_micros(-1)"))) == "1969-12-31"


@pytest.mark.parametrize(
    ("won", "price", "pnl"),
    [
        (True, 0.62, 0.580645),
        (False, 0.62, -1),
        (True, 0.39, 1.512821),
        (True, 0.99, -0.010101),
        (True, 0.0, None),
    ],
)
def test_settled_pnl(evaluate, won, price, pnl):
    assert evaluate(
        pricing.settled_pnl("won", "price"), won=won, price=price
    ) == pytest.approx(pnl, abs=1e-6)


def test_correct_but_unprofitable_trade_wins_by_side_not_by_pnl(evaluate):
    trade = {"side": "YES", "resolved_yes": True, "pnl": -0.010101}
    assert {
        name: evaluate(rule, **trade) for name, rule in pricing.WIN_RULES.items()
    } == {
        "side": True,
        "pnl": False,
        "yes": True,
    }


@pytest.mark.parametrize(
    ("move", "index"),
    [(0.0005, 0), (0.0015, 2), (0.0025, 2), (-0.0015, -2), (None, None)],
)
def test_nearest_index_rounds_half_to_even(evaluate, move, index):
    assert evaluate(buckets.nearest_index("move", 0.001), move=move) == index


@pytest.mark.parametrize(
    "text", ["", "n/a", "NaN", "Infinity", "0,5", "1d", "0x1p3", "1e999", "true", "1\n"]
)
def test_finite_number_returns_null_for_invalid_or_non_finite_input(evaluate, text):
    assert evaluate(payloads.finite_number("text"), text=text) is None


@pytest.mark.parametrize(
    ("text", "number"), [("0.62", 0.62), ("-7", -7), (".5", 0.5), ("1.5E-3", 0.0015)]
)
def test_finite_number_parses_decimal_strings(evaluate, text, number):
    assert evaluate(payloads.finite_number("text"), text=text) == number


# Synthetic JSON, deliberately malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        *(
            '{"p":1',
            '{"p":1} x',
            '{"p":1}}',
            '{"p":1}{"p":2}',
            "{'p':1}",
            '{"p":1,"q":NaN}',
        ),
        *(
            '{"p":2},"x":1',
            '{"p":3},"end":[]} junk',
            '{"p":4},"x"',
            '{"p":5}] junk',
            '{"p":6},"x"]',
        ),
    ],
)
def test_parse_json_rejects_malformed_input_and_trailing_content(spark, text):
    parsed_df = payloads.parse_json(
        spark.range(1), bad=literal(text), good=literal(' {"p":1} ')
    )
    assert tuple(
        parsed_df.selectExpr(
            payloads.field("bad", ".p"), payloads.field("good", ".p")
        ).first()
    ) == (None, "1")


@pytest.mark.parametrize(
    ("rules", "tick", "allowed"),
    [
        (STARTER_STRATEGIES[0].entry_rules, {"yes_price": 0.76}, True),
        (STARTER_STRATEGIES[0].entry_rules, {"yes_price": 0.75}, False),
        (STANDARD_RULES, {"yes_price": 0.40}, True),
        (STANDARD_RULES, {"yes_price": 0.97}, False),
        (STANDARD_RULES, {"pct_change_binance": 0.0}, False),
        (STANDARD_RULES, {"time_remaining": 99}, False),
        (EntryRules(), {"edge": 5.0}, True),
        (EntryRules(), {"edge": -0.001}, False),
    ],
)
def test_entry_bounds(evaluate, rules, tick, allowed):
    defaults = {
        "edge": 0.05,
        "time_remaining": 100,
        "yes_price": 0.5,
        "pct_change_binance": 0.001,
    }
    assert evaluate(rules.condition(), **defaults | tick) is allowed
