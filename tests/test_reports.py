"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from candleodds.operators.binning import EdgeBins
from candleodds.queries.ledger import scenario_pnl_by_edge, scenario_pnl_by_price
from candleodds.reports import candles, comparison, market, scenarios, trades
from candleodds.sources import schemas
from candleodds.sources.small import create_local_df
from tests.building import at, make_df, values
from tests.comparing import run_selected_checks

TRADE_COLUMNS = "strategy_id market_id side yes_price no_price predicted_prob edge time_remaining pct_change_binance"
TRADE_COLUMNS = f"{TRADE_COLUMNS} resolved_yes pnl exit_reason".split()

# Covers entry filter and bin boundaries, a stop-loss exit with no market outcome, a break-even trade, and nulls.
TRADES = [
    ("a", "m1", "YES", 0.5, 0.5, 0.7, 0.02, 120, 0.001, True, 1.0, "resolved"),
    ("a", "m1", "NO", 0.5, 0.5, 0.25, 0.10, 130, -0.001, True, -1.0, "resolved"),
    ("a", "m2", "YES", 0.75, 0.25, 0.75, 0.04, 280, 0.0, False, -1.0, "resolved"),
    ("a", "m3", "YES", 0.25, 0.75, 0.5, None, 100, None, None, -0.5, "stop_loss"),
    ("b", "m1", "YES", 0.25, 0.75, 0.5, 0.01, 150, 0.003, True, 3.0, "resolved"),
    ("b", "m2", None, 0.5, 0.5, None, 0.01, 150, 0.003, False, 0.0, "resolved"),
]

SCENARIOS = [
    {"scenario_id": 1, "min_edge": 0.02, "max_edge": 0.04},
    {"scenario_id": 2, "side": "YES", "max_price": 0.25, "nonzero_move": True},
    {"scenario_id": 3, "min_price": 0.9, "max_price": 0.1},
]


def _with_filter_scenarios(ledger):
    return ledger, create_local_df(
        ledger.sparkSession, SCENARIOS, schemas.FILTER_SCENARIOS
    )


def _on_candle_results(report_fn):
    return lambda ledger: report_fn(candles.aggregate_candle_results(ledger))


def _on_strategy_a(report_fn, *args):
    return lambda ledger: report_fn(ledger.filter("strategy_id = 'a'"), *args)


# Maps each case name to (report function, columns to compare, expected rows).
LEDGER_CASES = {
    "summary": (
        trades.summary,
        "strategy_id trades markets wins win_rate total_pnl roi avg_edge yes_trades no_trades",
        [
            ("a", 4, 3, 1, 0.25, -1.5, -37.5, 0.16 / 3, 3, 1),
            ("b", 2, 2, 1, 0.5, 3, 150, 0.01, 1, 0),
        ],
    ),
    "side_breakdown": (
        _on_strategy_a(trades.side_breakdown),
        "side trades trade_share total_pnl",
        [("ALL", 4, 1, -1.5), ("NO", 1, 0.25, -1), ("YES", 3, 0.75, -0.5)],
    ),
    "overall_summary": (
        trades.overall_summary,
        "strategy_id trades wins stopped total_pnl roi",
        [
            ("ALL", 6, 2, 1, 1.5, 25),
            ("a", 4, 1, 1, -1.5, -37.5),
            ("b", 2, 1, 0, 3, 150),
        ],
    ),
    "settlement_summary": (
        _on_strategy_a(trades.settlement_summary),
        "market_id resolved_yes trades total_pnl",
        [
            ("ALL", None, 4, -1.5),
            ("m1", True, 2, 0),
            ("m2", False, 1, -1),
            ("m3", None, 1, -0.5),
        ],
    ),
    "breakdown": (
        _on_strategy_a(trades.breakdown, "yes_price", EdgeBins((0.25, 0.5, 0.75))),
        "bin_lo trades win_rate total_pnl",
        [(0.25, 2, 0.5, 0), (0.5, 1, 0, -1)],
    ),
    "calibration": (
        _on_strategy_a(trades.calibration, EdgeBins((0.0, 0.5, 1.0))),
        "bin trades avg_predicted_prob win_rate",
        [(0, 1, 0.25, 1), (1, 2, 0.725, 0.5)],
    ),
    "pnl_by_edge": (
        lambda ledger: _on_strategy_a(trades.pnl_by_edge, 2)(ledger).filter(
            "side = 'YES'"
        ),
        "bin bin_hi win_rate total_pnl",
        [(0, 0.03, 1, 1), (1, 0.04, 0, -1)],
    ),
    "pnl_by_move": (
        _on_strategy_a(trades.pnl_by_move, 2),
        "side bin total_pnl",
        [("NO", 0, -1), ("YES", 0, -1), ("YES", 1, 1)],
    ),
    "edge_realisation": (
        _on_strategy_a(trades.edge_realisation, 2),
        "bin trades avg_edge avg_pnl",
        [(0, 2, 0.03, 0), (1, 1, 0.1, -1)],
    ),
    "win_rate_grid": (
        _on_strategy_a(
            trades.win_rate_grid, EdgeBins((100, 130, 280)), EdgeBins((0.0, 0.1))
        ),
        "time_lo trades win_rate",
        [(100, 2, 0.5), (130, 1, 0)],
    ),
    "edge_time_grid": (
        trades.edge_time_grid,
        "strategy_id time_lo trades edge_01 edge_03 edge_09",
        [("a", 100, 2, 1, None, -1), ("a", 250, 1, None, -1, None)],
    ),
    "edge_sweep": (
        _on_strategy_a(trades.edge_sweep, (0.0, 0.02, 0.04, 0.2), 3),
        "threshold trades yes_rate total_pnl best_rank",
        [
            (0, 3, 2 / 3, -1, 2),
            (0.02, 3, 2 / 3, -1, 3),
            (0.04, 2, 0.5, -2, None),
            (0.2, 0, None, 0, 1),
        ],
    ),
    "probability_sweep": (
        lambda ledger: trades.probability_sweep(ledger, (0.7, 0.75)),
        "strategy_id threshold trades total_pnl",
        [("a", 0.7, 2, 0), ("a", 0.75, 1, -1), ("b", 0.7, 0, 0), ("b", 0.75, 0, 0)],
    ),
    "probability_split": (
        _on_strategy_a(trades.probability_split),
        "segment trades total_pnl",
        [
            ("all", 4, -1.5),
            ("any_prob", 3, -1),
            ("high_prob", 2, 0),
            ("low_prob", 1, -1),
        ],
    ),
    "breakeven_audit": (
        trades.breakeven_audit,
        "strategy_id pass_gates pass_share fail_breakeven",
        [("a", 2, 0.5, 1), ("b", 0, 0, 0)],
    ),
    "no_side_opportunities": (
        lambda ledger: trades.no_side_opportunities(
            ledger.withColumn("resolved_yes", ~ledger.resolved_yes)
        ),
        "strategy_id candidates win_rate total_pnl",
        [("a", 1, 1, 0.96), ("b", 0, None, 0)],
    ),
    "cumulative_pnl": (
        _on_strategy_a(trades.cumulative_pnl),
        "trade_index running_pnl side_running_pnl",
        [(0, 1, 1), (1, 0, -1), (2, -1, 0), (3, -1.5, -0.5)],
    ),
    "candle_curve": (
        _on_candle_results(candles.candle_curve),
        "strategy_id candle_index market_id running_pnl",
        [
            ("a", 0, "m1", 0),
            ("a", 1, "m2", -1),
            ("a", 2, "m3", -1.5),
            ("b", 0, "m1", 3),
            ("b", 1, "m2", 3),
        ],
    ),
    "candle_summary": (
        _on_candle_results(candles.candle_summary),
        "strategy_id candles profitable_candles median_candle_pnl worst_candle_pnl est_fees",
        [("a", 3, 0, -0.5, -1, 0.04), ("b", 2, 1, 1.5, 0, 0.08)],
    ),
    "result_histograms": (
        _on_candle_results(_on_strategy_a(candles.result_histograms, 2)),
        "metric bin candles",
        [("pnl", 0, 1), ("pnl", 1, 2), ("trades", 0, 2), ("trades", 1, 1)],
    ),
    "concentration_trend": (
        _on_candle_results(candles.concentration_trend),
        "strategy_id slope intercept",
        [("a", 0.75, -1.5), ("b", None, None)],
    ),
    "shared_market_summary": (
        _on_candle_results(comparison.shared_market_summary),
        "strategy_id markets trades total_pnl yes_rate candle_q25",
        [("a", 2, 3, -1, 2 / 3, -0.75), ("b", 2, 2, 3, 0.5, 0.75)],
    ),
    "pnl_matrix": (
        _on_candle_results(lambda results: comparison.pnl_matrix(results, "ab")),
        "market_id a b",
        [("m1", 0, 3), ("m2", -1, 0)],
    ),
    "head_to_head": (
        _on_candle_results(comparison.head_to_head),
        "shared_candles both_profit both_lose a_better b_better correlation",
        [(2, 0, 0, 0, 2, 1)],
    ),
    "strategy_correlation": (
        _on_candle_results(comparison.strategy_correlation),
        "strategy_a strategy_b markets correlation",
        [(strategy_a, strategy_b, 2, 1) for strategy_a in "ab" for strategy_b in "ab"],
    ),
    "ensemble_curve": (
        _on_candle_results(comparison.ensemble_curve),
        "strategy_id candle_index strategy_running_pnl ensemble_running_pnl",
        [("a", 0, 0, 3), ("a", 1, -1, 2), ("b", 0, 3, 3), ("b", 1, 3, 2)],
    ),
    "ensemble_votes": (
        lambda ledger: _on_candle_results(comparison.ensemble_votes)(ledger).filter(
            "candles > 0"
        ),
        "bucket candles total_pnl",
        [("0", 1, -1), ("1", 1, 3), ("mixed", 2, 2)],
    ),
    "scenario_report": (
        lambda ledger: scenarios.scenario_report(*_with_filter_scenarios(ledger)),
        "scenario_id strategy_id trades total_pnl",
        [
            (1, "a", 2, 0),
            (1, "b", 0, 0),
            (2, "a", 1, -0.5),
            (2, "b", 1, 3),
            (3, "a", 0, 0),
            (3, "b", 0, 0),
        ],
    ),
    "scenario_curves": (
        lambda ledger: scenarios.scenario_curves(*_with_filter_scenarios(ledger)),
        "scenario_id strategy_id candle_index running_pnl",
        [(1, "a", 0, 1), (1, "a", 1, 0), (2, "a", 0, -0.5), (2, "b", 0, 3)],
    ),
    "scenario_breakdown": (
        lambda ledger: scenarios.scenario_breakdown(
            *_with_filter_scenarios(ledger), "edge", trades.EDGE_BINS
        ),
        "scenario_id strategy_id bin_hi total_pnl",
        [(1, "a", 0.02, 1), (1, "a", 0.04, -1), (2, "b", 0.01, 3)],
    ),
}

TICK_COLUMNS = "market_id time_remaining pct_change_binance yes_price no_price btc_binance resolved_yes_gamma".split()
TICKS = [
    ("up", 300, 0.0, 0.5, 0.5, 100.0, True),
    ("up", 9, -0.25, 0.25, 0.75, 75.0, True),
    ("up", 9, 0.5, 0.75, 0.5, 150.0, True),
    ("flat", 10, 0.0, 0.25, 0.75, 100.0, False),
    ("flat", 0, 0.0, None, 0.5, 100.0, False),
]

TICK_CASES = {
    "row_attrition": (
        market.row_attrition,
        "ticks markets complete_ticks pct_dropped",
        [(5, 2, 4, 20)],
    ),
    "stats_by_time_bucket": (
        lambda ticks: market.stats_by_time_bucket(ticks).filter("metric = 'yes_price'"),
        "time_bucket n median_value std_value",
        [(0, 2, 0.5, math.sqrt(0.125)), (10, 1, 0.25, None)],
    ),
    "closing_direction": (
        lambda ticks: market.closing_direction(market.get_closing_moves(ticks)).filter(
            "markets > 0"
        ),
        "direction pct_markets mean_move",
        [("all", 100, 0.25), ("doji", 50, 0), ("green", 50, 0.5)],
    ),
    "closing_move_histogram": (
        lambda ticks: market.closing_move_histogram(
            market.get_closing_moves(ticks), 4
        ).filter("n > 0"),
        "bin bin_hi n",
        [(0, 0.125, 1), (3, 0.5, 1)],
    ),
    "opening_profile": (
        lambda ticks: market.opening_profile(ticks, 2),
        "tick_position availability_pct yes_median no_mean",
        [(0, 100, 0.375, 0.625), (1, 50, 0.25, 0.625)],
    ),
    "mispricing_by_move": (
        lambda ticks: market.mispricing_by_move(ticks, 0.5, 1),
        "bucket n yes_rate mispricing",
        [(-1, 1, 1, 0.75), (0, 2, 0.5, 0.125), (1, 1, 1, 0.25)],
    ),
}

# Each bar is (open, return in percent, direction). All moving averages are 100 on the previous bar.
BARS = [
    (101.0, 2.0, "green"),
    (102.0, -1.0, "red"),
    (103.0, 0.0, "doji"),
    (100.0, 5.0, "green"),
    (0.0, None, "green"),
]

BAR_CASES = {
    "direction_by_moving_average": (
        lambda bars: market.direction_by_moving_average(bars).filter(
            "average = 'ema9'"
        ),
        "open_side n green red mean_return median_return",
        [("above", 3, 1, 1, 1 / 3, 0)],
    ),
    "return_histogram_by_average": (
        lambda bars: market.return_histogram_by_average(bars, 3).filter(
            "average = 'sma20'"
        ),
        "bin n",
        [(0, 1), (1, 1), (2, 1)],
    ),
    "direction_by_ema_regime": (
        lambda bars: market.direction_by_ema_regime(bars).filter("n > 0"),
        "above_ema9 above_ema34 n green mean_return",
        [(False, False, 1, 1, 5), (True, True, 3, 1, 1 / 3)],
    ),
}

CASES = LEDGER_CASES | TICK_CASES | BAR_CASES


def _make_ledger(spark):
    return make_df(
        spark,
        schemas.LEDGER,
        *(dict(zip(TRADE_COLUMNS, trade)) for trade in TRADES),
        opened_at=at(0),
    )


def _make_ticks(spark):
    schema = schemas.TICK_ARCHIVE | dict.fromkeys(
        ("spread", *schemas.MOVE_COLUMNS), "double"
    )
    defaults = dict.fromkeys(
        ("spread", *schemas.MOVE_COLUMNS, *schemas.SPOT_COLUMNS), 0.0
    ) | {"open_btc_binance": 100.0}
    rows = (dict(zip(TICK_COLUMNS, tick)) for tick in TICKS)
    return make_df(
        spark,
        schema | {"time_remaining": "int", "candle_ts": "bigint"},
        *rows,
        **defaults,
    )


def _bars(spark):
    average_exprs = (
        f"100D AS previous_{name}"
        for name in ("sma9", "sma20", "ema9", "ema20", "ema34")
    )
    schema = {"open": "double", "return_pct": "double", "direction": "string"}
    return create_local_df(
        spark, (dict(zip(schema, bar)) for bar in BARS), schema
    ).selectExpr("*", "'s' series", *average_exprs)


@pytest.fixture(scope="module")
def worked_examples(request, spark):
    def check_report(name):
        report_fn, columns, expected = CASES[name]
        df = (
            _make_ledger
            if name in LEDGER_CASES
            else _make_ticks if name in TICK_CASES else _bars
        )(spark)
        assert sorted(values(report_fn(df), *columns.split())) == [
            pytest.approx(row) for row in expected
        ]
        assert report_fn(df.filter("false")).isEmpty()

    return run_selected_checks(request, check_report)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows_and_is_empty_for_empty_input(
    name, worked_examples
):
    worked_examples[name,].result()


def test_scenario_report_handles_twenty_thousand_scenarios(spark):
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in schemas.FILTER_SCENARIOS.items()
    )
    scenarios_df = spark.range(20_000).selectExpr("id", *null_exprs)
    scenarios_df = scenarios_df.withColumns(
        {
            "scenario_id": scenarios_df.id,
            "min_edge": scenarios_df.id / 100_000,
            "min_price": scenarios_df.id * 0 + 0.7,
        }
    )
    report = scenarios.scenario_report(_make_ledger(spark), scenarios_df.drop("id"))
    assert tuple(report.selectExpr("count(*)", "sum(trades)").first()) == (
        40_000,
        4_001,
    )


@pytest.mark.parametrize(
    ("query", "unbounded", "bounded"),
    [
        (
            scenario_pnl_by_edge,
            [(-1, -0.01, 0.0, 1, 1), (17, 0.17, 0.18, 1, 2), (29, 0.29, 0.3, 1, 4)],
            [(15, 0.175, 0.185, 1, 2)],
        ),
        (
            scenario_pnl_by_price,
            [(-1, -0.01, 0.04, 1, 1), (7, 0.39, 0.44, 1, 2), (19, 0.99, 1.04, 1, 4)],
            [(-1, 0.35, 0.4, 1, 2)],
        ),
    ],
)
def test_every_matching_trade_is_binned_per_scenario(
    spark, tmp_path, query, unbounded, bounded
):
    entries = [
        (0.0, 0.01, 1.0),
        (0.18, 0.4, 2.0),
        (0.3, 0.999, 4.0),
        (None, None, 8.0),
        (math.inf, math.inf, 16.0),
    ]
    inputs = {
        "trade_ledger": [
            dict(zip(("edge", "yes_price", "pnl"), entry)) for entry in entries
        ],
        "filter_scenarios": [
            {"scenario_id": 1},
            {"scenario_id": 2, "min_edge": 0.025, "max_edge": 0.22, "min_price": 0.4},
            {
                "scenario_id": 3,
                "min_edge": -math.inf,
                "max_edge": 1.0,
                "min_price": -math.inf,
            },
        ],
    }
    for name, rows in inputs.items():
        pq.write_table(
            make_df(spark, schemas.INPUT_TABLES[name], *rows).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    columns = "scenario_id bin bin_lo bin_hi trades total_pnl".split()
    actual = values(query(spark, str(tmp_path)), *columns, order="scenario_id bin")
    expected = {1: [(None, None, None, 2, 24), *unbounded], 2: bounded, 3: unbounded}
    assert actual == [
        (scenario_id, *row) for scenario_id, rows in expected.items() for row in rows
    ]


def test_bins_span_scenario_range_and_exclude_lower_bound(spark):
    rows = (
        {"edge": edge, "pnl": 2.0**index}
        for index, edge in enumerate((0.02, 0.03, 0.031, 0.044, None))
    )
    ledger = make_df(spark, schemas.LEDGER, *rows, strategy_id="a", yes_price=0.98)
    ranges = [
        {"scenario_id": 1, "min_edge": 0.02, "max_edge": 0.044, "max_price": math.inf}
    ]
    binned = scenarios.compute_range_breakdown(
        ledger, create_local_df(spark, ranges, schemas.FILTER_SCENARIOS)
    )
    assert values(binned, *binned.columns[2:], order="dimension bin") == [
        ("edge", 0, 0.02, 0.03, 1, 2),
        ("edge", 1, 0.03, 0.04, 1, 4),
        ("price", 18, 0.94, 0.99, 4, 15),
    ]
