"""Test batch job outputs, idempotency and query plans."""

from __future__ import annotations

import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from candleodds import cli, queries
from candleodds.operators.features import training_features
from candleodds.plans import backtests, collector, settlement, studies
from candleodds.sources import schemas
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.scratch import scratch_scope
from tests.building import at, make_df, values
from tests.comparing import assert_same_rows, run_selected_checks, run_reference_query


def _with_table(data, tmp_path, name, table):
    pq.write_table(table, tmp_path / f"{name}.parquet")
    return Dataset(data.spark, data.root, **{name: str(tmp_path / f"{name}.parquet")})


def test_collector_writes_all_outputs_and_is_idempotent(data, out):
    first_run = collector.collect_candles(data, out).toArrow()
    assert_same_rows(collector.collect_candles(data, out), first_run)
    assert_same_rows(
        out.signals().read(), run_reference_query("resolve_markets", data.root)
    )
    latest_timestamps = (
        run_reference_query("sample_ticks", data.root)
        .group_by("series")
        .aggregate([("datetime", "max")])
    )
    assert_same_rows(
        out.latest_ticks().read().selectExpr("series", "datetime AS datetime_max"),
        latest_timestamps,
    )
    market_count = run_reference_query("market_catalog", data.root).num_rows
    assert (
        out.report("unresolved_markets").read().count()
        == market_count - out.signals().read().count()
    )
    for file in Path(out.path("tick_archive")).glob("*/utc_date=*/*.parquet"):
        ticks = pq.ParquetFile(file).read(["series", "datetime"])
        assert ticks.equals(
            ticks.sort_by([("series", "ascending"), ("datetime", "ascending")])
        )

    archive_df = Dataset(
        data.spark, data.root, tick_archive=out.path("tick_archive")
    ).read("tick_archive")
    assert 0 < training_features(archive_df).count() <= first_run.num_rows


def test_reexport_overwrites_only_matching_candle(data, out, tmp_path):
    counts_before = dict(
        values(
            collector.export_closed_candles(data, out).groupBy("market_id").count(),
            "market_id",
            "count",
        )
    )
    market_id = min(counts_before)
    tick_subset = pq.read_table(
        data.path("tick_buffer"), filters=[("market_id", "=", market_id)]
    ).slice(0, 5)
    archive_df = collector.export_closed_candles(
        _with_table(data, tmp_path, "tick_buffer", tick_subset), out
    )
    assert dict(
        values(archive_df.groupBy("market_id").count(), "market_id", "count")
    ) == counts_before | {market_id: 5}


def test_bar_history_upsert_is_incremental_and_idempotent(data, out, tmp_path):
    pages = pq.read_table(data.path("bar_pages")).sort_by("received_at")
    collector.update_bar_history(
        _with_table(data, tmp_path, "bar_pages", pages.slice(0, pages.num_rows // 2)),
        out,
    )
    merged = collector.update_bar_history(data, out).toArrow()
    assert_same_rows(
        merged.drop("merge_action"),
        run_reference_query("upsert_bar_history", data.root).drop("merge_action"),
    )
    assert_same_rows(collector.update_bar_history(data, out), merged)
    start = datetime(2025, 6, 29, tzinfo=UTC)
    end = datetime(2025, 6, 29, 1, tzinfo=UTC)
    in_range = merged.filter(
        (pc.field("open_time") >= start) & (pc.field("open_time") < end)
    )
    assert in_range.num_rows
    assert_same_rows(out.bars_between(start, end), in_range)


def test_settlement_archives_live_trades_when_signals_arrive(data, out, tmp_path):
    empty_signals = pq.read_table(data.path("resolution_files")).slice(0, 0)
    trade_count = settlement.settle_ledger(
        _with_table(data, tmp_path, "resolution_files", empty_signals), out
    ).count()
    assert (
        out.ledger("live_trades").read().count(),
        out.ledger("archived_trades").read().count(),
    ) == (trade_count, 0)
    expected = run_reference_query("settle_trades", data.root)
    columns = ["trade_id", *schemas.TRADE_EXIT]
    for _ in range(2):
        settlement.settle_ledger(data, out)
        assert_same_rows(out.booked_trades().select(*columns), expected.select(columns))
        assert (
            out.ledger("archived_trades").read().count()
            == pc.sum(expected["archived"]).as_py()
        )
    assert out.report("settlements").read().filter("scope = 'market'").count()


def test_stop_loss_merge_updates_only_stopped_trades(data, out):
    stopped_count = (
        settlement.stop_losses(data, out).filter("exit_reason = 'stop_loss'").count()
    )
    columns = ("trade_id", *schemas.TRADE_EXIT)
    output_df = out.ledger().read().select(*columns)
    input_df = data.read("trade_ledger").select(*columns)
    assert (output_df.count(), output_df.exceptAll(input_df).count()) == (
        input_df.count(),
        stopped_count,
    )


def test_backtest_rerun_does_not_duplicate_trades(data, out):
    backtests.backtest_configured(data, out)
    ledger_df = backtests.backtest_configured(data, out)
    assert_same_rows(out.booked_trades(), ledger_df.select(*schemas.LEDGER))
    summary_df = out.report("summary").read().filter("scope = 'overall'")
    assert values(summary_df, "trades") == [ledger_df.filter("pnl IS NOT NULL").count()]


def test_data_quality_study_writes_report_sections(data, out):
    studies.data_quality_study(data, out)
    for section in (
        "null_profile",
        "availability_timeline",
        "candle_completeness",
        "cumulative_valid_rows",
    ):
        assert_same_rows(
            out.report(section).read(), run_reference_query(section, data.root)
        )


def test_cli_lists_queries_and_runs_jobs(data, out, capsys):
    cli.main(["list"])
    assert "query pnl_by_time: " in capsys.readouterr().out
    cli.main(["query", "breakeven_audit", "--data", data.root])
    assert "fail_breakeven" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "conform-ledger",
            "--data",
            "nowhere",
            "--table",
            f"trade_ledger={data.path('trade_ledger')}",
            "--out",
            out.root,
        ]
    )
    assert_same_rows(
        out.ledger().read(), run_reference_query("conform_ledger", data.root)
    )


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("serving_features", 0, 24),
        ("training_features", 1, 26),
        ("build_lookup_table", 2, 6),
        ("null_rate_by_position", 2, 4),
        ("pnl_by_time", 1, 3),
    ],
)
def test_plans_scan_once_prune_columns_and_limit_shuffles(
    data, name, shuffles, columns, capsys
):
    queries.get_queries()[name](data.spark, data.root).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)] == [
        columns
    ]


def test_ledger_filters_are_pushed_down(data, capsys):
    queries.get_queries()["pnl_by_time"](data.spark, data.root).explain("formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", capsys.readouterr().out)
    assert (
        "IsNotNull(pnl)" in pushed_filters
        and "GreaterThan(time_remaining,15)" in pushed_filters
    )


BREAKDOWNS = "pnl_by_edge pnl_by_time pnl_by_price"

# Study name -> (sections that match the reference query of the same name, remaining sections).
SECTIONS = {
    "market_study": (
        "stats_by_time_bucket direction_by_moving_average direction_by_ema_regime missing_opens closing_direction",
        "complete_ticks closing_move_histogram",
    ),
    "model_comparison_study": (
        "",
        f"{BREAKDOWNS} strategy_correlation ensemble_curve ensemble_votes candle_pnl candle_summary cumulative_pnl "
        "calibration",
    ),
    "edge_study": (
        "win_rate_grid edge_realisation",
        f"{BREAKDOWNS} pnl_by_move candle_pnl calibration cumulative_pnl",
    ),
    "filtered_trades_study": (
        "",
        f"{BREAKDOWNS} pnl_by_move head_to_head candle_pnl calibration edge_time_grid",
    ),
    "entry_gate_study": (
        "edge_sweep probability_sweep breakeven_audit no_side_opportunities",
        "calibration pnl_by_time pnl_by_move",
    ),
}


@pytest.fixture(scope="module")
def published_studies(request, spark, tables, tmp_path_factory):
    def check_study(name):
        data = Dataset(spark, tables / "sf0.01")
        out = Outputs(spark, root / name)
        getattr(studies, name)(data, out)
        reference_sections, other_sections = (names.split() for names in SECTIONS[name])
        assert {folder.name for folder in (root / name / "reports").iterdir()} == {
            "summary",
            *reference_sections,
            *other_sections,
        }
        for section in reference_sections:
            assert_same_rows(
                out.report(section).read(), run_reference_query(section, data.root)
            )
        assert all(
            pq.read_table(out.report(section).paths()[0]).num_rows
            for section in other_sections
        )

    root = tmp_path_factory.mktemp("studies")
    return run_selected_checks(request, check_study)


@pytest.mark.parametrize("name", SECTIONS)
def test_studies_write_all_report_sections(name, published_studies):
    published_studies[name,].result()


def test_backtest_respects_candle_seconds_and_cleans_up_intermediate_scratch(
    spark, out, tmp_path
):
    artifact = {"intercept": 1.0, "weights": [0.0], "means": [0.0], "scales": [1.0]}
    inputs = {
        "tick_archive": [
            {"datetime": at(second), "yes_price": 0.5, "no_price": 0.5}
            for second in (10, 610, 900)
        ],
        "strategy_configs": [
            {"strategy_id": "s", "strategy_type": "ml", "features": ["spread"]}
        ],
        "model_versions": [
            {
                "model_id": "v",
                "config_id": "s",
                "trained_at": at(0),
                "feature_names": ["spread"],
                "artifact": artifact,
            }
        ],
        "resolution_files": [],
    }
    for name, rows in inputs.items():
        pq.write_table(
            make_df(spark, schemas.INPUT_TABLES[name], *rows).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    with scratch_scope() as scope:
        ledger_df = backtests.backtest_configured(
            Dataset(spark, tmp_path, candle_seconds=900), out
        )
        assert values(ledger_df, "time_remaining", order="opened_at") == [890, 290, 900]
        assert len(scope.folders) == 1


def test_market_study_respects_candle_seconds(spark, out, tmp_path):
    prices = {"yes_price": 0.5, "no_price": 0.5, "btc_binance": 150.0}
    bar = {
        "venue": "binance",
        "high": 200.0,
        "low": 100.0,
        "close": 150.0,
        "volume": 1.0,
    }
    inputs = {
        "tick_buffer": [{"datetime": at(second), **prices} for second in (10, 610)],
        "bar_history": [
            {"open_time": at(0), "open": 100.0, **bar},
            {"open_time": at(600), "open": 200.0, **bar},
        ],
    }
    for name, rows in inputs.items():
        pq.write_table(
            make_df(spark, schemas.INPUT_TABLES[name], *rows).toArrow(),
            tmp_path / f"{name}.parquet",
        )
    assert values(
        studies.market_study(Dataset(spark, tmp_path, candle_seconds=900), out),
        "candles",
    ) == [1]
    assert values(out.report("complete_ticks").read(), "pct_change_binance") == [
        0.5,
        0.5,
    ]
    assert set(values(out.report("stats_by_time_bucket").read(), "time_bucket")) == {
        890,
        290,
    }
    assert set(values(out.report("missing_opens").read(), "candles")) == {1}
