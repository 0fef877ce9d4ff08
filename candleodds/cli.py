"""Command-line interface for listing and running queries, batch jobs and streaming jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from candleodds import queries
from candleodds.plans import (
    backtests,
    collector,
    conforming,
    paper_trading,
    settlement,
    studies,
    training,
)
from candleodds.session import build_session
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.streaming import engine, learning, settlements, ticks, trades
from candleodds.streaming.collector import collect_live
from candleodds.streaming.runner import Pace

BATCH_JOBS = {
    "catalog": collector.build_catalog,
    "bars": collector.update_bar_history,
    "resolve": collector.resolve_markets,
    "export": collector.export_closed_candles,
    "collect": collector.collect_candles,
    "collect-and-trade": paper_trading.collect_and_trade,
    "snapshot": collector.publish_latest_ticks,
    "conform-ticks": conforming.conform_tick_archive,
    "conform-ledger": conforming.conform_ledger,
    "train": training.train_configured,
    "grow-trees": training.grow_boosted_trees,
    "select-settings": training.select_model_settings,
    "stop-loss": settlement.stop_losses,
    "settle": settlement.settle_ledger,
    "backtest": backtests.backtest_configured,
    "backtest-holdout": backtests.backtest_lookup_holdout,
    "backtest-walk-forward": backtests.backtest_lookup_walk_forward,
    "study-quality": studies.data_quality_study,
    "study-market": studies.market_study,
    "study-models": studies.model_comparison_study,
    "study-edge": studies.edge_study,
    "study-filters": studies.filtered_trades_study,
    "study-gates": studies.entry_gate_study,
}

STREAMING_JOBS = {
    "collect": collect_live,
    "sample": ticks.sample_ticks,
    "candles": ticks.close_candles,
    "export": ticks.export_candles,
    "snapshot": ticks.track_latest_tick,
    "entries": trades.enter_trades,
    "positions": trades.track_positions,
    "settlements": settlements.report_settlements,
    "totals": trades.track_totals,
    "lookup": learning.maintain_lookup_table,
    "retrain": learning.retrain_models,
    "engine": engine.trade_live,
}


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--data",
        required=True,
        help="folder that holds <table>.parquet for each input table",
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[input_parser])
    job_parser.add_argument(
        "--out",
        required=True,
        help="folder for the job's tables; use the same one on every run",
    )
    job_parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read one table from elsewhere",
    )
    job_parser.add_argument(
        "--candle-seconds",
        type=int,
        default=CANDLE_SECONDS,
        help="the length of a market",
    )
    job_parser.add_argument(
        "--feed",
        action="store_const",
        const=True,
        help="collect, stream export: extend OUT/feed",
    )
    job_parser.add_argument(
        "--market-buckets",
        type=int,
        help="bucket new tables of archived ticks by market",
    )
    job_parser.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="run: read only these archive days",
    )

    parser = argparse.ArgumentParser(prog="candleodds", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all queries and jobs")
    query = commands.add_parser(
        "query", parents=[input_parser], help="print the first rows of a query"
    )
    query.add_argument("name", choices=queries.get_queries(), metavar="name")
    query.add_argument("--rows", type=int, default=20)
    commands.add_parser(
        "run", parents=[job_parser], help="run a batch job"
    ).add_argument("name", choices=BATCH_JOBS)
    stream = commands.add_parser(
        "stream", parents=[job_parser], help="run or resume a streaming job"
    )
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "30 seconds"'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--period-seconds",
        type=int,
        help="retrain, engine: how often to look for models that are due",
    )
    return parser


def _describe(command: str, functions: Mapping[str, Callable]) -> None:
    for name, function in functions.items():
        print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _describe("query", queries.get_queries())
        _describe("run", BATCH_JOBS)
        _describe("stream", STREAMING_JOBS)
        return
    spark = build_session()
    if args.command == "query":
        queries.get_queries()[args.name](spark, args.data).show(
            args.rows, truncate=False
        )
        return
    job = (BATCH_JOBS if args.command == "run" else STREAMING_JOBS)[args.name]
    options = {
        name: value
        for name in ("feed", "period_seconds")
        if (value := getattr(args, name, None)) is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(
            f"{args.name} does not take --{min(unsupported).replace('_', '-')}"
        )
    if args.command == "stream":
        if args.dates:
            parser.error("a stream does not take --dates")
        options["pace"] = Pace(args.files_per_batch, args.every)
    table_paths = dict(override.split("=", 1) for override in args.table)
    data = Dataset(spark, args.data, args.candle_seconds, args.dates, **table_paths)
    job(data, Outputs(spark, args.out, args.market_buckets), **options)
