"""Six analysis jobs. Each writes its report sections under ``reports/`` and returns the ``summary`` section."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from candleodds.functions.expressions import select_existing_columns
from candleodds.operators import bars as bar_ops
from candleodds.operators.binning import (
    Bins,
    EdgeBins,
    EqualWidthBins,
    FixedWidthBins,
    inclusive_range,
)
from candleodds.operators.indicators import compute_moving_averages
from candleodds.reports import candles as candle_reports
from candleodds.reports import comparison, market, quality
from candleodds.reports import trades as trade_reports
from candleodds.reports.trades import HAS_SIDE, STRATEGY_KEY, STRATEGY_SIDE_KEY
from candleodds.session import run_concurrently
from candleodds.settings import CANDLE_SECONDS, PRIMARY_VENUE
from candleodds.sources.ledgers import UNKNOWN_STRATEGY, read_ledger
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import MOVE_COLUMNS, TICK_ORDER
from candleodds.sources.scratch import scratch_scope, materialize
from candleodds.strategies import STANDARD_RULES, EntryRules, get_used_features

ReportSections = Mapping[str, Callable[[], DataFrame]]

BASELINE_STRATEGY = "logit_base"

_HAS_KNOWN_STRATEGY = f"strategy_id != '{UNKNOWN_STRATEGY}'"
_DIMENSION_COLUMNS = {
    "edge": "edge",
    "time": "time_remaining",
    "price": "yes_price",
    "move": "pct_change_binance",
}


def _publish_report(out: Outputs, sections: ReportSections) -> DataFrame:
    return out.publish(sections)["summary"].read()


def _build_breakdown_sections(
    trades: DataFrame, by: tuple[str, ...], win_criterion: str, **bins: Bins
) -> ReportSections:
    return {
        f"pnl_by_{dimension}": partial(
            trade_reports.breakdown,
            trades,
            _DIMENSION_COLUMNS[dimension],
            bin_spec,
            by,
            win_criterion,
        )
        for dimension, bin_spec in bins.items()
    }


@scratch_scope()
def data_quality_study(data: Dataset, out: Outputs) -> DataFrame:
    """Report each strategy's training data coverage and the missing data in the tick archive."""
    archive = data.read("tick_archive")
    strategies = data.read("strategy_configs").filter("features IS NOT NULL")
    ticks_with_moves = quality.with_recorded_moves(archive, data.candle_seconds)
    selected_columns = {
        "market_id",
        *TICK_ORDER,
        *MOVE_COLUMNS,
        *get_used_features(strategies, ticks_with_moves.columns),
    }
    ticks_with_moves = materialize(
        select_existing_columns(ticks_with_moves, selected_columns)
    )
    return _publish_report(
        out,
        {
            "cumulative_valid_rows": lambda: quality.cumulative_valid_rows(
                ticks_with_moves
            ),
            "summary": lambda: quality.compute_feature_coverage(
                ticks_with_moves, strategies
            ),
            "skipped_files": lambda: data.skipped_files("tick_archive"),
            "null_profile": lambda: quality.null_profile(archive),
            "availability_timeline": lambda: quality.availability_timeline(
                ticks_with_moves
            ),
            "candle_completeness": lambda: quality.candle_completeness(
                ticks_with_moves
            ),
        },
    )


@scratch_scope()
def market_study(data: Dataset, out: Outputs) -> DataFrame:
    """Analyse raw ticks and exchange bars: row attrition, prices by time remaining, closing moves and trends."""
    ticks = data.read("tick_buffer")
    bars = data.read("bar_history")
    open_prices = bar_ops.pivot_bars_by_candle(bars)
    ticks_with_moves, moving_averages = run_concurrently(
        data.spark,
        [
            lambda: materialize(
                market.with_moves(ticks, open_prices, data.candle_seconds)
            ),
            lambda: materialize(
                compute_moving_averages(
                    bar_ops.deduplicate_bars(bars.filter(f"venue = '{PRIMARY_VENUE}'"))
                )
            ),
        ],
    )
    complete_ticks = ticks_with_moves.filter(market.IS_COMPLETE)
    closing_moves = materialize(market.get_closing_moves(complete_ticks))
    return _publish_report(
        out,
        {
            "stats_by_time_bucket": lambda: market.stats_by_time_bucket(
                complete_ticks, candle_seconds=data.candle_seconds
            ),
            "direction_by_moving_average": lambda: market.direction_by_moving_average(
                moving_averages
            ),
            "direction_by_ema_regime": lambda: market.direction_by_ema_regime(
                moving_averages
            ),
            "summary": lambda: market.row_attrition(ticks_with_moves),
            "complete_ticks": lambda: complete_ticks,
            "missing_opens": lambda: quality.missing_opens(
                ticks, open_prices, data.candle_seconds
            ),
            "closing_direction": lambda: market.closing_direction(closing_moves),
            "closing_move_histogram": lambda: market.closing_move_histogram(
                closing_moves
            ),
        },
    )


@scratch_scope()
def model_comparison_study(
    data: Dataset, out: Outputs, baseline: str = BASELINE_STRATEGY
) -> DataFrame:
    """Compare all strategies over the same period, starting from the ``baseline`` strategy's first closed trade."""
    trades = materialize(
        trade_reports.filter_since_first_trade(
            read_ledger(data.spark, data.path("trade_ledger"), "pnl"), baseline
        )
    )
    candles = materialize(candle_reports.aggregate_candle_results(trades))
    known_strategy_candles = candles.filter(_HAS_KNOWN_STRATEGY)
    time_bins = EdgeBins(
        [
            boundary * data.candle_seconds // CANDLE_SECONDS
            for boundary in trade_reports.TIME_BINS.edges
        ]
    )
    bins = {
        "edge": EdgeBins(inclusive_range(0.0, 0.15, 0.01)),
        "time": time_bins,
        "price": trade_reports.PRICE_BINS,
    }
    return _publish_report(
        out,
        {
            "strategy_correlation": lambda: comparison.strategy_correlation(
                known_strategy_candles
            ),
            "ensemble_curve": lambda: comparison.ensemble_curve(known_strategy_candles),
            "ensemble_votes": lambda: comparison.ensemble_votes(known_strategy_candles),
            "summary": lambda: trade_reports.summary(trades),
            "candle_pnl": lambda: candle_reports.candle_curve(candles),
            "candle_summary": lambda: candle_reports.candle_summary(candles),
            "cumulative_pnl": lambda: trade_reports.cumulative_pnl(trades),
            "calibration": lambda: trade_reports.calibration(trades),
            **_build_breakdown_sections(trades, STRATEGY_KEY, "pnl", **bins),
        },
    )


@scratch_scope()
def edge_study(data: Dataset, out: Outputs) -> DataFrame:
    """Compare YES and NO trades and report realised P&L against predicted edge."""
    trades = read_ledger(data.spark, data.path("trade_ledger"), "outcome")
    trades_with_side = trades.filter(HAS_SIDE)
    trades_with_pnl = trades.filter("pnl IS NOT NULL")
    return _publish_report(
        out,
        {
            "summary": lambda: trade_reports.side_breakdown(trades),
            "candle_pnl": lambda: candle_reports.candle_curve(
                candle_reports.aggregate_candle_results(trades_with_pnl)
            ),
            "pnl_by_edge": lambda: trade_reports.pnl_by_edge(trades),
            "pnl_by_move": lambda: trade_reports.pnl_by_move(trades),
            "calibration": lambda: trade_reports.calibration(
                trades_with_side,
                EqualWidthBins(12, STRATEGY_SIDE_KEY),
                STRATEGY_SIDE_KEY,
                "side",
            ),
            "cumulative_pnl": lambda: trade_reports.cumulative_pnl(trades_with_pnl),
            "win_rate_grid": lambda: trade_reports.win_rate_grid(trades),
            "edge_realisation": lambda: trade_reports.edge_realisation(trades),
            **_build_breakdown_sections(
                trades_with_side,
                STRATEGY_SIDE_KEY,
                "side",
                time=FixedWidthBins(15),
                price=EdgeBins(inclusive_range(0.04, 0.94, 0.05)),
            ),
        },
    )


@scratch_scope()
def filtered_trades_study(
    data: Dataset, out: Outputs, rules: EntryRules = STANDARD_RULES
) -> DataFrame:
    """Report returns and fees, per trade and per candle, for YES trades that satisfy ``rules``."""
    closed_trades = read_ledger(data.spark, data.path("trade_ledger"), "pnl")
    trades = materialize(closed_trades.filter(f"side = 'YES' AND {rules.condition()}"))
    candles = materialize(candle_reports.aggregate_candle_results(trades))
    price_bins = EdgeBins(inclusive_range(0.40, 0.95, 0.05))
    bins = {
        "edge": EdgeBins(inclusive_range(0.01, 0.15, 0.01)),
        "time": trade_reports.GRID_TIME_BINS,
        "price": price_bins,
        "move": EdgeBins(inclusive_range(-0.01, 0.01, 0.002)),
    }
    return _publish_report(
        out,
        {
            "summary": lambda: candle_reports.candle_summary(candles),
            "head_to_head": lambda: comparison.head_to_head(
                candles.filter(_HAS_KNOWN_STRATEGY)
            ),
            "candle_pnl": lambda: candle_reports.candle_curve(candles),
            "calibration": lambda: trade_reports.calibration(trades, price_bins),
            "edge_time_grid": lambda: trade_reports.edge_time_grid(trades),
            **_build_breakdown_sections(trades, STRATEGY_KEY, "pnl", **bins),
        },
    )


@scratch_scope()
def entry_gate_study(data: Dataset, out: Outputs) -> DataFrame:
    """Report the P&L impact of the edge and probability entry thresholds, including missed opportunities."""
    trades = read_ledger(data.spark, data.path("trade_ledger"), "outcome")
    return _publish_report(
        out,
        {
            "summary": lambda: trade_reports.probability_split(trades),
            "edge_sweep": lambda: trade_reports.edge_sweep(trades),
            "probability_sweep": lambda: trade_reports.probability_sweep(trades),
            "calibration": lambda: trade_reports.calibration(
                trades, EqualWidthBins(10, STRATEGY_KEY)
            ),
            "breakeven_audit": lambda: trade_reports.breakeven_audit(trades),
            "no_side_opportunities": lambda: trade_reports.no_side_opportunities(
                trades
            ),
            **_build_breakdown_sections(
                trades,
                STRATEGY_KEY,
                "yes",
                time=FixedWidthBins(30),
                move=EqualWidthBins(20, STRATEGY_KEY),
            ),
        },
    )
