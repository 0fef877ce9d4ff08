"""Per-candle reports. Trades in a market share its outcome, so each market is one independent observation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candleodds.functions import pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    first_by,
    literal,
    project,
)
from candleodds.operators.binning import EqualWidthBins, histogram
from candleodds.operators.distributions import describe
from candleodds.operators.ordered import with_scans, running_count, running_sum
from candleodds.reports.trades import STRATEGY_KEY
from candleodds.settings import FEE
from candleodds.sources.schemas import TRADE_ORDER
from candleodds.sources.scratch import materialize_for_reuse


def aggregate_candle_results(
    closed_trades: DataFrame, by: Sequence[str] = STRATEGY_KEY, fee: float = FEE
) -> DataFrame:
    """Aggregate trades by group and market. ``pnl`` is the raw sum; ``total_pnl`` rounds off floating-point noise."""
    return aggregate(
        closed_trades,
        [*by, "market_id"],
        trades="count(*)",
        yes_trades="count_if(side = 'YES')",
        no_trades="count_if(side = 'NO')",
        total_pnl=pricing.round_float_noise("sum(pnl)"),
        resolved_yes=first_by("resolved_yes", TRADE_ORDER),
        side_win_rate=f"avg(IF(resolved_yes IS NOT NULL, int({pricing.WIN_RULES['side']}), NULL))",
        avg_edge="avg(edge)",
        avg_yes_price="avg(yes_price)",
        avg_time_remaining="avg(time_remaining)",
        first_opened_at="min(opened_at)",
        pnl="sum(pnl)",
        wins="count_if(pnl > 0)",
        fees=f"sum(IF(pnl > 0, try_divide({literal(fee)}, yes_price), NULL))",
        outcomes="count(resolved_yes)",
        yes_outcomes="count_if(resolved_yes)",
    )


def candle_curve(candles: DataFrame, by: Sequence[str] = STRATEGY_KEY) -> DataFrame:
    """Add a candle index and running P&L per group, ordered by each candle's first trade."""
    order_by = ("first_opened_at", "market_id")
    running_totals = with_scans(
        materialize_for_reuse(candles),
        by,
        order_by,
        candle_index=running_count(),
        running_pnl=running_sum("pnl"),
    )
    curve = add_columns(
        running_totals,
        candle_index="candle_index - 1",
        running_pnl=pricing.round_float_noise("running_pnl"),
    )
    return curve.drop("pnl", "wins", "fees", "outcomes", "yes_outcomes")


def candle_summary(candles: DataFrame, by: Sequence[str] = STRATEGY_KEY) -> DataFrame:
    """Compute trade totals and per-candle P&L statistics for each group."""
    sum_exprs = {name: name for name in ("trades", "wins", "pnl", "fees")} | {
        "profitable": "IF(total_pnl > 0, 1, 0)"
    }
    return project(
        describe(candles, by, "total_pnl", **sum_exprs),
        *by,
        "trades",
        win_rate="try_divide(wins, trades)",
        total_pnl="pnl",
        roi=pricing.roi("pnl"),
        est_fees="fees",
        candles="n",
        profitable_candles="profitable",
        profitable_share="try_divide(profitable, n)",
        mean_candle_pnl="mean_value",
        median_candle_pnl="q50",
        worst_candle_pnl="min_value",
        best_candle_pnl="max_value",
        trades_per_candle="try_divide(trades, n)",
    )


def result_histograms(candles: DataFrame, bins: int = 30) -> DataFrame:
    """Build histograms of per-candle P&L and trade count for each strategy, including empty bins."""
    group_keys = (*STRATEGY_KEY, "metric")
    unpivoted = candles.selectExpr(
        *STRATEGY_KEY,
        "stack(2, 'pnl', total_pnl, 'trades', double(trades)) AS (metric, value)",
    )
    bin_counts = histogram(
        materialize_for_reuse(unpivoted),
        group_keys,
        "value",
        EqualWidthBins(bins, group_keys, closed="left", pad=0.5),
        keep_empty=True,
    )
    return bin_counts.withColumnRenamed("n", "candles")


def concentration_trend(candles: DataFrame) -> DataFrame:
    """Fit a least-squares regression of candle P&L on trade count for each strategy."""
    has_variance = "min(trades) < max(trades)"
    return aggregate(
        candles,
        STRATEGY_KEY,
        candles="count(*)",
        mean_trades="avg(trades)",
        mean_pnl="avg(pnl)",
        slope=f"IF({has_variance}, regr_slope(pnl, trades), NULL)",
        intercept=f"IF({has_variance}, regr_intercept(pnl, trades), NULL)",
    )
