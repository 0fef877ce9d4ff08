"""Strategy comparisons on shared markets.

All reports take the output of ``aggregate_candle_results``, which has one row per strategy and market,
so the row count per market is bounded by the number of strategies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candleodds.functions import pricing
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    project,
)
from candleodds.operators.distributions import correlation_expr, describe
from candleodds.operators.ordered import with_scans, running_count, running_sum
from candleodds.reports.trades import STRATEGY_KEY
from candleodds.sources.scratch import materialize_for_reuse

_MARKET_WINDOW = "OVER (PARTITION BY market_id)"


def _count_strategies(candles: DataFrame) -> DataFrame:
    return aggregate(candles, [], strategies="count(DISTINCT strategy_id)")


def filter_shared_markets(candles: DataFrame) -> DataFrame:
    """Filter candle results to markets traded by every strategy."""
    with_market_count = add_columns(candles, _present=f"count(*) {_MARKET_WINDOW}")
    with_total_count = with_market_count.withColumn(
        "_all", _count_strategies(candles).scalar()
    )
    return with_total_count.filter("_present = _all").drop("_present", "_all")


def shared_market_summary(candles: DataFrame) -> DataFrame:
    """Compute each strategy's totals and per-candle P&L statistics over the shared markets."""
    sum_exprs = {name: name for name in ("trades", "pnl", "outcomes", "yes_outcomes")}
    return project(
        describe(
            filter_shared_markets(candles), STRATEGY_KEY, "total_pnl", **sum_exprs
        ),
        *STRATEGY_KEY,
        markets="n",
        trades="trades",
        total_pnl="pnl",
        yes_rate="try_divide(yes_outcomes, outcomes)",
        candle_mean="mean_value",
        candle_std="std_value",
        candle_min="min_value",
        candle_q25="q25",
        candle_median="q50",
        candle_q75="q75",
        candle_max="max_value",
    )


def pnl_matrix(candles: DataFrame, strategy_ids: Sequence[str]) -> DataFrame:
    """Pivot P&L to one column per given strategy and one row per market traded by all of them."""
    pivoted = (
        candles.groupBy("market_id")
        .pivot("strategy_id", list(strategy_ids))
        .sum("total_pnl")
    )
    return pivoted.dropna()


def _build_strategy_pairs(candles: DataFrame) -> DataFrame:
    """Self-join on market to pair strategies, with their P&L in columns ``a`` and ``b``."""
    left, right = (
        project(
            candles,
            "market_id",
            **{f"strategy_{alias}": "strategy_id", alias: "total_pnl"},
        )
        for alias in "ab"
    )
    return left.join(right, "market_id")


def head_to_head(candles: DataFrame) -> DataFrame:
    """Compare each strategy pair by how often both profit, both lose, or one outperforms the other."""
    both_profit = "count_if(a > 0 AND b > 0)"
    both_lose = "count_if(a < 0 AND b < 0)"
    return aggregate(
        _build_strategy_pairs(candles).filter("strategy_a < strategy_b"),
        ["strategy_a", "strategy_b"],
        shared_candles="count(*)",
        both_profit=both_profit,
        both_lose=both_lose,
        both_profit_share=f"{both_profit} / count(*)",
        both_lose_share=f"{both_lose} / count(*)",
        a_better="count_if(a > b)",
        b_better="count_if(b > a)",
        correlation=correlation_expr("a", "b"),
    )


def strategy_correlation(candles: DataFrame) -> DataFrame:
    """Compute the correlation matrix of candle P&L on shared markets, with one row per strategy pair."""
    pairs = _build_strategy_pairs(filter_shared_markets(candles))
    return aggregate(
        pairs,
        ["strategy_a", "strategy_b"],
        markets="count(*)",
        correlation=correlation_expr("a", "b"),
    )


def ensemble_curve(
    candles: DataFrame, order: Sequence[str] = ("first_opened_at", "market_id")
) -> DataFrame:
    """Compute running P&L for each strategy and the ensemble over shared markets, in time order by default."""
    with_ensemble_pnl = project(
        filter_shared_markets(candles),
        "market_id",
        *STRATEGY_KEY,
        strategy_pnl="pnl",
        ensemble_pnl=f"sum(pnl) {_MARKET_WINDOW}",
        first_opened_at=f"min(first_opened_at) {_MARKET_WINDOW}",
    )
    running_sums = {
        f"{scope}_running_pnl": running_sum(f"{scope}_pnl")
        for scope in ("strategy", "ensemble")
    }
    return project(
        with_scans(
            materialize_for_reuse(with_ensemble_pnl),
            STRATEGY_KEY,
            order,
            markets=running_count(),
            **running_sums,
        ),
        "market_id",
        *STRATEGY_KEY,
        candle_index="markets - 1",
        **{
            name: pricing.round_float_noise(name)
            for name in ("strategy_pnl", "ensemble_pnl", *running_sums)
        },
    )


def ensemble_votes(candles: DataFrame) -> DataFrame:
    """Bucket shared markets by profitable strategy count and by agreement in P&L sign, zero-filling empty buckets."""
    markets = aggregate(
        filter_shared_markets(candles),
        ["market_id"],
        pnl="sum(total_pnl)",
        votes="string(count_if(total_pnl > 0))",
        outcome="CASE WHEN min(total_pnl) > 0 THEN 'all_profit' "
        "WHEN max(total_pnl) < 0 THEN 'all_lose' ELSE 'mixed' END",
    )
    unpivoted = markets.selectExpr(
        "pnl", "stack(2, 'votes', votes, 'outcome', outcome) AS (breakdown, bucket)"
    )
    all_buckets = (
        _count_strategies(candles)
        .selectExpr(
            "explode(map('votes', CAST(sequence(0, strategies) AS array<string>), "
            "'outcome', array('all_profit', 'all_lose', 'mixed'))) AS (breakdown, buckets)"
        )
        .selectExpr("breakdown", "explode(buckets) AS bucket")
    )
    return aggregate(
        union_by_name(unpivoted, all_buckets),
        ["breakdown", "bucket"],
        candles="count(pnl)",
        total_pnl="coalesce(sum(pnl), 0)",
    )
