"""Significance tests of strategy win rates against the break-even rate implied by entry prices and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions import pricing
from candleodds.functions.binomial import binomial_tail_column
from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    aggregate_rows,
    literal,
    project,
)
from candleodds.operators.trading import with_outcomes
from candleodds.settings import FEE
from candleodds.sources.schemas import TRADE_ORDER

# Reported p-values are clamped to this minimum.
MIN_P_VALUE = 1e-12


def compute_edge_significance(
    trades: DataFrame, outcomes: DataFrame, fee: float = FEE
) -> DataFrame:
    """Run a one-sided exact binomial test of each strategy's win rate against break-even.

    Every trade with a side and a price is scored against its market's outcome, regardless of exit reason. Trades
    in a market share one outcome, so the test runs at two ``unit`` levels: trade, and the more conservative market,
    which uses only a strategy's first trade per market. Both derive from one aggregation by strategy and market.
    """
    entry_price_expr = "CASE side WHEN 'YES' THEN yes_price WHEN 'NO' THEN no_price END"
    entries = project(
        trades, "strategy_id", "market_id", *TRADE_ORDER, "side", paid=entry_price_expr
    ).filter("paid > 0")
    resolved_entries = with_outcomes(entries, outcomes).filter("outcome IS NOT NULL")
    market_totals = aggregate(
        add_columns(resolved_entries, won="(side = 'YES') = outcome"),
        ["strategy_id", "market_id"],
        trades="count(*)",
        wins="count_if(won)",
        paid="sum(paid)",
        first=f"min(struct({', '.join(TRADE_ORDER)}, won, paid))",
    )
    unit_exprs = (
        {
            "unit": "'trade'",
            "trials": "sum(trades)",
            "wins": "sum(wins)",
            "paid": "sum(paid)",
        },
        {
            "unit": "'market'",
            "trials": "count(*)",
            "wins": "count_if(first.won)",
            "paid": "sum(first.paid)",
        },
    )
    rates = project(
        aggregate_rows(market_totals, ["strategy_id"], unit_exprs),
        *("strategy_id", "unit", "trials", "wins"),
        win_rate="wins / trials",
        breakeven_rate=f"least({pricing.breakeven_probability('(paid / trials)', fee)}, 1)",
    )
    with_p_value = rates.withColumn(
        "p_value", binomial_tail_column("wins", "trials", "breakeven_rate")
    )
    return add_columns(
        with_p_value, p_value=f"greatest(p_value, {literal(MIN_P_VALUE)})"
    )
