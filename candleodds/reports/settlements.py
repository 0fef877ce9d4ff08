"""Per-settlement results and running totals across all strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions import pricing
from candleodds.functions.expressions import add_columns, aggregate, union_by_name
from candleodds.operators.ordered import with_scans, running_sum
from candleodds.sources.scratch import materialize_for_reuse

SETTLEMENT_ORDER = ("resolved_at", "market_id")

# ``pnl`` is the raw sum, used for downstream aggregation; ``total_pnl`` rounds off floating-point noise.
TOTALS_SCHEMA = {"trades": "bigint", "wins": "bigint", "pnl": "double"}
_OVERALL_TOTALS_SCHEMA = {
    f"overall_{name}": sql_type for name, sql_type in TOTALS_SCHEMA.items()
}
SETTLEMENTS_SCHEMA = {
    "market_id": "string",
    "strategy_id": "string",
    "resolved_yes": "boolean",
    "resolved_at": "timestamp",
}
SETTLEMENTS_SCHEMA |= (
    TOTALS_SCHEMA
    | {"total_pnl": "double"}
    | _OVERALL_TOTALS_SCHEMA
    | {"overall_roi": "double"}
)


def aggregate_market_results(settled_trades: DataFrame) -> DataFrame:
    """Compute the ``TOTALS_SCHEMA`` columns per resolved market and strategy, with the outcome and resolution time.

    Includes all trades in a resolved market, even those stopped out, previously settled or with a null P&L.
    """
    return aggregate(
        settled_trades.filter("archived"),
        ["market_id", "strategy_id"],
        resolved_yes="max(outcome)",
        resolved_at="max(outcome_at)",
        trades="count(*)",
        wins="count_if(pnl > 0)",
        pnl="coalesce(sum(pnl), 0)",
    )


def with_running_totals(results: DataFrame, *prior_totals: DataFrame) -> DataFrame:
    """Return ``SETTLEMENTS_SCHEMA`` rows with running totals across all strategies, up to and including each market.

    ``prior_totals`` optionally seeds the totals with ``TOTALS_SCHEMA`` rows settled before any of ``results``.
    """
    results = materialize_for_reuse(results)
    market_totals = aggregate(
        union_by_name(results, *prior_totals),
        SETTLEMENT_ORDER,
        **{name: f"sum({name})" for name in TOTALS_SCHEMA},
    )
    running_totals = with_scans(
        materialize_for_reuse(market_totals),
        [],
        SETTLEMENT_ORDER,
        **dict(zip(_OVERALL_TOTALS_SCHEMA, map(running_sum, TOTALS_SCHEMA))),
    )
    settlements = add_columns(
        results.join(
            running_totals.select("market_id", *_OVERALL_TOTALS_SCHEMA), "market_id"
        ),
        total_pnl=pricing.round_float_noise("pnl"),
        overall_pnl=pricing.round_float_noise("overall_pnl"),
    )
    return add_columns(
        settlements, overall_roi=pricing.roi("overall_pnl", "overall_trades")
    ).select(*SETTLEMENTS_SCHEMA)
