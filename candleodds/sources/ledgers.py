"""Readers for trade ledgers with current or legacy schemas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candleodds.functions.expressions import (
    add_columns,
    union_by_name,
    literal,
    project,
)
from candleodds.sources import schemas
from candleodds.sources.readers import read_parquet

UNKNOWN_STRATEGY = "unknown"

# A trade closed by a stop-loss has a P&L but never an outcome, so these predicates select different rows.
_CLOSED_PREDICATES = {
    "outcome": "resolved_yes IS NOT NULL",
    "pnl": "pnl IS NOT NULL AND NOT isnan(pnl)",
}


def to_current_schema(raw_trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Project stored trades onto the current 20-column schema plus ``extra_cols``, without changing any values."""
    pct_change = "coalesce(pct_change_binance, pct_change_open)"
    return project(
        raw_trades,
        *extra_cols,
        **{
            name: pct_change if name == "pct_change_binance" else name
            for name in schemas.LEDGER
        },
    )


def strategy_id_expr(fallback: str | None = UNKNOWN_STRATEGY) -> str:
    """Return a SQL expression for ``strategy_id`` that uses ``fallback`` when it is null or empty."""
    return f"IF(strategy_id != '', strategy_id, {literal(fallback)})"


def conform_trades(
    raw_trades: DataFrame, default_strategy: str | None = UNKNOWN_STRATEGY
) -> DataFrame:
    """Conform trades to the current schema, backfilling the strategy and exit reason that legacy ledgers lack."""
    return add_columns(
        to_current_schema(raw_trades),
        strategy_id=strategy_id_expr(default_strategy),
        exit_reason="coalesce(exit_reason, IF(pnl IS NOT NULL, 'resolved', NULL))",
    )


def read_ledger(
    spark: SparkSession,
    paths: str | Mapping[str, str | None],
    closed_by: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Read one or more ledgers into a single DataFrame.

    ``paths`` may map each location to a default strategy for rows without one, because legacy ledgers used
    a directory per strategy. ``closed_by`` filters to trades with a known ``outcome`` or a known ``pnl``,
    and ``since`` filters to trades opened at or after that time.
    """
    strategy_by_path = {paths: UNKNOWN_STRATEGY} if isinstance(paths, str) else paths
    closed_predicate = _CLOSED_PREDICATES[closed_by] if closed_by else None
    trades = union_by_name(
        *(
            conform_trades(
                read_parquet(
                    spark, path, schemas.STORED_LEDGER, where=closed_predicate
                ),
                strategy,
            )
            for path, strategy in strategy_by_path.items()
        )
    )
    return trades.filter(col("opened_at") >= since) if since else trades
