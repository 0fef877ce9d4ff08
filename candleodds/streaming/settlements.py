"""Streaming settlement report: per-market results with running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candleodds.functions import clock, pricing
from candleodds.functions.expressions import add_columns, aggregate, union_by_name
from candleodds.operators import signals, trading
from candleodds.reports.settlements import (
    TOTALS_SCHEMA,
    SETTLEMENT_ORDER,
    SETTLEMENTS_SCHEMA,
    aggregate_market_results,
    with_running_totals,
)
from candleodds.sources.ledgers import conform_trades
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import LEDGER
from candleodds.sources.scratch import materialize_for_reuse, materialize
from candleodds.sources.tables import by_date
from candleodds.streaming.journal import Journal
from candleodds.streaming.runner import Pace, merged, run
from candleodds.streaming.trades import signal_stream

_SUM_EXPRS = {name: f"sum({name})" for name in TOTALS_SCHEMA}


def report_settlements(data: Dataset, out: Outputs, pace: Pace = Pace()) -> DataFrame:
    """Settle markets as their resolution signals arrive, and publish per-market results with running totals.

    Trades are buffered in a journal until their signal arrives. A late trade or an earlier signal can change
    a market's settlement order or result, so ``settlements`` is recomputed from that date onward. Earlier
    partitions are not read: their totals come from ``daily_record``. ``overall_record`` holds the grand totals.
    """
    out = out.as_only_writer()
    journal = Journal(
        out, "trades_and_signals", ["market_id"], row_id="struct(seq, trade_id)"
    )
    settlements_table = out.table(
        "settlements", SETTLEMENTS_SCHEMA, by_date("resolved_at"), SETTLEMENT_ORDER
    )
    daily_table = out.table("daily_record", {"settled_on": "date"} | TOTALS_SCHEMA)
    overall_table = out.table("overall_record", TOTALS_SCHEMA | {"roi": "double"})

    def process_batch(batch: DataFrame, tag: str) -> None:
        journal.record(batch, tag)
        related_rows = materialize_for_reuse(journal.related(tag))
        trades = related_rows.filter("kind = 'trade'")
        outcomes = signals.earliest_signals(related_rows.filter("kind = 'signal'"))
        changed_results = materialize(
            aggregate_market_results(
                trading.settle(trading.with_outcomes(trades.select(*LEDGER), outcomes))
            )
        )
        if not (
            start_date := min(
                settlements_table.partitions_of(changed_results), default=None
            )
        ):
            return
        stored_results = settlements_table.read(lambda date: date >= start_date)
        prior_totals = daily_table.read().filter(f"settled_on < '{start_date}'")
        results = union_by_name(
            stored_results.select(*changed_results.columns).join(
                changed_results, "market_id", "left_anti"
            ),
            changed_results,
        )
        updated_results = materialize(with_running_totals(results, prior_totals))
        settlements_table.upsert(
            updated_results,
            ["market_id"],
            scope=union_by_name(stored_results, changed_results),
            tag=tag,
        )
        daily_totals = aggregate(
            add_columns(updated_results, settled_on=clock.utc_date("resolved_at")),
            ["settled_on"],
            **_SUM_EXPRS,
        )
        overall_totals = aggregate(
            daily_table.replace(union_by_name(prior_totals, daily_totals), tag).read(),
            [],
            **_SUM_EXPRS,
        )
        overall_table.replace(add_columns(overall_totals, roi=pricing.roi("pnl")), tag)

    trades = conform_trades(data.stream("trade_ledger", pace.files_per_batch))
    run(
        merged(trade=trades, signal=signal_stream(data, pace)), process_batch, out, pace
    )
    return settlements_table.read().drop("pnl")
