"""Rewrite files of any schema version as tables with the current schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from candleodds.operators.ticks import conform_archive, with_rounded_quotes
from candleodds.sources.ledgers import read_ledger
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.sources.schemas import TICK_ORDER
from candleodds.sources.scratch import scratch_scope


@scratch_scope()
def conform_tick_archive(
    data: Dataset, out: Outputs, quote_places: int | None = None
) -> DataFrame:
    """Publish all readable tick files as one table, ``ticks``, partitioned by UTC date.

    Set ``quote_places`` to restore the decimal values of quotes that were stored as float32.
    """
    archive = data.read("tick_archive")
    ticks = (
        archive if quote_places is None else with_rounded_quotes(archive, quote_places)
    )
    conformed = conform_archive(ticks, data.candle_seconds)
    out.report("skipped_files").replace(data.skipped_files("tick_archive"))
    table = out.daily_ticks(
        "ticks", dict(conformed.dtypes), "datetime", ("market_id", *TICK_ORDER)
    )
    return table.replace(conformed).read()


def conform_ledger(
    data: Dataset,
    out: Outputs,
    strategies_by_path: Mapping[str, str] | None = None,
    closed_by: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Publish the dataset's ledger, or those in ``strategies_by_path``, as one table partitioned by UTC date."""
    trades = read_ledger(
        data.spark, strategies_by_path or data.path("trade_ledger"), closed_by, since
    )
    return out.ledger().replace(trades).read()
