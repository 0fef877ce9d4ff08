"""Definitions and storage layouts of the tables that jobs publish under an output directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candleodds.session import run_concurrently
from candleodds.sources import schemas
from candleodds.sources.bucketed import open_table
from candleodds.sources.schemas import Schema
from candleodds.sources.scratch import create_scratch_path
from candleodds.sources.tables import (
    Partitioning,
    Table,
    by_date,
    by_hour,
    partition_by_month,
)

_CANDLE_START = "timestamp_seconds(candle_ts)"


class Outputs:
    """A job's output directory. Use a separate directory for each job, and reuse it across runs.

    With ``market_buckets``, new tick archive tables are bucketed by market. Downstream jobs then
    avoid a shuffle for per-market operations and run one task per bucket.
    """

    def __init__(
        self, spark: SparkSession, root: str, market_buckets: int | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.market_buckets = market_buckets
        self._listings: dict[str, list] | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, market_buckets: int | None = None
    ) -> Outputs:
        """Create outputs in the shared scratch space, for a run whose tables need not outlive the application."""
        return cls(spark, create_scratch_path(spark), market_buckets)

    def as_only_writer(self) -> Outputs:
        """Return a single-writer copy that caches each table's listing, for one run of a job that writes often."""
        outputs = Outputs(self.spark, self.root, self.market_buckets)
        outputs._listings = {}
        return outputs

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: Schema | None = None,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        skip_malformed: bool = False,
    ) -> Table:
        """Return the table in the subdirectory ``name``."""
        layout = (schema, partitioning, sort_by, file_format)
        return Table(
            self.spark, self.path(name), *layout, skip_malformed, self._listings
        )

    def daily_ticks(
        self, name: str, schema: Schema, timestamp: str, sort_by: Sequence[str]
    ) -> Table:
        """Return a tick table partitioned by the UTC date of ``timestamp`` and optionally bucketed by market."""
        layout = (schema, by_date(timestamp), sort_by, self.market_buckets)
        return open_table(self.spark, self.path(name), *layout, self._listings)

    def tick_archive(self) -> Table:
        """Return the enriched tick table, partitioned by UTC date and sorted by candle, then time."""
        sort_keys = (*schemas.CANDLE_KEY, *schemas.TICK_ORDER)
        return self.daily_ticks(
            "tick_archive", schemas.EXPORTED_TICKS, _CANDLE_START, sort_keys
        )

    def sampled_ticks(self) -> Table:
        """Return the sampled tick table, partitioned hourly because each micro-batch rewrites the latest partition."""
        sort_keys = (*schemas.CANDLE_KEY, "datetime")
        return self.table(
            "sampled_ticks", schemas.SAMPLED_TICKS, by_hour(_CANDLE_START), sort_keys
        )

    def signals(self) -> Table:
        """Return the signals table, with one JSON line per resolved market."""
        return self.table(
            "signals",
            schemas.RESOLVED_MARKETS,
            by_date(_CANDLE_START),
            schemas.CANDLE_KEY,
            file_format="json",
        )

    def feed(self, name: str) -> Table:
        """Return an append-only input table for downstream jobs. The ``feed`` directory uses the ``Dataset`` layout."""
        schema = schemas.INPUT_TABLES[name] | {"candle_ts": "bigint"}
        return self.table(
            f"feed/{name}.parquet", schema, by_hour(_CANDLE_START), ("candle_ts", "seq")
        )

    def latest_ticks(self, schema: Schema = schemas.TICK_SNAPSHOT) -> Table:
        """Return the latest-tick table (one JSON line per series). Reads as empty if absent; skips malformed lines."""
        return self.table(
            "latest_ticks", schema, file_format="json", skip_malformed=True
        )

    def bar_history(self) -> Table:
        """Return the bar history table, partitioned by UTC month."""
        return self.table(
            "bar_history",
            schemas.BARS | {"merge_action": "string"},
            partition_by_month("open_time"),
            schemas.BAR_KEY,
        )

    def bars_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read bars with ``open_time`` in ``[start, end)``, listing only the monthly partitions in that range."""
        first_month, last_month = (
            f"{timestamp.astimezone(UTC):%Y-%m}-01" for timestamp in (start, end)
        )
        bars = self.bar_history().read(lambda month: first_month <= month <= last_month)
        return bars.filter((col("open_time") >= start) & (col("open_time") < end))

    def ledger(
        self,
        name: str = "ledger",
        schema: Schema = schemas.LEDGER,
        hourly: bool = False,
    ) -> Table:
        """Return a trade table partitioned by the UTC date of ``opened_at``, or by its hour if ``hourly``."""
        return self.table(
            name,
            schema,
            (by_hour if hourly else by_date)("opened_at"),
            schemas.TRADE_ORDER,
        )

    def book_trades(
        self, trades: DataFrame, tag: str | None = None, hourly: bool = False
    ) -> None:
        """Upsert trades by ``trade_id`` into ``archived_trades`` if ``archived``, otherwise into ``live_trades``.

        The archive is written first, so an interrupted run loses no trades. Jobs that update a few trades
        at a time should set ``hourly``, so each update rewrites only the affected hourly partition.
        """
        for name, predicate in (
            ("archived_trades", "archived"),
            ("live_trades", "NOT archived"),
        ):
            self.ledger(name, hourly=hourly).upsert(
                trades.filter(predicate), ["trade_id"], scope=trades, tag=tag
            )

    def booked_trades(self) -> DataFrame:
        """Return the union of archived and live trades."""
        return (
            self.ledger("archived_trades")
            .read()
            .unionByName(self.ledger("live_trades").read())
        )

    def report(self, name: str) -> Table:
        """Return the table for one section of a job's report."""
        return self.table(f"reports/{name}")

    def publish(
        self, sections: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, Table]:
        """Compute report sections concurrently and write each to ``reports/<name>``."""

        def write_section(name: str) -> Table:
            return self.report(name).replace(sections[name]())

        return dict(
            zip(
                sections,
                run_concurrently(
                    self.spark, (partial(write_section, name) for name in sections)
                ),
            )
        )
