"""Published tables that are also bucketed by market, so per-market operations avoid a shuffle.

Spark only tracks bucketing metadata in its catalog, so these tables are read and written as external tables
in the session catalog. Their files use the same directory layout as any other published table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from candleodds.functions.expressions import add_columns, literal
from candleodds.sources.folders import Folder
from candleodds.sources.schemas import Schema, to_ddl
from candleodds.sources.scratch import range_partition
from candleodds.sources.tables import Partitioning, Table

# Name prefix of the empty marker directory that records a table's bucket count.
_BUCKET_MARKER_PREFIX = "_market_buckets-"


def open_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partitioning: Partitioning | None = None,
    sort_by: Sequence[str] = (),
    market_buckets: int | None = None,
    listings: dict[str, list] | None = None,
) -> Table:
    """Open a date-partitioned Parquet table. Existing tables keep their bucketing; new ones use ``market_buckets``."""
    unbucketed_table = Table(
        spark, path, schema, partitioning, sort_by, listings=listings
    )
    if markers := Folder(spark, path).glob(f"{_BUCKET_MARKER_PREFIX}*"):
        market_buckets = int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))
    elif not market_buckets or unbucketed_table.exists():
        return unbucketed_table
    return BucketedTable(
        market_buckets, spark, path, schema, partitioning, sort_by, listings=listings
    )


class BucketedTable(Table):
    """A table bucketed by ``market_id``, with each file sorted by ``market_id`` and then ``sort_by``."""

    def __init__(self, buckets: int, *layout: object, **options: object):
        super().__init__(*layout, **options)
        self.buckets = buckets

    def read(
        self,
        partitions: Callable[[str], bool] | None = None,
        tags: Collection[str] | None = None,
    ) -> DataFrame:
        return self._registered(self.paths(partitions, tags)).select(*self.schema)

    def scan(self) -> DataFrame:
        return self._registered(self.paths()).drop("version")

    def _registered(self, paths: Sequence[str]) -> DataFrame:
        """Register ``paths`` as partitions and read them by filtering the catalog table shared by all versions."""
        table_name = self._declare(
            self.folder.path, {"version": "string", "utc_date": "date"}
        )
        partitions = [
            [part.partition("=")[2] for part in path.split("/")[-2:]]
            for path in paths
            if "/utc_date=" in path
        ]
        if partitions:
            specs = " ".join(
                f"PARTITION (version = '{version}', utc_date = '{date}')"
                for version, date in partitions
            )
            self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {specs}")
        return self.spark.table(table_name).filter(
            concat_ws("/", "version", "utc_date").isin(list(map("/".join, partitions)))
        )

    def _save(self, df: DataFrame, path: str) -> None:
        self.folder.make(f"{_BUCKET_MARKER_PREFIX}{self.buckets}")
        table_name = self._declare(path, {"utc_date": "date"})
        # Range partitioning splits a bucket across several files when it contains a skewed market.
        sort_keys = (
            "utc_date",
            expr(f"pmod(hash(market_id), {self.buckets})"),
            "market_id",
            *self.sort_by,
        )
        try:
            range_partition(
                add_columns(df, utc_date=self.partitioning.value), *sort_keys
            ).write.insertInto(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _declare(self, path: str, partition_schema: Schema) -> str:
        table_name = f"candleodds_{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {to_ddl(self.schema)}').hex}"
        options = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in self._options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(self.schema | partition_schema)}) USING parquet OPTIONS ({options}) "
            f"PARTITIONED BY ({', '.join(partition_schema)}) CLUSTERED BY (market_id) "
            f"SORTED BY ({', '.join(dict.fromkeys(('market_id', *self.sort_by)))}) INTO {self.buckets} BUCKETS "
            f"LOCATION {literal(Folder(self.spark, path).uri())}"
        )
        return table_name
