"""Output tables that are published in numbered version folders.

Every write is an ordinary Spark write into a new folder, such as
``archive/version=000007-merge/utc_date=2025-03-01/part-0000.snappy.parquet``, and is committed only once
Spark has written its ``_SUCCESS`` marker. Readers therefore never see a partial write, a failed run
loses no data, and a job can read the table that it is updating. Nothing is ever deleted:
:meth:`Table.superseded` lists what a retention policy may expire. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candleodds.functions import clock
from candleodds.functions.expressions import add_columns
from candleodds.sources.folders import Folder
from candleodds.sources.schemas import Schema, to_ddl
from candleodds.sources.scratch import (
    range_partition,
    is_small,
    materialize_for_reuse,
    materialize,
)
from candleodds.sources.small import create_local_df

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
    },
}
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Partitioning(NamedTuple):
    """A table's partition column name and the SQL expression that computes its value."""

    name: str
    value: str


def by_date(timestamp: str) -> Partitioning:
    return Partitioning("utc_date", clock.utc_date(timestamp))


def partition_by_month(timestamp: str) -> Partitioning:
    return Partitioning("utc_month", f"trunc({clock.utc_date(timestamp)}, 'month')")


def by_hour(timestamp: str) -> Partitioning:
    return Partitioning(
        "hour_ts", clock.period_start_epoch(timestamp, clock.HOUR_SECONDS)
    )


class _TableVersion(NamedTuple):
    """A version that overwrites the table (``full``), overwrites its partitions (``merge``) or adds rows (``append``)."""

    number: int
    folder: str
    kind: str
    tag: str | None

    @classmethod
    def parse(cls, path: str) -> _TableVersion:
        folder = path.split("/")[0]
        number, kind, *tag = folder.removeprefix("version=").split("-", 2)
        return cls(int(number), folder, kind, tag[0] if tag else None)


class Table:
    """A versioned Parquet or JSON table at ``path``.

    If ``schema`` is omitted, it is inferred from the data. Rows are sorted by ``sort_by`` within each
    partition. A write may carry a ``tag``, such as a micro-batch id; writing the same tag again is a
    no-op, which makes batch replays idempotent. A malformed JSON line fails the read unless
    ``skip_malformed`` is set.

    A job that is the only writer may pass a ``listings`` dictionary to cache directory listings
    instead of repeating them for every read and write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        skip_malformed: bool = False,
        listings: dict[str, list] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partitioning = partitioning
        self.sort_by = sort_by
        self.file_format = file_format
        self._options = _FORMAT_OPTIONS[file_format] | _SUCCESS_MARKER_OPTIONS
        self._options |= {"mode": "DROPMALFORMED"} if skip_malformed else {}
        self._listings = listings

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def has(self, tag: str | None) -> bool:
        """Return whether the write with this tag has been committed."""
        return tag is not None and tag in self.tags()

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [version.tag for version in self._versions() if version.tag is not None]

    def is_append_only(self) -> bool:
        """Return whether every committed write is an append."""
        return all(version.kind == "append" for version in self._versions())

    def paths(
        self,
        partition_filter: Callable[[str], bool] | None = None,
        tags: Collection[str] | None = None,
    ) -> list[str]:
        """Return the folder paths that :meth:`read` loads."""
        return [
            path
            for path, partition, is_current in self._parts(tags)
            if is_current
            and (
                partition_filter is None
                or not self.partitioning
                or partition
                and partition_filter(partition)
            )
        ]

    def read(
        self,
        partition_filter: Callable[[str], bool] | None = None,
        tags: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by partition value (as a string) or write tag."""
        paths = self.paths(partition_filter, tags)
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(
                    f"No table has been published at {self.folder.path}."
                )
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.format(self.file_format).options(**self._options)
        return (reader.schema(to_ddl(self.schema)) if self.schema else reader).load(
            paths
        )

    def scan(self) -> DataFrame:
        """Read the current rows with the partition column, for partition pruning. An empty table omits that column."""
        if not (paths := self.paths()):
            return self.read()
        reader = self.spark.read.format(self.file_format).options(
            **self._options, basePath=self.folder.path
        )
        return (
            (reader.schema(to_ddl(self.schema)) if self.schema else reader)
            .load(paths)
            .drop("version")
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``, as strings."""
        if not self.partitioning:
            return set()
        return {
            value
            for (value,) in rows.selectExpr(f"string({self.partitioning.value})")
            .distinct()
            .collect()
        }

    def replace(self, rows: DataFrame, tag: str | None = None) -> Table:
        """Overwrite the table with ``rows``."""
        return self._write(rows, "full", tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> Table:
        """Append ``rows`` to the table."""
        return self._write(rows, "append", tag)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        tag: str | None = None,
    ) -> Table:
        """Upsert ``rows``, replacing existing rows with the same ``keys``.

        ``scope`` holds the keys to replace and defaults to ``rows``; a key in scope without new rows
        is deleted. A key must always map to the same partition. Only partitions in scope are read,
        and they are rewritten only if they already contain one of the keys.
        """
        if self.has(tag) or not self.exists():
            return self.append(rows, tag)
        if scope is None:
            rows = scope = materialize(rows)
        affected_partitions = self.partitions_of(scope)
        existing_df = self.read(affected_partitions.__contains__)
        keys_df = materialize_for_reuse(scope.select(*keys).distinct())
        if existing_df.join(keys_df, list(keys), "left_semi").isEmpty():
            return self.append(rows, tag)
        merged_df = existing_df.join(keys_df, list(keys), "left_anti").unionByName(
            rows.select(*existing_df.columns)
        )
        return self._write(
            merged_df,
            "merge" if self.partitioning else "full",
            tag,
            affected_partitions,
        )

    def compact(self) -> Table:
        """Rewrite the table as a single version to keep reads fast after many small writes."""
        return self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the folders whose rows have all been replaced. They can be expired once no reader is using them."""
        return [
            path for path, _, is_current in self._parts(history=True) if not is_current
        ]

    def _listed(self, pattern: str, parse: Callable[[str], object] = str) -> list:
        """Return the parsed, sorted matches of ``pattern``. With ``listings``, they are cached and updated by writes."""
        cache = {} if self._listings is None else self._listings
        if (key := f"{self.folder.path}/{pattern}") not in cache:
            cache[key] = sorted(map(parse, self.folder.glob(pattern)))
        return cache[key]

    def _versions(self) -> list[_TableVersion]:
        """Return the committed versions, oldest first."""
        return self._listed("version=*/_SUCCESS", _TableVersion.parse)

    def _parts(
        self, tags: Collection[str] | None = None, history: bool = False
    ) -> Iterator[tuple[str, str | None, bool]]:
        """Yield ``(path, partition_value, is_current)`` for each data folder."""
        overwritten_partitions: set[str | None] = set()
        is_superseded = False
        for version in reversed(self._versions()):
            if is_superseded and not history:
                return
            if tags is not None and version.tag not in tags:
                continue
            partition_by_path = {
                path: path.rpartition("=")[2]
                for path in self._listed(f"{version.folder}/*=*")
            }
            for path, partition in (
                partition_by_path or {version.folder: None}
            ).items():
                yield f"{self.folder.path}/{path}", partition, not is_superseded and partition not in overwritten_partitions
            if version.kind == "merge":
                overwritten_partitions.update(partition_by_path.values())
            is_superseded |= version.kind == "full"

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str | None,
        overwritten_partitions: Collection[str] = (),
    ) -> Table:
        if self.has(tag):
            return self
        self.schema = self.schema or dict(rows.dtypes)
        all_versions = self._listed("version=*", _TableVersion.parse)
        committed_versions = [] if self._listings is None else self._versions()
        next_number = all_versions[-1].number + 1 if all_versions else 1
        version_folder = f"version={next_number:06d}-{kind}" + (
            f"-{tag}" if tag is not None else ""
        )
        all_versions.append(_TableVersion.parse(version_folder))
        # A partition that ends up empty still needs a folder to supersede its previous version.
        for partition in overwritten_partitions:
            self.folder.make(f"{version_folder}/{self.partitioning.name}={partition}")
        self._save(
            rows.selectExpr(*self.schema), f"{self.folder.path}/{version_folder}"
        )
        committed_versions.append(_TableVersion.parse(version_folder))
        return self

    def _save(self, rows: DataFrame, path: str) -> None:
        writer = (
            self._arranged(rows)
            .write.format(self.file_format)
            .options(**self._options)
            .mode("append")
        )
        (
            writer.partitionBy(self.partitioning.name) if self.partitioning else writer
        ).save(path)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort to write few files per partition. Range partitioning splits skewed partitions."""
        if not self.partitioning:
            return rows
        partition_col, partition_expr = self.partitioning
        rows = add_columns(rows, **{partition_col: partition_expr})
        sort_cols = (partition_col, *self.sort_by)
        if is_small(rows):
            return rows.repartition(
                self.spark.sparkContext.defaultParallelism, partition_col
            ).sortWithinPartitions(*sort_cols)
        return range_partition(rows, *sort_cols).sortWithinPartitions(*sort_cols)
