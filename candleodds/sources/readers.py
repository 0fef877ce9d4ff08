"""Batch and streaming readers. Files are read with explicit schemas, and NaN is converted to null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candleodds.functions.expressions import project
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources import schemas
from candleodds.sources.bucketed import open_table
from candleodds.sources.folders import Folder, escape_glob
from candleodds.sources.schemas import Schema, to_ddl
from candleodds.sources.small import create_local_df
from candleodds.sources.tables import Table

# Writers add this suffix only once a file is complete, so temporary files never match.
_PARQUET_READ_OPTIONS = {"pathGlobFilter": "*.parquet", "recursiveFileLookup": "true"}


def _nan_to_null(df: DataFrame, schema: Schema) -> DataFrame:
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if sql_type == "double" else name
            for name, sql_type in schema.items()
        )
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    *,
    skip_unreadable: bool = False,
    where: str | None = None,
    dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a Parquet file, a directory of Parquet files or a published table.

    Missing columns are read as null and 32-bit floats are widened. ``where`` applies to the stored values,
    so it can be pushed down to the scan. With ``skip_unreadable``, corrupt files and a missing directory
    yield no rows. ``dates`` filters ticks to an inclusive UTC date range. For a date-partitioned table it
    filters on the partition column, so all other partitions are pruned.
    """
    table = open_table(spark, path, schema)
    if table.exists():
        df = table.scan() if dates else table.read()
    elif skip_unreadable and not table.folder.exists():
        df = create_local_df(spark, [], schema)
    else:
        reader = spark.read.schema(to_ddl(schema)).options(
            **_PARQUET_READ_OPTIONS, ignoreCorruptFiles=skip_unreadable
        )
        df = reader.parquet(path)
    if dates:
        partition_filter = "utc_date BETWEEN DATE '{}' AND DATE '{}'"
        timestamp_filter = "datetime BETWEEN TIMESTAMP '{}T00:00:00Z' AND TIMESTAMP '{}T23:59:59.999999Z'"
        df = df.filter(
            (partition_filter if "utc_date" in df.columns else timestamp_filter).format(
                *dates
            )
        )
    return _nan_to_null(df.filter(where) if where else df, schema)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    files_per_batch: int | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Stream Parquet files from a landing directory or a collector's feed, or replay a single file."""
    table = Table(spark, path)
    if table.exists() and not (
        path.split("/")[-2:-1] == ["feed"] and table.is_append_only()
    ):
        raise ValueError(
            f"{path} is a published table. Following it would deliver rewritten rows a second time."
        )
    reader = spark.readStream.schema(to_ddl(schema)).options(
        **_PARQUET_READ_OPTIONS, ignoreCorruptFiles=skip_unreadable
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source only accepts directories and globs, so match a single file with a glob.
        parent_dir, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return _nan_to_null(reader.parquet(path), schema)


def read_signal_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON signals, including malformed ones, as the ``resolution_files`` table.

    ``path`` is either the collector's published ``signals`` table (one signal per line) or a directory with
    one signal per file. ``resolved_at`` comes from the signal, falling back to the file modification time.
    """
    if published_paths := Table(spark, path).paths():
        documents = spark.read.text(published_paths)
    else:
        documents = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    resolved_at_expr = "try_cast(get_json_object(value, '$.resolved_at') AS timestamp)"
    return project(
        documents,
        seq="xxhash64(_metadata.file_path, value)",
        file_name="_metadata.file_name",
        resolved_at=f"coalesce({resolved_at_expr}, _metadata.file_modification_time)",
        body="value",
    )


class Dataset:
    """A job's input tables, located at ``<root>/<table>.parquet`` unless overridden in ``locations``.

    ``candle_seconds`` is the duration of the recorded markets. ``resolution_files`` may also be JSON in a
    layout that :func:`read_signal_folder` accepts. Unreadable ``tick_archive`` files are skipped,
    and ``archive_dates`` optionally limits batch reads of the archive to an inclusive UTC date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        candle_seconds: int = CANDLE_SECONDS,
        archive_dates: tuple[date, date] | None = None,
        **locations: str,
    ):
        if unknown_tables := locations.keys() - schemas.INPUT_TABLES.keys():
            raise ValueError(f"Unknown input tables: {sorted(unknown_tables)}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.candle_seconds = candle_seconds
        self.archive_dates = archive_dates
        self.locations = locations

    def path(self, table: str) -> str:
        return self.locations.get(table, f"{self.root}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        schema = schemas.INPUT_TABLES[table]
        if table == "model_versions" and Table(self.spark, path).exists():
            schema = schemas.REGISTERED_VERSIONS
        if table == "resolution_files" and any(
            map(Folder(self.spark, path).glob, ("*.json", "version=*/*/*.json"))
        ):
            return read_signal_folder(self.spark, path)
        if table == "tick_archive":
            return read_parquet(
                self.spark, path, schema, skip_unreadable=True, dates=self.archive_dates
            )
        return read_parquet(self.spark, path, schema)

    def skipped_files(self, table: str) -> DataFrame:
        """Return the path and size of each landed Parquet file that has no readable rows."""
        path = self.path(table)
        if Table(self.spark, path).exists() or not Folder(self.spark, path).exists():
            return create_local_df(
                self.spark, [], {"file_path": "string", "size_bytes": "bigint"}
            )
        all_files = (
            self.spark.read.format("binaryFile")
            .options(**_PARQUET_READ_OPTIONS)
            .load(path)
        )
        df = read_parquet(
            self.spark, path, schemas.INPUT_TABLES[table], skip_unreadable=True
        )
        readable_files = project(df, file_path="_metadata.file_path").distinct()
        return project(
            all_files, file_path="_metadata.file_path", size_bytes="length"
        ).join(readable_files, "file_path", "anti")

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        schema = schemas.INPUT_TABLES[table]
        return stream_parquet(
            self.spark,
            self.path(table),
            schema,
            files_per_batch,
            table == "tick_archive",
        )
