"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is materialized once. Unlike a cache, the files survive executor
loss, and their actual size tells Spark whether the table can be broadcast.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from candleodds.session import EAGER_SHUFFLE_CLEANUP, in_force
from candleodds.sources.folders import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Spark scans up to 4 MiB of files in a single task, so smaller inputs gain nothing from repartitioning.
SMALL_INPUT_SETTING = "spark.candleodds.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 4 * 1024 * 1024

# Target input size per sort task, measured in bytes on disk.
SORT_BYTES_SETTING = "spark.candleodds.sortBytes"
DEFAULT_SORT_BYTES = 8 * 1024 * 1024
_MAX_SORT_TASKS = 32_768

# Spark's default size estimate for an input without statistics, such as a catalog table.
_UNKNOWN_SIZE_BYTES = 2**63 - 1

_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="candleodds-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(
        spark, f"{get_checkpoint_root(spark).rstrip('/')}/candleodds-{uuid.uuid4().hex}"
    )
    if scope := _current_scope.get():
        scope.folders.append(folder)
    return folder


def create_scratch_path(spark: SparkSession) -> str:
    """Create a folder that lasts until the enclosing :func:`scratch_scope` or the application exits."""
    return _create_scratch_folder(spark).path


class ScratchScope:
    """Tracks the scratch folders owned by one :func:`scratch_scope`."""

    def __init__(self, parent: ScratchScope | None):
        self.folders: list[TemporaryFolder] = []
        self._outer = parent

    def keep(self, result: DataFrame) -> DataFrame:
        """Exclude the folders that ``result`` reads from this scope's cleanup, and return ``result``."""
        input_dir_names = {
            part for file in result.inputFiles() for part in file.split("/")[:-1]
        }
        retained_folders = [
            folder
            for folder in self.folders
            if folder.path.rpartition("/")[2] in input_dir_names
        ]
        self.folders = [
            folder for folder in self.folders if folder not in retained_folders
        ]
        if self._outer:
            self._outer.folders += retained_folders
        return result


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Clean up the scratch folders created in a block or decorated function, so they do not accumulate."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.discard()


def keeping_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` in a :func:`scratch_scope`, retaining only the folders that its result reads."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep(job(*args, **kwargs))

    return wrapper


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a scratch folder with the given Parquet ``options`` and return a DataFrame that reads it."""
    folder = _create_scratch_folder(df.sparkSession)
    df.write.mode("append").options(**options).parquet(folder.path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _staged_folders[materialized_df] = folder
    return materialized_df


def checkpoint(df: DataFrame, **options: str) -> DataFrame:
    """Call :func:`materialize` on ``df``, then free its shuffle files without waiting for garbage collection."""
    with in_force(df.sparkSession, *EAGER_SHUFFLE_CLEANUP):
        return materialize(df, **options)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            folder.discard()


def _estimate_input_bytes(df: DataFrame) -> Iterator[int]:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def is_small(df: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether each input of ``df`` is known to be at most ``num_tasks`` times the small-input threshold."""
    if df.isStreaming:
        return False
    max_bytes = num_tasks * int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    return all(input_bytes <= max_bytes for input_bytes in _estimate_input_bytes(df))


def estimate_sort_partitions(df: DataFrame) -> int | None:
    """Estimate the number of partitions needed to sort ``df`` with a bounded input size per task.

    Return None if one partition per core is enough or the input size is unknown. By default, Spark sizes
    partitions by compressed shuffle bytes, but tick data is many times larger in memory.
    """
    input_bytes = (
        _UNKNOWN_SIZE_BYTES if df.isStreaming else sum(_estimate_input_bytes(df))
    )
    num_partitions = math.ceil(
        input_bytes
        / int(df.sparkSession.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES)))
    )
    if (
        input_bytes >= _UNKNOWN_SIZE_BYTES
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return None
    return min(num_partitions, _MAX_SORT_TASKS)


def range_partition(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition ``df`` by ``order`` into partitions small enough to sort in memory."""
    return (
        df.repartitionByRange(num_partitions, *order)
        if (num_partitions := estimate_sort_partitions(df))
        else df.repartitionByRange(*order)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` before expensive per-row work, if its scan would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if is_small(df, num_cores // 3) else df


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless its inputs are small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)
