"""SparkSession setup and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import contextvars
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Results never depend on these settings; they only improve performance or reduce console output.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# These four configs can only be set at session level, and are the only ones the library changes in a session.
# The first stays enabled once JSON has been parsed, because Spark reads it only at query execution time.
ALLOW_DUPLICATE_JSON_KEYS = ("spark.sql.variant.allowDuplicateKeys", "true")
# The others are set temporarily, while writing a checkpoint or starting a stateful stream.
EAGER_SHUFFLE_CLEANUP = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
ROCKSDB_STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_original_settings: dict[tuple[str, str], str] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("candleodds").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def in_force(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. With concurrent callers, the last thread to exit restores it."""
    session_conf_key = (spark._jsparkSession.sessionUUID(), key)
    with _settings_lock:
        if not _setting_ref_counts[session_conf_key]:
            _original_settings[session_conf_key] = spark.conf.get(key)
            spark.conf.set(key, value)
        _setting_ref_counts[session_conf_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[session_conf_key] -= 1
            if not _setting_ref_counts[session_conf_key]:
                del _setting_ref_counts[session_conf_key]
                spark.conf.set(key, _original_settings.pop(session_conf_key))


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for task in tasks
        ]
        return [future.result() for future in futures]
