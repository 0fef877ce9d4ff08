"""Predefined queries. Each takes a SparkSession and an input data directory and returns a DataFrame.

Queries that run a job write to a temporary output directory; call the job in ``plans`` or ``streaming``
directly to persist its tables. Most queries have a ``.sql`` file of the same name containing a DuckDB
reference implementation, which the tests use to validate the query's result.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "collection",
    "trading",
    "modelling",
    "quality",
    "market",
    "ledger",
    "streams",
)


def get_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Load a query's reference SQL, if any, expanding each ``${other}`` to the SQL for ``other`` as a subquery."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    return path and re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", path.read_text()
    )
