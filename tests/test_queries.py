"""Tests that each query with reference SQL returns the same rows and avoids unscalable physical operators."""

from __future__ import annotations

from functools import partial

import pytest

from candleodds import queries
from tests.building import LARGE_INPUT_SETTINGS, settings
from tests.comparing import assert_same_rows, run_selected_checks, run_reference_query

QUERIES_WITH_SQL = [name for name in queries.get_queries() if queries.load_sql(name)]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _check_query(spark, name, folder):
    result = queries.get_queries()[name](spark, str(folder))
    assert_same_rows(result, run_reference_query(name, folder))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def on_usual_tables(request, spark, tables):
    return run_selected_checks(
        request, partial(_check_query, spark, folder=tables / "sf0.01")
    )


@pytest.fixture(scope="module")
def on_rough_tables(request, spark, rough_tables):
    with settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.session.timeZone": "Asia/Kathmandu"}
    ):
        return run_selected_checks(
            request, partial(_check_query, spark, folder=rough_tables)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, on_usual_tables):
    on_usual_tables[(name,)].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_large_scale_plan_matches_reference_sql_on_dirty_data_in_non_utc_time_zone(
    name, on_rough_tables
):
    on_rough_tables[(name,)].result()
