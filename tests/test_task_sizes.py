"""Tests that task size stays bounded as input grows and data is not copied needlessly. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from candleodds.operators import sampling
from candleodds.operators.features import training_features
from candleodds.operators.ordered import with_scans, running_count
from candleodds.operators.skew import SLICE_ROWS_SETTING
from candleodds.plans.conforming import conform_tick_archive
from candleodds.queries.quality import sampling_gaps
from candleodds.sources import schemas
from candleodds.sources.outputs import Outputs
from candleodds.sources.scratch import SMALL_INPUT_SETTING
from tests.building import at, append_rows, settings, make_df, values

NUM_TICKS = 2_000


@pytest.fixture
def tasks(landing):
    """Write a one-day archive, lower the size thresholds to target four tasks per core, and yield the task count."""
    rows = (
        {"market_id": f"m{i // 2}", "btc_binance": 9.0 + i} for i in range(NUM_TICKS)
    )
    append_rows(landing, "tick_archive", *rows, yes_price=0.5, no_price=0.5)
    archive_bytes = sum(
        file.stat().st_size for file in Path(landing.path("tick_archive")).iterdir()
    )
    num_tasks = 4 * landing.spark.sparkContext.defaultParallelism
    with settings(
        landing.spark,
        {
            SMALL_INPUT_SETTING: "0",
            "spark.candleodds.sortBytes": str(archive_bytes // num_tasks),
        },
    ):
        yield num_tasks


@pytest.mark.parametrize("buckets", [None, 1])
def test_large_table_is_sorted_and_written_in_bounded_partitions(
    landing, tmp_path, tasks, buckets
):
    written_df = conform_tick_archive(
        landing, Outputs(landing.spark, tmp_path / "out", buckets)
    )
    assert written_df.count() == NUM_TICKS
    assert len(list((tmp_path / "out" / "ticks").rglob("*.parquet"))) > tasks / 2


def test_gap_detection_bucket_count_scales_with_archive_size(landing, tasks):
    gaps_df = sampling_gaps(landing.spark, landing.root)
    assert "Exchange" not in gaps_df._jdf.queryExecution().executedPlan().toString()
    assert gaps_df.rdd.getNumPartitions() >= tasks
    assert [(row.ticks, row.longest_gap) for row in gaps_df.collect()] == [(2, 1)] * (
        NUM_TICKS // 2
    )


def test_windows_over_large_table_use_bounded_partitions(landing, tasks):
    ticks_df = landing.read("tick_archive")
    features_df = training_features(ticks_df)
    assert (
        features_df.rdd.getNumPartitions() >= tasks and features_df.count() == NUM_TICKS
    )
    with settings(landing.spark, {SLICE_ROWS_SETTING: "25"}):
        numbered_df = with_scans(ticks_df, ["series"], ["seq"], place=running_count())
    assert (
        numbered_df.rdd.getNumPartitions() >= tasks
        and numbered_df.filter("place = seq + 1").count() == NUM_TICKS
    )


def test_resampling_sorts_updates_once_without_sorting_ticks(spark):
    key_schema = {"series": "string", "candle_ts": "bigint"}
    arrival_schema = {"received_at": "timestamp", "seq": "bigint", "event_index": "int"}
    quotes = (
        {"received_at": at(second), "yes_price": second}
        for second in (0.5, 1.25, 1.5, 1.75, 299.75)
    )
    updates_df = make_df(
        spark,
        key_schema | arrival_schema | dict.fromkeys(schemas.PRICE_COLUMNS, "double"),
        *quotes,
    )
    start_schema = {"market_id": "string", "first_tick": "timestamp"} | dict.fromkeys(
        sampling.CARRIED_SPOT_COLUMNS.values(), "double"
    )
    starts_df = make_df(
        spark,
        key_schema | start_schema,
        {"first_tick": at(0.5), "carried_btc_kraken": 7.0},
    )
    expected = [
        (at(step + 0.5), price, 7)
        for step, price in enumerate([0.5, 1.5] + [1.75] * 298)
    ]

    ticks_df = sampling.resample_updates(updates_df, starts_df)
    plan = ticks_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort") == 1 and plan.rindex(
        "Generate"
    ) < plan.index("Sort")
    with settings(spark, {SMALL_INPUT_SETTING: "0", SLICE_ROWS_SETTING: "2"}):
        for sampled_df in (ticks_df, sampling.resample_updates(updates_df, starts_df)):
            assert (
                values(
                    sampled_df, "datetime", "yes_price", "btc_kraken", order="datetime"
                )
                == expected
            )
