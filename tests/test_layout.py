"""Test that the archive layout enables partition pruning by date and avoids shuffles when bucketed by market."""

from __future__ import annotations

import re
from datetime import date

import pytest

from candleodds.operators.features import training_features
from candleodds.reports.quality import compute_sampling_gaps
from candleodds.sources import schemas
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from tests.building import (
    LARGE_INPUT_SETTINGS,
    BASE_CANDLE_TS,
    at,
    append_rows,
    settings,
    make_df,
    values,
)

DAY = 86_400
MARCH_2_TO_3 = (date(2025, 3, 2), date(2025, 3, 3))


def _make_ticks(days, seconds=(0, 0, 1, 9)):
    return [
        {
            "market_id": f"m{day}",
            "candle_ts": BASE_CANDLE_TS + DAY * day,
            "datetime": at(DAY * day + second),
        }
        for day in days
        for second in seconds
    ]


def _upsert_ticks(out, rows, yes_price=0.5, scope=None):
    ticks_df = make_df(
        out.spark,
        schemas.EXPORTED_TICKS,
        *rows,
        yes_price=yes_price,
        no_price=0.5,
        btc_binance=9.0,
    )
    scope = scope and make_df(out.spark, schemas.EXPORTED_TICKS, *scope)
    out.tick_archive().upsert(ticks_df, schemas.CANDLE_KEY, scope)


def _archive(out, date_range=None):
    return Dataset(
        out.spark,
        out.root,
        archive_dates=date_range,
        tick_archive=out.path("tick_archive"),
    ).read("tick_archive")


def _get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("buckets", [None, 4])
def test_date_range_prunes_partitions(spark, tmp_path, buckets):
    out = Outputs(spark, tmp_path, buckets)
    _upsert_ticks(out, _make_ticks(range(4)))
    _upsert_ticks(out, _make_ticks([2]), yes_price=0.75)
    filtered_df = _archive(out, MARCH_2_TO_3)
    assert sorted(set(values(filtered_df, "market_id", "yes_price"))) == [
        ("m1", 0.5),
        ("m2", 0.75),
    ]
    assert re.search(
        r"PartitionFilters: \[[^\]]*utc_date#\d+ >= 2025-03-02",
        _get_physical_plan(filtered_df),
    )


def test_date_range_is_pushed_down_to_landing_files(landing):
    append_rows(
        landing, "tick_archive", *_make_ticks(range(4), seconds=(0, DAY - 1e-6))
    )
    filtered_df = Dataset(landing.spark, landing.root, archive_dates=MARCH_2_TO_3).read(
        "tick_archive"
    )
    assert sorted(values(filtered_df, "market_id")) == ["m1", "m1", "m2", "m2"]
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(datetime",
        _get_physical_plan(filtered_df),
    )


def test_bucketed_archive_avoids_shuffle_for_per_market_windows(spark, tmp_path):
    _upsert_ticks(Outputs(spark, tmp_path, market_buckets=4), _make_ticks(range(3)))
    # Subsequent writers and readers detect the existing bucketing automatically.
    out = Outputs(spark, tmp_path)
    snapshot_df = _archive(out)
    _upsert_ticks(out, _make_ticks([3], range(60)), scope=_make_ticks([1, 3]))
    assert snapshot_df.count() == 12

    gaps_df = compute_sampling_gaps(_archive(out))
    for result_df in (gaps_df, training_features(_archive(out))):
        assert "Window" in _get_physical_plan(
            result_df
        ) and "Exchange" not in _get_physical_plan(result_df)
    expected = [
        ("m0", 4, 1, 1, 8, 8, at(9)),
        ("m2", 4, 1, 1, 8, 8, at(2 * DAY + 9)),
        ("m3", 60, 0, 0, 0, 1, None),
    ]
    assert values(gaps_df, *gaps_df.columns, order="market_id") == expected

    with settings(spark, LARGE_INPUT_SETTINGS):
        sliced_gaps_df = compute_sampling_gaps(_archive(out))
        assert re.search(
            r"Exchange hashpartitioning\(market_id#\d+, _slice",
            _get_physical_plan(sliced_gaps_df),
        )
        assert values(sliced_gaps_df, *gaps_df.columns, order="market_id") == expected
