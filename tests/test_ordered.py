"""Tests for sliced windows, as-of joins, quantiles and binning, using pandas and NumPy as references."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from candleodds.operators import ordered, skew
from candleodds.operators.binning import (
    EdgeBins,
    EqualWidthBins,
    FixedWidthBins,
    histogram,
    inclusive_range,
)
from candleodds.operators.distributions import compute_box_plot_stats, describe
from tests.building import LARGE_INPUT_SETTINGS, settings, values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data where one hot key holds half the rows, most with the same timestamp.

    Also includes a null key and a key whose values are all null.
    """
    rng = np.random.default_rng(1)
    size = 1200
    pdf = pd.DataFrame(
        {
            "key": rng.choice(
                ["hot", None, "blank", "a", "b", "c"],
                size,
                p=[0.5, 0.3, 0.17, 0.01, 0.01, 0.01],
            ),
            "at": np.where(rng.random(size) < 0.7, 50, rng.integers(0, 100, size)),
            "id": rng.permutation(size),
            "x": np.where(rng.random(size) < 0.9, np.nan, rng.integers(-9, 9, size)),
        }
    )
    return pdf.assign(x=pdf.x.where(pdf.key != "blank"))


def _to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(3)


def test_scans_match_sequential_reference(spark, skewed, any_size):
    scans = {
        "position": ordered.running_count(),
        "so_far": ordered.running_sum("x"),
        "total": ordered.group_sum("x"),
        "latest": ordered.filled("x"),
        "before": ordered.previous_non_null("x"),
        "head": ordered.group_first("x"),
        "tail": ordered.group_last("x"),
    }
    actual = ordered.with_scans(
        _to_spark_df(spark, skewed), ["key"], ["at", "id"], **scans
    )
    expected = {}
    for _, group in skewed.sort_values(["at", "id"]).groupby("key", dropna=False):
        non_null, seen = group.x.dropna().tolist(), []
        group_stats = (
            (sum(non_null), non_null[0], non_null[-1])
            if non_null
            else (None, None, None)
        )
        for position, row in enumerate(group.itertuples(), 1):
            previous = seen[-1] if seen else None
            seen += [] if np.isnan(row.x) else [row.x]
            running_sum, latest = (sum(seen), seen[-1]) if seen else (None, None)
            expected[row.id] = (
                position,
                running_sum,
                group_stats[0],
                latest,
                previous,
                *group_stats[1:],
            )
    assert {row[0]: row[1:] for row in values(actual, "id", *scans)} == expected


def test_hot_groups_are_sliced_evenly_despite_tied_timestamps(spark, skewed):
    with settings(spark, LARGE_INPUT_SETTINGS):
        sliced = skew.slice_hot_groups(
            _to_spark_df(spark, skewed), ["key"], ["at", "id"]
        ).toPandas()
    assert sliced.groupby(skew.SLICE_COLUMN).size().max() <= 60
    assert sliced[sliced.key.isin(["a", "b", "c"])][skew.SLICE_COLUMN].isna().all()
    assert (
        sliced[sliced.key == "hot"]
        .sort_values(["at", "id"])[skew.SLICE_COLUMN]
        .is_monotonic_increasing
    )


def test_max_slices_setting_bounds_slice_count(spark, skewed):
    with settings(spark, LARGE_INPUT_SETTINGS | {skew.MAX_SLICES_SETTING: "2"}):
        df = _to_spark_df(spark, skewed)
        assert (
            skew.slice_hot_groups(df, ["key"], ["at", "id"])
            .select(skew.SLICE_COLUMN)
            .distinct()
            .count()
            <= 7
        )
        numbered = ordered.with_scans(
            df, ["key"], ["at", "id"], position=ordered.running_count()
        ).toPandas()
    assert not numbered.duplicated(["key", "position"]).any()


def test_slicing_is_skipped_without_hot_groups(spark, skewed):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert (
            skew.slice_hot_groups(_to_spark_df(spark, skewed), ["id"], ["at"]) is None
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, skewed, how
):
    df = _to_spark_df(spark, skewed)
    lookup_df = _to_spark_df(
        spark, pd.DataFrame({"key": ["hot", "a", "a", None], "rate": range(4)})
    )
    shuffle_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, LARGE_INPUT_SETTINGS | shuffle_join_settings):
        joined = skew.join_by_key(df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined, df.join(lookup_df, "key", how))
        key_partitions = values(
            joined.selectExpr("key", "spark_partition_id() AS task"), "key", "task"
        )
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 4
    )


def test_as_of_join_matches_pandas(spark, skewed, any_size):
    left = skewed.dropna(subset="key")[["key", "at", "id"]]
    right = pd.DataFrame(
        {
            "key": ["hot", "a", "hot", "hot"],
            "since": [10, 20, 50, 51],
            "rate": [1.0, 2.0, 3.0, np.nan],
        }
    )
    expected = pd.merge_asof(
        left.sort_values("at"), right, left_on="at", right_on="since", by="key"
    ).sort_values("id")
    actual = ordered.as_of_join(
        _to_spark_df(spark, left),
        _to_spark_df(spark, right),
        ["key"],
        "at",
        "since",
        "id",
    ).orderBy("id")
    pd.testing.assert_frame_equal(
        actual.toPandas(), expected.reset_index(drop=True), check_dtype=False
    )


def test_describe_matches_pandas(spark, skewed, any_size):
    pdf = skewed.dropna(subset="key").assign(
        x=lambda df: (df.id % 97 / 7).where(df.key != "blank")
    )
    actual = (
        describe(_to_spark_df(spark, pdf), ["key"], "x")
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    columns = [
        "n",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "q50",
        "q75",
        "max_value",
    ]
    np.testing.assert_allclose(
        actual[columns].astype(float), pdf.groupby("key").x.describe()
    )


def test_box_plot_whiskers_exclude_outliers(spark, any_size):
    pdf = pd.DataFrame({"key": 0, "x": [-50.0, *range(1, 40), 99.0]})
    stats = compute_box_plot_stats(_to_spark_df(spark, pdf), ["key"], "x")
    assert values(stats, "whisker_lo", "q25", "q75", "whisker_hi") == [(1, 10, 30, 39)]


def test_fixed_bins_include_only_their_closed_edge(spark):
    df = _to_spark_df(spark, pd.DataFrame({"x": [100, 101, 130, 280, 281]}))
    edges = inclusive_range(100, 280, 30)
    assert values(EdgeBins(edges).assign(df, "x"), "x", "bin", order="x") == [
        (101, 0),
        (130, 0),
        (280, 5),
    ]
    assert values(EdgeBins(edges, "left").assign(df, "x"), "x", "bin", order="x") == [
        (100, 0),
        (101, 0),
        (130, 1),
    ]
    assert values(FixedWidthBins(30).assign(df, "x"), "bin_lo", order="x") == [
        90,
        90,
        120,
        270,
        270,
    ]


def test_inclusive_range_has_no_floating_point_drift():
    assert inclusive_range(0.04, 0.99, 0.05) == tuple(
        cents / 100 for cents in range(4, 100, 5)
    )


def test_equal_width_bins_match_pandas_and_numpy(spark, skewed, any_size):
    pdf = skewed.assign(x=skewed.id % 61 / 10)
    df = _to_spark_df(spark, pdf)
    expected_bins = pd.cut(pdf.sort_values("id").x, 12, labels=False)
    assert (
        values(EqualWidthBins(12).assign(df, "x"), "bin", order="id")
        == expected_bins.tolist()
    )
    counts = histogram(df, [], "x", EqualWidthBins(90, closed="left"), keep_empty=True)
    assert values(counts, "n", order="bin") == np.histogram(pdf.x, 90)[0].tolist()
