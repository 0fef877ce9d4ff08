"""Test indicators, labels, features and data profiles."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from candleodds.operators import features, indicators, lookup, ticks
from candleodds.operators.kernels import compute_trailing_emas
from candleodds.queries.quality import approx_tick_profile
from candleodds.reports import quality
from candleodds.sources import schemas
from tests.building import BASE_CANDLE_TS, at, make_df, values


def _bars(spark, closes, **overrides):
    rows = (
        {"open_time": at(300 * index), "close": float(close)}
        for index, close in enumerate(closes)
    )
    defaults = {
        "venue": "binance",
        "open": 100.0,
        "high": 110.0,
        "low": 90.0,
        "volume": 5.0,
    }
    return make_df(spark, schemas.BARS, *rows, **defaults | overrides)


def _ema(closes, span):
    alpha = 2 / (span + 1)
    return reduce(lambda ema, close: alpha * close + (1 - alpha) * ema, closes)


@given(st.lists(st.floats(1, 1e5), min_size=1, max_size=30), st.integers(1, 12))
def test_trailing_emas_match_scalar_recurrence_exactly(closes, lookback):
    (emas,) = compute_trailing_emas(np.array(closes), [9], lookback)
    assert emas[1:].tolist() == [
        _ema(closes[max(0, i - lookback) : i], 9) for i in range(1, len(closes))
    ]


def test_moving_averages_match_reference_across_block_boundaries(spark):
    closes = pd.Series(
        77_000
        * np.exp(
            np.cumsum(
                np.random.default_rng(5).normal(
                    0, 0.01, 2 * indicators.BARS_PER_BLOCK + 300
                )
            )
        )
    )
    bars_df = _bars(spark, closes)
    averages = (
        indicators.compute_moving_averages(bars_df).orderBy("open_time").toArrow()
    )
    for span in (9, 34):
        expected = closes.ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(averages[f"ema{span}"], expected, rtol=1e-13)
        np.testing.assert_allclose(
            averages[f"previous_ema{span}"], expected.shift(), rtol=1e-13
        )
    np.testing.assert_allclose(averages["sma20"], closes.rolling(20).mean(), rtol=1e-12)
    trailing_emas = values(
        indicators.compute_candle_indicators(bars_df), "ema34_value", order="open_time"
    )
    close_list = closes.tolist()
    assert trailing_emas == [None] * 34 + [
        _ema(close_list[max(0, i - 200) : i], 34) for i in range(34, len(close_list))
    ]


def test_open_equal_to_all_emas_counts_as_below(spark):
    flags = values(
        indicators.compute_candle_indicators(_bars(spark, [64] * 35, open=64.0)),
        "below_all_emas",
        order="open_time",
    )
    assert flags == [None] * 34 + [True]


def test_candle_without_matching_bar_gets_only_previous_bar_features(spark, any_size):
    candles_df = make_df(
        spark,
        {"series": "string", "candle_ts": "bigint"},
        *({"candle_ts": BASE_CANDLE_TS + 300 * n} for n in (-1, 39, 45)),
    )
    enriched_df = indicators.attach_indicators(
        candles_df, _bars(spark, [101] * 39 + [95])
    )
    columns = ("above_ema9", "prev_body_pct", "prev_wick_ratio", "prev_rel_volume")
    assert values(enriched_df, *columns, order="candle_ts") == [
        (None, None, None, None),
        (False, 0.01, 0.2, 1),
        (None, -0.05, 0.2, 1),
    ]


def test_label_sources_fall_back_in_priority_order(spark):
    ticks_by_market = {
        "official": [{"resolved_yes_binance": True}, {"resolved_yes_gamma": False}],
        "bar": [{"resolved_yes_binance": True, "yes_price": 0.1}],
        "spot": [{"btc_usd": 100.0, "yes_price": 0.9}, {}],
        "quote": [
            {"btc_binance": 101.0},
            {"btc_binance": 100.0, "btc_usd": 100.0, "yes_price": 0.5},
        ],
        "none": [{"btc_binance": 100.0}, {"btc_binance": 101.0}],
    }
    rows = (
        tick | {"market_id": name}
        for name, market_ticks in ticks_by_market.items()
        for tick in market_ticks
    )
    labels = values(
        ticks.label_markets(make_df(spark, schemas.TICK_ARCHIVE, *rows)),
        "market_id",
        "label_source",
        "resolved_yes",
    )
    assert set(labels) == {
        (name, name, label) for name, label in zip(ticks_by_market, (0, 1, 0, 1, None))
    }


def test_training_forward_fills_prices_and_serving_uses_defaults(spark):
    prices = ({"btc_kraken": price} for price in (None, 100.0, 101.0, None))
    archive_df = make_df(
        spark, schemas.TICK_ARCHIVE, *prices, yes_price=0.6, no_price=0.4, btc_usd=5.0
    )
    assert values(
        features.training_features(archive_df), "pct_change_kraken", order="seq"
    ) == [None, 0, 0.01, 0.01]
    assert (
        values(
            features.serving_features(archive_df),
            "pct_change_kraken",
            "prev_rel_volume",
        )
        == [(0, 1)] * 4
    )
    assert values(
        ticks.forward_fill(archive_df, ["btc_kraken"]), "btc_kraken", order="seq"
    ) == [None, 100, 101, 101]


def test_lookup_table_ignores_official_outcomes_and_requires_ten_observations(spark):
    prices = ({"btc_binance": price} for price in (100.0, 101.0, 100.0))
    archive_df = make_df(spark, schemas.TICK_ARCHIVE, *prices, resolved_yes_gamma=True)
    assert values(lookup.build_observations(archive_df), "resolved_yes") == [0, 0, 0]
    lookup_df = make_df(
        spark,
        lookup.TABLE_SCHEMA,
        {"time_bucket": 0, "n": 9},
        {"time_bucket": 30, "n": 10},
        pct_index=0,
        sum_yes=9,
    )
    requests_df = make_df(
        spark,
        schemas.PREDICT_REQUESTS,
        *({"time_remaining": seconds} for seconds in (29, 30, 60)),
        pct_change_binance=0.0,
    )
    predictions = values(
        lookup.look_up(requests_df, lookup_df),
        "raw_prob",
        "predicted_prob",
        order="time_remaining",
    )
    assert predictions == [(1, None), (0.9, 0.9), (None, None)]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        (9, {"both": 9}),
        (10, {"train": 8, "test": 2}),
        (144_894, {"train": 115_915, "test": 28_979}),
    ],
)
def test_split_sizes(spark, rows, sizes):
    split_df = features.split_by_order(spark.range(rows), ["id"])
    assert dict(values(split_df.groupBy("split").count(), "split", "count")) == sizes


def test_null_runs_end_at_non_null_value(spark):
    archive_df = make_df(spark, schemas.TICK_ARCHIVE, {}, {}, {"yes_price": 0.5}, {})
    runs = values(
        quality.compute_null_run_lengths(archive_df),
        "run_length",
        "runs",
        "median_length",
        order="run_length",
    )
    assert runs == [(1, 1, 1.5), (2, 1, 1.5)]


def test_approx_profile_matches_exact_profile_within_tolerance(spark, tables):
    archive_pdf = pd.read_parquet(tables / "sf0.01" / "tick_archive.parquet")
    archive_pdf = archive_pdf.assign(
        btc_binance=archive_pdf.btc_binance.fillna(archive_pdf.btc_usd),
        day=archive_pdf.datetime.dt.date,
    )
    groups = dict(
        list(
            archive_pdf.melt(["day", "market_id"], list(schemas.PRICE_COLUMNS))
            .dropna()
            .groupby(["day", "variable"])
        )
    )
    profile = approx_tick_profile(spark, str(tables / "sf0.01")).collect()
    assert len(profile) == len(groups)
    for row in profile:
        group = groups[row.tick_date, row.column_name]
        assert row.n == len(group)
        assert row.approx_markets == pytest.approx(group.market_id.nunique(), rel=0.03)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (group.value < estimate).sum() <= (quantile + 0.002) * row.n + 1
            assert (group.value <= estimate).sum() >= (quantile - 0.002) * row.n - 1


def test_ema_retains_full_history_across_blocks(spark):
    closes = pd.Series(100.0, range(2 * indicators.BARS_PER_BLOCK + 10))
    closes[3_070], closes[4_090] = 1e35, 1e100
    averages = (
        indicators.compute_moving_averages(_bars(spark, closes))
        .orderBy("open_time")
        .toArrow()
    )
    np.testing.assert_allclose(
        averages["ema34"], closes.ewm(span=34, adjust=False).mean(), rtol=1e-11
    )
