"""Tests for the retraining plan and its shared passes over overlapping training windows, using synthetic data."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest
from candleodds.models.history import SplitPoint, TrainingHistory, Window
from candleodds.sources import schemas
from candleodds.strategies import LOGISTIC_REGRESSION, StrategyConfig
from tests.building import at, make_df, values

FEATURES = ("spread", "ema9_value")
LOGISTIC_CONFIG = StrategyConfig(
    "logistic", "ml", LOGISTIC_REGRESSION, FEATURES, min_training_rows=1
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Return time-ordered rows with missing values in one feature. About 10% of the rows arrive late."""
    rng = np.random.default_rng(3)
    seq = np.arange(3_000)
    spread = rng.normal(size=len(seq)).round(1)
    is_late = rng.random(len(seq)) < 0.1
    return pd.DataFrame(
        {
            "seq": seq,
            "datetime": seq // 3,
            "known": seq // 50 + is_late * rng.integers(0, 20, len(seq)),
            "spread": spread,
            "ema9_value": np.where(seq % 7, 90_000 + seq // 400, np.nan),
            "resolved_yes": (rng.logistic(size=len(seq)) < spread).astype(int),
        }
    )


def test_window_splits_match_expected_row_counts(spark, rows):
    history = TrainingHistory(
        spark.createDataFrame(rows.sample(frac=1, random_state=0)), FEATURES, "known"
    )
    windows = [
        Window(*args) for args in product(((), FEATURES), range(-1, 90, 3), (0, 777))
    ]
    splits = [
        SplitPoint(window, fraction, offset)
        for window in windows
        for fraction, offset in ((0.8, 0), (1, 500), (1, 0), (0, 0))
    ]
    for (window, fraction, offset), (head, tail) in history.cut(splits).items():
        window_seqs = (
            rows[(rows.known <= window.as_of) & (rows.seq >= window.start)]
            .dropna(subset=window.features)
            .seq
        )
        expected_head_size = max(int(fraction * len(window_seqs)) - offset, 0)
        assert (head.size, (window_seqs < head.stop).sum()) == (
            expected_head_size,
            expected_head_size,
        )
        assert (tail.size, (window_seqs >= tail.start).sum()) == (
            len(window_seqs) - expected_head_size,
        ) * 2


def test_windows_with_same_group_key_reuse_partial_aggregates(spark, rows):
    history = TrainingHistory(spark.createDataFrame(rows), FEATURES, "known")
    calls = []
    windows = {key: Window((), 30 if key % 2 else 90 + key) for key in range(200)}

    def count_calls(*_):
        calls.append(1)
        return np.array([len(calls)])

    assert (
        max(history.totals(windows, count_calls, "max", lambda _: None).values()) <= 2
    )
    sizes = history.totals(
        windows,
        lambda key, batch: np.array([len(batch.labels) * (key % 3)]),
        "sum",
        lambda k: k % 3,
    )
    assert {key: size for key, (size,) in sizes.items()} == {
        key: (rows.known <= window.as_of).sum() * (key % 3)
        for key, window in windows.items()
    }


def _candles(spark, candle_indices, seconds=range(10)):
    """Build ticks for each candle (ten by default). Candles are six hours apart and alternate YES and NO outcomes."""
    ticks = (
        {
            "market_id": f"m{n}",
            "datetime": at(21_600 * n + second),
            "resolved_yes_gamma": n % 2 == 0,
        }
        | {"seq": 100 * n + second, "btc_binance": 100.0 + second * (n % 3 - 1)}
        for n in candle_indices
        for second in seconds
    )
    return make_df(spark, schemas.TICK_ARCHIVE, *ticks, yes_price=0.5, no_price=0.5)
