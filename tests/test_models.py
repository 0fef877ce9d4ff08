"""Tests for model training, evaluation, registration and scoring."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from candleodds.models import scoring
from candleodds.operators.features import serving_features, training_features
from candleodds.operators.kernels import TREE_NODE_DTYPE
from candleodds.queries.trading import backtest_logistic_walk_forward
from candleodds.sources import schemas
from candleodds.strategies import (
    BASELINE_FEATURES,
    BOOSTED_TREES,
    LOGISTIC_REGRESSION,
    ModelParams,
    StrategyConfig,
)
from tests.building import at, make_df, values
from tests.comparing import (
    compute_auc,
    reference_logistic_probabilities,
    run_reference_query,
)

LOGISTIC_CONFIG = StrategyConfig(
    "logistic", "ml", LOGISTIC_REGRESSION, BASELINE_FEATURES, min_training_rows=1
)
SMALL_ENSEMBLE_CONFIG = replace(
    LOGISTIC_CONFIG,
    strategy_id="trees",
    algorithm=BOOSTED_TREES,
    params=ModelParams(n_estimators=6, learning_rate=0.3, max_depth=3),
)


def _make_labelled_df(spark, labels):
    rows = (
        {"resolved_yes": label, "pct_change_binance": (index % 7 - 2 * label) / 1e3}
        for index, label in enumerate(labels)
    )
    schema = (
        schemas.TICK_BUFFER
        | dict.fromkeys(BASELINE_FEATURES, "double")
        | {"resolved_yes": "int"}
    )
    return make_df(spark, schema, *rows, time_remaining=100.0, spread=0.1)


@pytest.fixture(scope="module")
def feature_rows(tables) -> pd.DataFrame:
    return (
        run_reference_query("training_features", tables / "sf0.01")
        .to_pandas()
        .sort_values(["datetime", "seq"])
    )


def test_walk_forward_backtest_matches_reference_model_fit_on_prior_days(
    spark, tables, feature_rows
):
    first_tick_times = (
        pd.read_parquet(tables / "sf0.01" / "tick_archive.parquet")
        .groupby("market_id")
        .datetime.min()
    )
    dates = feature_rows.market_id.map(first_tick_times).dt.date
    expected = {}
    for date, day_pdf in feature_rows.groupby(dates):
        train_pdf = feature_rows[dates < date]
        if len(train_pdf) >= 1500 and train_pdf.resolved_yes.nunique() == 2:
            p = reference_logistic_probabilities(train_pdf, day_pdf, BASELINE_FEATURES)
            eligible = day_pdf.time_remaining.between(
                100, 285
            ) & day_pdf.yes_price.between(0.4, 0.97, "left")
            trades = day_pdf[
                eligible
                & (p - day_pdf.yes_price).between(0.01, 0.15)
                & (day_pdf.pct_change_binance != 0)
            ]
            pnl = (trades.resolved_yes / trades.yes_price * 0.98 - 1).sum()
            metrics = (
                len(train_pdf),
                len(day_pdf),
                p.mean(),
                ((p - day_pdf.resolved_yes) ** 2).mean(),
                len(trades),
                pnl,
            )
            expected[date] = pytest.approx(metrics, abs=1e-6)
    daily_results = backtest_logistic_walk_forward(
        spark, str(tables / "sf0.01")
    ).collect()
    assert {row[0]: tuple(row[1:]) for row in daily_results} == expected


def _assert_auc_near_baseline(predictions):
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert predictions.predicted_prob.between(0, 1).all()
    assert (
        (train.predicted_prob - train.resolved_yes) ** 2
    ).mean() < train.resolved_yes.var(ddof=0)
    assert test.market_id.nunique() >= 100
    assert (
        compute_auc(test.predicted_prob, test.resolved_yes)
        > compute_auc(test.pct_change_binance, test.resolved_yes) - 0.05
    )


def test_invalid_model_version_suppresses_signals_until_next_valid_version(
    spark, any_size
):
    def make_version(
        model_id, second, feature_names=("spread",), scale=1.0, has_artifact=True
    ):
        artifact = (
            {"intercept": 0.0, "weights": [1.0], "means": [0.0], "scales": [scale]}
            if has_artifact
            else None
        )
        return {
            "model_id": model_id,
            "trained_at": at(second),
            "feature_names": feature_names,
            "artifact": artifact,
        }

    versions = make_df(
        spark,
        schemas.MODEL_VERSIONS,
        make_version("v1", 1),
        make_version("v2", 1),
        make_version("lost", 3, has_artifact=False),
        make_version("stale", 4, feature_names=("yes_price",)),
        make_version("degenerate", 5, scale=0.0),
        make_version("v3", 6),
        make_version("other", 7) | {"config_id": "it's_longer"},
        config_id="it's",
    )
    ticks = serving_features(
        make_df(spark, schemas.TICK_ARCHIVE, *[{}] * 8, yes_price=0.4, no_price=0.6)
    )
    signals = scoring.strategy_signals(
        ticks, [StrategyConfig("it's", features=("spread",))], versions
    )
    assert values(signals, "seq", "model_id", order="seq") == [
        (1, "v2"),
        (2, "v2"),
        (6, "v3"),
        (7, "v3"),
    ]


def _make_quoted_ticks(spark, seconds):
    ticks = ({"datetime": at(second)} for second in seconds)
    return serving_features(
        make_df(spark, schemas.TICK_ARCHIVE, *ticks, yes_price=0.5, no_price=0.5)
    )


def test_broadcast_size_is_bounded_with_many_strategies_and_versions(
    spark, monkeypatch
):
    strategies = [
        replace(LOGISTIC_CONFIG, strategy_id=f"s{index}") for index in range(200)
    ]
    artifact = {
        "intercept": 0.0,
        "weights": [0.0] * 3,
        "means": [0.0] * 3,
        "scales": [1.0] * 3,
    }
    rows = (
        {"model_id": str(n), "config_id": f"s{n % 200}", "trained_at": at(n)}
        for n in range(20_000)
    )
    versions = make_df(
        spark,
        schemas.MODEL_VERSIONS,
        *rows,
        feature_names=LOGISTIC_CONFIG.features,
        artifact=artifact,
    )
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )

    scored = scoring.strategy_signals(
        _make_quoted_ticks(spark, [-1, 0, 9_999, 30_000]), strategies, versions
    )
    expected = [0, *range(9_800, 10_000), *range(19_800, 20_000)]
    assert sorted(map(int, values(scored, "model_id"))) == expected
    assert 20_000 <= broadcast_dfs[-1].count() < 50_000


def test_fifty_tree_versions_score_in_one_pass(spark):
    def make_stump_version(index):
        nodes = [
            (True, 0, 0.0, 1, 2, 0),
            (False, 0, 0, 1, 1, -9),
            (False, 0, 0, 2, 2, index / 10),
        ]
        return {
            "model_id": str(index),
            "trained_at": at(index),
            "forest": np.array(nodes, TREE_NODE_DTYPE).tobytes(),
        }

    metadata = {
        "config_id": LOGISTIC_CONFIG.strategy_id,
        "feature_names": LOGISTIC_CONFIG.features,
    }
    versions = make_df(
        spark,
        schemas.REGISTERED_VERSIONS,
        *map(make_stump_version, range(50)),
        **metadata,
    )
    scored = scoring.strategy_signals(
        _make_quoted_ticks(spark, range(50)), [LOGISTIC_CONFIG], versions
    )
    assert scored._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 5
    assert values(scored, "predicted_prob", order="datetime") == pytest.approx(
        1 / (1 + np.exp(-np.arange(50) / 10))
    )
