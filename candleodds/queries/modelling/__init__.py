"""Modelling queries: features and labels, the empirical lookup table, training and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleodds.functions import pricing
from candleodds.functions.expressions import add_columns, project
from candleodds.models import registry, scoring
from candleodds.operators import features, lookup, ticks
from candleodds.sources.outputs import Outputs
from candleodds.sources.readers import Dataset
from candleodds.strategies import (
    BOOSTED_TREES,
    DEEP_TREES,
    LOGISTIC_REGRESSION,
    THREE_VENUE_FEATURES,
    StrategyConfig,
    trading_rules_from_configs,
)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("tick_archive")


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features used in live scoring for each tick with a quote."""
    return features.serving_features(_archive(spark, data_dir))


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training features and label for each valid tick."""
    return features.training_features(_archive(spark, data_dir))


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for each feature."""
    return features.compute_train_serve_skew(_archive(spark, data_dir))


def label_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived market's label, label source and opening prices."""
    return ticks.label_markets(_archive(spark, data_dir)).drop("first_tick")


def next_candle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a neutral feature row for the candle after each closed market."""
    return features.build_next_candle_snapshot(_archive(spark, data_dir))


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a chronological train/test split to rows with complete features from all three venues."""
    features_df = features.training_features(_archive(spark, data_dir))
    return features.split_train_test(features_df, THREE_VENUE_FEATURES).drop(
        *THREE_VENUE_FEATURES
    )


def evaluate_current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, Brier score and accuracy for each usable current model over the full archive."""
    data = Dataset(spark, data_dir)
    features_df = features.training_features(data.read("tick_archive"))
    return scoring.evaluate_current(
        features_df,
        trading_rules_from_configs(data.read("strategy_configs")),
        data.read("model_versions"),
    )


def current_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature importances for each usable current model."""
    data = Dataset(spark, data_dir)
    return registry.feature_importance(
        data.read("strategy_configs"), data.read("model_versions")
    )


def build_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of YES win rates, binned by time remaining and price move."""
    return lookup.build_table(lookup.build_observations(_archive(spark, data_dir)))


def lookup_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each prediction request using the empirical lookup table."""
    requests = Dataset(spark, data_dir).read("predict_requests")
    predictions = lookup.look_up(
        requests, build_lookup_table(spark, data_dir), row_id="request_id"
    )
    return project(
        predictions,
        "request_id",
        *lookup.CELL_KEY,
        "n",
        "raw_prob",
        "predicted_prob",
        edge=pricing.EDGE,
    )
