"""Strategy configuration: model parameters, entry rules and stop losses."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candleodds.functions.expressions import all_of, array_of, literal, project
from candleodds.settings import CANDLE_SECONDS
from candleodds.sources.schemas import (
    ENTRY_BOUNDS,
    FEATURE_COLUMNS,
    MOVE_COLUMNS,
    STRATEGY_CONFIGS,
)
from candleodds.sources.small import create_local_df

LOGISTIC_REGRESSION = "logistic_regression"
BOOSTED_TREES = "boosted_trees"

PENALTIES = ("l1", "l2")

BASELINE_FEATURES = ("pct_change_binance", "time_remaining", "spread")
THREE_VENUE_FEATURES = ("time_remaining", *MOVE_COLUMNS)

# Filter for the ``strategy_configs`` rows that have a model to train.
IS_TRAINABLE = "coalesce(strategy_type, 'ml') = 'ml' AND size(features) > 0"

# The strategy fields required for scoring and trading, with defaults applied.
ENTRY_RULES_SCHEMA = ENTRY_BOUNDS | {
    "include_min_price": "boolean",
    "nonzero_move": "boolean",
}
TRADING_RULES_SCHEMA = {
    "strategy_id": "string",
    "features": "array<string>",
    "stop_loss_delta": "double",
} | ENTRY_RULES_SCHEMA


def _get_non_null_fields(cls: type, record: Mapping[str, Any] | None) -> dict[str, Any]:
    """Return the entries of ``record`` that are fields of ``cls`` and are neither null nor NaN."""
    field_names = {field.name for field in fields(cls)}
    return {
        name: value
        for name, value in (record or {}).items()
        if name in field_names
        and value is not None
        and not (isinstance(value, float) and math.isnan(value))
    }


def build_entry_condition(rule_exprs: Mapping[str, str], scored: bool = True) -> str:
    """Build the SQL predicate for tradable ticks from an expression for each field of :class:`EntryRules`."""
    return all_of(
        (
            "edge >= {min_edge} AND edge <= {max_edge}" if scored else "true",
            "time_remaining >= {min_time} AND time_remaining <= {max_time}",
            "IF({include_min_price}, yes_price >= {min_price}, yes_price > {min_price}) AND yes_price < {max_price}",
            "NOT ({nonzero_move} AND pct_change_binance <=> 0)",
        )
    ).format_map(rule_exprs)


@dataclass(frozen=True)
class EntryRules:
    """Trade entry bounds: inclusive for edge and time remaining, exclusive by default for the YES price."""

    min_edge: float = 0.0
    max_edge: float = math.inf
    min_time: int = 0
    max_time: int = CANDLE_SECONDS
    min_price: float = 0.0
    max_price: float = 1.0
    include_min_price: bool = False
    nonzero_move: bool = False

    def condition(self, scored: bool = True) -> str:
        """Return the rules as a SQL predicate. The edge bounds are skipped if ticks are not yet ``scored``."""
        return build_entry_condition(
            {name: literal(value) for name, value in asdict(self).items()}, scored
        )


# Standard entry filter: a modest edge, away from the candle's open and close, with a nonzero price move.
STANDARD_RULES = EntryRules(
    0.01, 0.15, 100, 285, 0.40, 0.97, include_min_price=True, nonzero_move=True
)
STANDARD_STOP_LOSS = 0.15


@dataclass(frozen=True)
class ModelParams:
    """Hyperparameters: ``c``, ``max_iter`` and ``penalty`` for logistic regression, the rest for boosted trees.

    Trees split on ``feature_bins`` quantile bins, computed from all training values if ``exact_bins`` is set.
    If ``count_splits`` or ``num_leaves`` is set, feature importance is measured by split count.
    """

    c: float = 1.0
    max_iter: int = 1000
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    num_leaves: int | None = None
    random_state: int = 42
    feature_bins: int = 32
    exact_bins: bool = False
    count_splits: bool = False
    penalty: str = "l2"

    @property
    def usable(self) -> bool:
        """Whether these values are valid for fitting a model. A bin index must fit in one byte."""
        rates_are_valid = 0 < self.c < math.inf and 0 < self.learning_rate < math.inf
        return (
            rates_are_valid
            and self.n_estimators > 0
            and 2 <= self.feature_bins <= 256
            and self.penalty in PENALTIES
        )


DEEP_TREES = ModelParams(n_estimators=200, learning_rate=0.05, max_depth=6)
SMALL_TREES = ModelParams(
    n_estimators=200, learning_rate=0.05, max_depth=6, num_leaves=31
)


@dataclass(frozen=True)
class StrategyConfig:
    """One row of the ``strategy_configs`` table, with defaults for unset fields."""

    strategy_id: str
    strategy_type: str = "ml"
    algorithm: str | None = None
    features: Sequence[str] | None = None
    stop_loss_delta: float | None = None
    min_training_rows: int = 500
    max_training_rows: int | None = None
    retrain_every_n_candles: int = 1
    params: ModelParams = ModelParams()
    entry_rules: EntryRules = EntryRules()

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> StrategyConfig:
        """Build a config from a table row or from an entry of a parsed YAML or JSON file."""
        nested_fields = {
            "params": ModelParams(
                **_get_non_null_fields(ModelParams, record.get("params"))
            ),
            "entry_rules": EntryRules(
                **_get_non_null_fields(EntryRules, record.get("entry_rules"))
            ),
            "features": (
                None if record.get("features") is None else tuple(record["features"])
            ),
        }
        return cls(**_get_non_null_fields(cls, record) | nested_fields)


def trading_rules_from_configs(
    configs: DataFrame, candle_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Project a ``strategy_configs`` table of any size to ``TRADING_RULES_SCHEMA``.

    An unset ``max_time`` defaults to ``candle_seconds``.
    """
    rule_exprs = {
        name: literal(value)
        for name, value in asdict(EntryRules(max_time=candle_seconds)).items()
    }
    for name in ENTRY_BOUNDS:
        rule_exprs[name] = (
            f"IF(entry_rules.{name} IS NULL OR isnan(entry_rules.{name}), {rule_exprs[name]}, entry_rules.{name})"
        )
    return project(configs, "strategy_id", "features", "stop_loss_delta", **rule_exprs)


def trading_rules_from_strategies(
    spark: SparkSession, strategies: DataFrame | Sequence[StrategyConfig]
) -> DataFrame:
    """Create a ``TRADING_RULES_SCHEMA`` DataFrame from :class:`StrategyConfig` objects.

    A DataFrame from :func:`trading_rules_from_configs` is returned unchanged.
    """
    if isinstance(strategies, DataFrame):
        return strategies
    return create_local_df(
        spark,
        (vars(strategy) | vars(strategy.entry_rules) for strategy in strategies),
        TRADING_RULES_SCHEMA,
    )


def strategy_configs(
    spark: SparkSession, strategies: Sequence[StrategyConfig]
) -> DataFrame:
    """Create a ``strategy_configs`` DataFrame from ``strategies``, to be written as job input."""
    return create_local_df(spark, map(asdict, strategies), STRATEGY_CONFIGS)


def get_used_features(
    strategies: DataFrame, candidates: Sequence[str] = FEATURE_COLUMNS
) -> set[str]:
    """Return the feature names in ``candidates`` that at least one strategy uses."""
    features_df = strategies.selectExpr(
        f"explode(array_intersect(features, {array_of(candidates)}))"
    )
    return {name for (name,) in features_df.distinct().collect()}


_starter_config = partial(
    StrategyConfig, min_training_rows=1_500, max_training_rows=100_000
)
_logistic_config = partial(_starter_config, algorithm=LOGISTIC_REGRESSION)
_boosted_trees_config = partial(
    _starter_config, algorithm=BOOSTED_TREES, features=THREE_VENUE_FEATURES
)

# Starter strategies: one model for favourites, one for long shots and two for even odds.
STARTER_STRATEGIES = (
    _logistic_config(
        "baseline",
        features=BASELINE_FEATURES,
        entry_rules=EntryRules(0.05, 0.12, 100, 240, 0.75, 0.97),
    ),
    _logistic_config(
        "logistic",
        features=THREE_VENUE_FEATURES,
        entry_rules=EntryRules(0.05, 0.20, 60, 120, 0.04, 0.19),
    ),
    _boosted_trees_config(
        "small_trees",
        params=SMALL_TREES,
        entry_rules=EntryRules(0.05, 0.20, 135, 285, 0.44, 0.50),
    ),
    _boosted_trees_config(
        "deep_trees",
        params=DEEP_TREES,
        entry_rules=EntryRules(0.05, 0.20, 135, 285, 0.44, 0.50),
    ),
)
