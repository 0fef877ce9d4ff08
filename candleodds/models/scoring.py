"""Scoring with registered models: point-in-time versions for ticks, current versions for requests and archives.

Strategies and versions remain DataFrames throughout, so there is no limit on the number of either.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from candleodds.functions import pricing
from candleodds.functions.expressions import (
    add_columns,
    add_column_without_inlining,
    aggregate,
    all_not_null,
    array_of,
    literal,
    project,
)
from candleodds.models.evaluation import evaluate
from candleodds.models.logistic import sigmoid
from candleodds.models.registry import current_versions, has_model, has_trees
from candleodds.operators.features import get_default_value
from candleodds.operators.kernels import score_with_forest
from candleodds.operators.skew import salted_join
from candleodds.sources.schemas import FEATURE_COLUMNS, to_ddl
from candleodds.sources.scratch import materialize_for_reuse, materialize
from candleodds.strategies import (
    ENTRY_RULES_SCHEMA,
    StrategyConfig,
    build_entry_condition,
    trading_rules_from_strategies,
)

# Maximum number of model rows (about 600 bytes each) to broadcast. Larger tables use a shuffle join.
BROADCAST_VERSIONS_SETTING = "spark.candleodds.broadcastVersions"
DEFAULT_BROADCAST_VERSIONS = 100_000

REQUIRED_REQUEST_FIELDS = (
    "market_id",
    "yes_price",
    "no_price",
    "btc_binance",
    "pct_change_binance",
    "time_remaining",
)

# Approximate cap on the number of epochs, which bounds the list of splits. Epochs are widened to stay within it.
_MAX_EPOCHS = 100_000

# Above this fraction of the broadcast limit, versions are first pruned to the time range of the ticks.
_PRUNING_THRESHOLD = 0.1

# Approximate number of rows that a task scores at a time with one version's forest.
_ROWS_PER_FOREST = 20_000

Strategies = DataFrame | Sequence[StrategyConfig]


def _feature_column_or_null(feature: str | None) -> str:
    return feature or "NULL"


def _model_fields(versions: DataFrame, is_usable: str = "true") -> dict[str, str]:
    """Return SQL expressions for the version fields used in scoring. Each is null unless ``is_usable`` holds."""
    fields = {name: name for name in ("model_id", "features", "artifact")} | {
        "has_trees": has_trees(versions)
    }
    return {name: f"IF({is_usable}, {sql}, NULL)" for name, sql in fields.items()}


class _Scorer:
    """Scores all logistic models in a table of ``_model_fields`` with one expression, using coefficient columns.

    A term's ``source`` is the 1-based index of its feature in ``FEATURE_COLUMNS``, or 0 for an unknown feature.
    """

    def __init__(self, models: DataFrame, versions: DataFrame):
        self._versions = versions
        self._limit = int(
            models.sparkSession.conf.get(
                BROADCAST_VERSIONS_SETTING, str(DEFAULT_BROADCAST_VERSIONS)
            )
        )
        self.size, self.strategies, self._any_trees, max_terms, *is_used = (
            models.selectExpr(
                "count(*)",
                "count(DISTINCT strategy_id)",
                "bool_or(has_trees)",
                "greatest(max(size(features)), 1)",
                *(
                    f"bool_or(array_contains(features, '{name}'))"
                    for name in FEATURE_COLUMNS
                ),
            ).first()
        )
        self._places = range(max_terms)
        self._sources = {0: None} | {
            index + 1: name
            for index, name in enumerate(FEATURE_COLUMNS)
            if is_used[index]
        }

        columns = {"intercept": "artifact.intercept", "terms": "size(features)"}
        for index in self._places:
            # Pad shorter feature lists with terms that evaluate to 0.
            source = f"coalesce(int(array_position({array_of(FEATURE_COLUMNS)}, get(features, {index}))), 0)"
            columns[f"source{index}"] = f"IF({index} < size(features), {source}, -1)"
            for name in ("weights", "means", "scales"):
                padding = int(name == "scales")
                columns[f"{name}{index}"] = (
                    f"IF({index} < size(features), get(artifact.{name}, {index}), {padding})"
                )
        self.models = add_columns(models, **columns).drop("features", "artifact")

    def attach(
        self,
        rows: DataFrame,
        models: DataFrame,
        max_model_rows: int,
        join_key: str,
        row_id: str,
        how: str,
    ) -> DataFrame:
        """Join ``rows`` to ``models``: a broadcast join if ``max_model_rows`` is within the limit, else a salted join."""
        if max_model_rows <= self._limit:
            return rows.join(broadcast(models), join_key, how)
        return salted_join(rows, models.hint("merge"), [join_key], row_id, how)

    def predict(
        self,
        joined: DataFrame,
        get_feature_expr: Callable[[str | None], str] = _feature_column_or_null,
    ) -> DataFrame:
        """Add ``predicted_prob`` to rows joined to a model. Rows that cannot be scored get null or are dropped."""
        when_clauses = " ".join(
            f"WHEN {source} THEN double({get_feature_expr(name)})"
            for source, name in self._sources.items()
        )
        inputs = [
            f"CASE source{index} {when_clauses} ELSE 0D END" for index in self._places
        ]
        terms = " + ".join(
            f"try_divide(weights{n} * ({x} - means{n}), scales{n})"
            for n, x in enumerate(inputs)
        )
        probability_expr = f"nanvl({sigmoid(f'intercept + ({terms})')}, NULL)"
        if not self._any_trees:
            return add_column_without_inlining(
                joined, "predicted_prob", probability_expr
            )
        joined = materialize(joined)
        logistic_scores = add_column_without_inlining(
            joined.filter("has_trees IS NOT TRUE"), "predicted_prob", probability_expr
        )
        return logistic_scores.unionByName(
            self._predict_by_trees(joined.filter("has_trees"), inputs)
        )

    def _predict_by_trees(self, joined: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Score rows with non-null inputs in one pass by cogrouping bounded batches with their version's forest."""
        rows = add_column_without_inlining(
            joined, "_inputs", f"slice(array({', '.join(inputs)}), 1, terms)"
        )
        rows = rows.filter("forall(_inputs, x -> x IS NOT NULL)")
        batch_counts = materialize(
            aggregate(
                joined, ["model_id"], _turns=f"ceil(count(*) / {_ROWS_PER_FOREST})"
            )
        )
        rows = self.attach(
            rows, batch_counts, self.size, "model_id", "_inputs", "inner"
        )
        rows = add_columns(
            rows, _turn=f"pmod(xxhash64({', '.join(joined.columns)}), _turns)"
        )
        forests = self._versions.filter("forest IS NOT NULL").join(
            batch_counts, "model_id"
        )
        forests = project(
            forests,
            "forest",
            _version="model_id",
            _turn="explode(sequence(0, _turns - 1))",
        )
        cogrouped = rows.groupBy("model_id", "_turn").cogroup(
            forests.groupBy("_version", "_turn")
        )
        schema = to_ddl(
            dict(rows.drop("_inputs").dtypes) | {"predicted_prob": "double"}
        )
        return cogrouped.applyInArrow(score_with_forest, schema).select(
            *joined.columns, "predicted_prob"
        )


class _VersionIntervals:
    """Validity intervals ``[_since, _until)`` of usable versions, bucketed for a range join with ticks.

    Time is split into epochs that each contain about as many interval starts as there are strategies, and each
    interval is exploded into the epochs it overlaps. This roughly doubles the version rows, and each tick joins
    to about two candidates per strategy.
    """

    def __init__(self, intervals: DataFrame, versions: DataFrame):
        self.scorer = _Scorer(intervals, versions)

    @cached_property
    def _splits(self) -> list[float]:
        stride = max(
            self.scorer.strategies, math.ceil(self.scorer.size / _MAX_EPOCHS), 1
        )
        starts = self.scorer.models.filter(
            f"pmod(xxhash64(model_id), {stride}) = 0"
        ).selectExpr("double(_since)")
        return [
            -math.inf,
            *sorted({start for (start,) in starts.collect()} or {0.0}),
            math.inf,
        ]

    def pair(self, features: DataFrame) -> DataFrame:
        """Return one row per tick and strategy that has an active version at the tick's timestamp."""
        intervals = self.scorer.models
        epoch_ranges = self._with_epoch(intervals, "_first", "_since")
        epoch_ranges = self._with_epoch(
            epoch_ranges, "_last", "coalesce(_until, double('inf'))"
        )
        by_epoch = project(
            epoch_ranges, *intervals.columns, _epoch="explode(sequence(_first, _last))"
        )
        # A strategy's intervals do not overlap, so each epoch boundary adds at most one row per strategy.
        max_model_rows = self.scorer.size + self.scorer.strategies * (
            len(self._splits) - 2
        )
        ticks = self._with_epoch(features, "_epoch", "unix_micros(datetime)")
        joined = self.scorer.attach(
            ticks, by_epoch, max_model_rows, "_epoch", "seq", "inner"
        )
        return joined.filter(
            "unix_micros(datetime) >= _since AND coalesce(unix_micros(datetime) < _until, true)"
        )

    def _with_epoch(self, rows: DataFrame, name: str, micros_expr: str) -> DataFrame:
        bucketizer = Bucketizer(splits=self._splits, inputCol="_micros", outputCol=name)
        return add_columns(
            bucketizer.transform(add_columns(rows, _micros=f"double({micros_expr})")),
            **{name: f"int({name})"},
        )


class ActiveModels:
    """Point-in-time lookup of each strategy's active version. Build it once and reuse it across batches.

    A version is active from its ``trained_at`` until the next version's. A strategy produces no signals while
    its active version is unusable.
    """

    def __init__(self, strategies: Strategies, versions: DataFrame):
        timeline = project(
            versions.join(
                trading_rules_from_strategies(versions.sparkSession, strategies),
                expr("config_id = strategy_id"),
            ),
            *("strategy_id", "stop_loss_delta", *ENTRY_RULES_SCHEMA),
            **_model_fields(versions),
            _usable=f"{has_model(versions)} AND feature_names = features",
            _since="unix_micros(trained_at)",
            _until="lead(unix_micros(trained_at)) OVER (PARTITION BY strategy_id ORDER BY trained_at, model_id)",
        )
        self._versions = versions
        self._timeline = materialize_for_reuse(
            timeline.filter("_usable AND coalesce(_until > _since, _since IS NOT NULL)")
        )
        self._all_reigns = _VersionIntervals(self._timeline, versions)

    def signals(self, features: DataFrame) -> DataFrame:
        """Score serving features with each strategy's point-in-time version and evaluate its entry rules."""
        return self._score(features, "true")

    def entries(self, features: DataFrame) -> DataFrame:
        """Return the ``tradeable`` rows of :meth:`signals`, applying the time and price rules before scoring."""
        prefilter = build_entry_condition(
            {name: name for name in ENTRY_RULES_SCHEMA}, scored=False
        )
        return self._score(features, prefilter).filter("tradeable")

    def _score(self, features: DataFrame, condition: str) -> DataFrame:
        intervals = self._reigns_for(features)
        scored = intervals.scorer.predict(
            intervals.pair(features).filter(condition)
        ).filter("predicted_prob IS NOT NULL")
        return project(
            add_columns(scored, edge=pricing.EDGE),
            *(
                *features.columns,
                "strategy_id",
                "model_id",
                "stop_loss_delta",
                "predicted_prob",
                "edge",
            ),
            tradeable=build_entry_condition(
                {name: name for name in ENTRY_RULES_SCHEMA}
            ),
        )

    def _reigns_for(self, features: DataFrame) -> _VersionIntervals:
        broadcast_limit = int(
            features.sparkSession.conf.get(
                BROADCAST_VERSIONS_SETTING, str(DEFAULT_BROADCAST_VERSIONS)
            )
        )
        if self._all_reigns.scorer.size <= _PRUNING_THRESHOLD * broadcast_limit:
            return self._all_reigns
        time_range = features.selectExpr(
            "unix_micros(min(datetime))", "unix_micros(max(datetime))"
        ).first()
        min_time, max_time = map(literal, time_range)
        return _VersionIntervals(
            self._timeline.filter(
                f"_since <= {max_time} AND coalesce(_until > {min_time}, true)"
            ),
            self._versions,
        )


def strategy_signals(
    features: DataFrame, strategies: Strategies, versions: DataFrame
) -> DataFrame:
    """Score serving features with each strategy's point-in-time version and evaluate its entry rules."""
    return ActiveModels(strategies, versions).signals(features)


def _current_models(strategies: Strategies, versions: DataFrame) -> DataFrame:
    """Return one row per strategy, with null model fields unless its latest version is usable."""
    current = current_versions(
        trading_rules_from_strategies(versions.sparkSession, strategies), versions
    )
    return materialize_for_reuse(
        project(current, "strategy_id", **_model_fields(versions, "status = 'usable'"))
    )


def score_requests(
    requests: DataFrame,
    strategies: Strategies,
    versions: DataFrame,
    default_strategy: str,
) -> DataFrame:
    """Score each request with its strategy's current model. ``status`` gives the reason if it cannot be scored."""

    def get_feature_expr(feature: str | None) -> str:
        if feature == "spread":
            return pricing.SPREAD
        default_value = get_default_value(feature)
        return (
            f"coalesce({feature}, {default_value})"
            if feature in requests.columns
            else default_value
        )

    scorer = _Scorer(_current_models(strategies, versions), versions)
    prepared_requests = add_columns(
        requests,
        config_id=f"coalesce(config_id, {literal(default_strategy)})",
        valid=all_not_null(REQUIRED_REQUEST_FIELDS),
    )
    models = add_columns(scorer.models, config_id="strategy_id")
    joined = scorer.attach(
        prepared_requests, models, scorer.size, "config_id", "request_id", "left"
    )
    scored = add_columns(
        scorer.predict(
            add_columns(joined, has_trees="has_trees AND valid"), get_feature_expr
        ),
        status="CASE WHEN NOT valid THEN 'invalid' WHEN strategy_id IS NULL THEN 'unknown_config' "
        "WHEN predicted_prob IS NULL THEN 'no_model' ELSE 'ok' END",
    )
    response_columns = {
        "predicted_prob": "predicted_prob",
        "market_prob": "yes_price",
        "edge": pricing.EDGE,
    }
    return project(
        scored,
        "request_id",
        "config_id",
        "status",
        model_id="IF(status = 'ok', model_id, NULL)",
        **{
            name: f"IF(status = 'ok', round({sql}, 4), NULL)"
            for name, sql in response_columns.items()
        },
    )


def evaluate_current(
    features: DataFrame, strategies: Strategies, versions: DataFrame
) -> DataFrame:
    """Evaluate every usable current model in a single pass over the labelled features."""
    scorer = _Scorer(
        _current_models(strategies, versions).filter("model_id IS NOT NULL"), versions
    )
    num_buckets = math.isqrt(scorer.size) + 1
    models = add_columns(
        scorer.models, _lane=f"int(pmod(xxhash64(strategy_id), {num_buckets}))"
    )
    replicated = add_columns(features, _lane=f"explode(sequence(0, {num_buckets - 1}))")
    scored = scorer.predict(
        scorer.attach(replicated, models, scorer.size, "_lane", "seq", "inner")
    )
    metrics = evaluate(scored.filter("predicted_prob IS NOT NULL"), ["strategy_id"])
    model_metrics = models.selectExpr("strategy_id", "model_id").join(
        metrics, "strategy_id", "left"
    )
    return model_metrics.fillna(0, ["scored_rows", "positives"])
