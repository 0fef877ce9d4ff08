"""The registry of trained model versions and queries over it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    union_by_name,
    literal,
    project,
)
from candleodds.operators.ordered import with_scans, group_sum, running_sum
from candleodds.sources.outputs import Outputs
from candleodds.sources.schemas import REGISTERED_VERSIONS
from candleodds.sources.scratch import materialize_for_reuse
from candleodds.sources.small import create_local_df

_ARTIFACT_FIELDS = ("intercept", "weights", "means", "scales")


def has_model(versions: DataFrame) -> str:
    """Return a SQL predicate that is true for rows of ``versions`` that contain a model."""
    return f"(artifact IS NOT NULL OR {has_trees(versions)})"


def has_trees(versions: DataFrame) -> str:
    """Return a SQL predicate that is true for rows of ``versions`` that contain a forest."""
    return "forest IS NOT NULL" if "forest" in versions.columns else "false"


def current_versions(configs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each strategy with its latest version and that version's ``status``, with no fallback to older ones."""
    latest_expr = (
        f"max_by(struct({', '.join(versions.columns)}), struct(trained_at, model_id))"
    )
    latest = aggregate(versions, ["config_id"], version=latest_expr).selectExpr(
        "config_id AS strategy_id", "version.*"
    )
    return add_columns(
        configs.drop("algorithm").join(latest, "strategy_id", "left"),
        status=f"CASE WHEN model_id IS NULL THEN 'untrained' WHEN NOT {has_model(versions)} THEN 'no_artifact' "
        "WHEN feature_names = features THEN 'usable' ELSE 'stale_features' END",
    )


def feature_importance(configs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the recorded importance of each feature for every strategy whose current version is usable."""
    usable = current_versions(configs, versions).filter("status = 'usable'")
    exploded = usable.selectExpr(
        "*", "posexplode(feature_importance) AS (feature_index, item)"
    )
    return exploded.selectExpr(
        "strategy_id", "feature_index", "model_id", "algorithm", "item.*"
    )
