"""Hyperparameter selection for logistic models using time-series cross-validation over markets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candleodds.functions.expressions import (
    add_columns,
    aggregate,
    all_not_null,
    project,
)
from candleodds.models.history import FitRequest, TrainingHistory, Window
from candleodds.models.logistic import LogisticModel, fit_logistic, sigmoid
from candleodds.operators.ordered import with_scans, group_sum, running_count
from candleodds.operators.skew import join_by_key
from candleodds.sources.schemas import TICK_ORDER
from candleodds.sources.scratch import (
    keeping_result,
    materialize_for_reuse,
    materialize,
)
from candleodds.sources.small import create_local_df
from candleodds.strategies import PENALTIES, ModelParams

C_GRID = (0.001, 0.01, 0.1, 1.0)
CV_BLOCKS = 5

_CANDIDATE_SCHEMA = {"penalty": "string", "c": "double", "features": "array<string>"}


@keeping_result
def compare_settings(
    rows: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    strengths: Sequence[float] = C_GRID,
    penalties: Sequence[str] = PENALTIES,
    blocks: int = CV_BLOCKS,
) -> DataFrame:
    """Return the cross-validated ``brier_score`` of each combination of ``penalty``, ``c`` and ``features``.

    Markets are divided in time order into ``blocks`` of equal size. A market never spans blocks, since its ticks
    share one outcome. Each block is a validation fold, scored by models fitted on the preceding blocks, provided
    that those contain both outcomes. All candidates are evaluated on the same rows and fitted in the same passes.
    The first candidate with the lowest score is marked ``chosen``. The result is empty if there are no valid folds.
    """
    feature_names = sorted(set().union(*feature_sets))
    non_null = rows.filter(all_not_null(feature_names)).select(
        "market_id", *TICK_ORDER, "resolved_yes", *feature_names
    )
    with_blocks = _assign_blocks(materialize(non_null), blocks)
    block_sizes = dict(aggregate(with_blocks, ["block"], size="count(*)").collect())
    candidates = list(product(penalties, strengths, map(tuple, feature_sets)))
    trials = list(product(range(len(candidates)), block_sizes.keys() - {0}))
    fit_requests = {}
    for key, (candidate, fold) in enumerate(trials):
        penalty, c, features = candidates[candidate]
        train_window = Window(
            features,
            fold - 1,
            size=sum(size for block, size in block_sizes.items() if block < fold),
        )
        fit_requests[key] = FitRequest(
            train_window, ModelParams(c=c, penalty=penalty), lineage=str(key)
        )

    fitted = fit_logistic(
        TrainingHistory(with_blocks, feature_names, "block"), fit_requests
    )
    schema = {"candidate": "int", "block": "bigint", "intercept": "double"}
    schema |= {
        f"{prefix}_{name}": "double"
        for name in feature_names
        for prefix in ("slope", "mean")
    }
    model_rows = (
        dict(zip(schema, trials[key])) | _model_terms(model)
        for key, model in fitted.items()
    )
    terms = " + ".join(
        f"coalesce(slope_{name} * ({name} - mean_{name}), 0)" for name in feature_names
    )
    joined = with_blocks.join(
        broadcast(create_local_df(rows.sparkSession, model_rows, schema)), "block"
    )
    squared_error_sum = f"sum(pow({sigmoid(f'intercept + {terms}')} - resolved_yes, 2))"
    scores = aggregate(
        aggregate(
            joined, ["candidate", "block"], rows="count(*)", errors=squared_error_sum
        ),
        ["candidate"],
        folds="int(count(*))",
        validation_rows="sum(rows)",
        brier_score="sum(errors) / sum(rows)",
    )
    candidate_rows = (
        dict(zip(_CANDIDATE_SCHEMA, settings), candidate=index)
        for index, settings in enumerate(candidates)
    )
    results = create_local_df(
        rows.sparkSession, candidate_rows, _CANDIDATE_SCHEMA | {"candidate": "int"}
    ).join(scores, "candidate")
    is_best = "row_number() OVER (ORDER BY brier_score, candidate) = 1"
    return materialize(add_columns(results, chosen=is_best).drop("candidate"))


def _assign_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    markets = materialize_for_reuse(
        aggregate(rows, ["market_id"], first_row="min(datetime)")
    )
    numbered = with_scans(
        markets,
        [],
        ["first_row", "market_id"],
        number=running_count(),
        markets=group_sum("1"),
    )
    market_blocks = materialize(
        project(numbered, "market_id", block=f"{blocks} * (number - 1) DIV markets")
    )
    return join_by_key(rows, market_blocks, ["market_id"], "seq")


def _model_terms(model: LogisticModel) -> dict[str, float]:
    terms = {"intercept": model.intercept}
    for name, weight, mean, scale in zip(
        model.features, model.weights, model.means, model.scales
    ):
        terms |= {f"slope_{name}": weight / scale, f"mean_{name}": mean}
    return terms
