"""Walk-forward training: one logistic model per day, each fitted on all earlier days in a few shared passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from candleodds.functions.expressions import add_columns, aggregate, array_of, project
from candleodds.models.history import FitRequest, TrainingHistory, Window
from candleodds.models.logistic import fit_logistic, sigmoid
from candleodds.sources.scratch import scratch_scope
from candleodds.strategies import ModelParams

_EPOCH_DAY = "unix_date(trade_date)"


@dataclass(frozen=True)
class DailyModels:
    """Daily logistic models. Row ``i`` of each array belongs to the model used on ``days[i]`` (days since the epoch).

    A row of ``coefficients`` is the intercept followed by the weights of the standardised features.
    """

    features: Sequence[str]
    days: Sequence[int]
    training_rows: Sequence[int]
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_prob`` and ``training_rows``, dropping rows whose ``trade_date`` has no model."""

        def build_lookup(values: np.ndarray) -> str:
            return f"double({array_of(values.tolist())}[_model])"

        intercepts, *weights = self.coefficients.T
        terms = (
            f"{build_lookup(weight)} * ({name} - {build_lookup(mean)}) / {build_lookup(scale)}"
            for name, weight, mean, scale in zip(
                self.features, weights, self.means.T, self.scales.T
            )
        )
        with_model_index = add_columns(
            rows,
            _model=f"int(array_position(CAST({array_of(self.days)} AS array<int>), {_EPOCH_DAY})) - 1",
        )
        return project(
            with_model_index.filter("_model >= 0"),
            *rows.columns,
            training_rows=f"bigint({array_of(self.training_rows)}[_model])",
            predicted_prob=sigmoid(" + ".join([build_lookup(intercepts), *terms])),
        )


@scratch_scope()
def fit_daily_models(
    rows: DataFrame,
    features: Sequence[str],
    min_rows: int,
    params: ModelParams = ModelParams(),
) -> DailyModels:
    """Fit a model for each ``trade_date`` whose earlier dates contain at least ``min_rows`` rows and both outcomes.

    ``rows`` must have no nulls in ``features`` and should be cheap to rescan.
    """
    daily_counts = dict(
        sorted(
            aggregate(project(rows, day=_EPOCH_DAY), ["day"], size="count(*)").collect()
        )
    )
    train_sizes = dict(zip(daily_counts, accumulate(daily_counts.values(), initial=0)))
    fit_requests = {
        day: FitRequest(Window(tuple(features), day, size=n), params)
        for day, n in train_sizes.items()
        if n >= min_rows
    }
    days, model_rows = [], []
    for day, model in sorted(
        fit_logistic(
            TrainingHistory(rows, features, f"{_EPOCH_DAY} + 1"), fit_requests
        ).items()
    ):
        days.append(day)
        model_rows.append(
            [*model.means, *model.scales, model.intercept, *model.weights]
        )
    num_features = len(features)
    columns = np.split(
        np.reshape(model_rows, (len(days), 3 * num_features + 1)),
        [num_features, 2 * num_features],
        axis=1,
    )
    return DailyModels(features, days, [train_sizes[day] for day in days], *columns)
