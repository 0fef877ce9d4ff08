"""Tests for hyperparameter selection, using in-memory proximal gradient descent as a reference."""

from __future__ import annotations

import numpy as np
import pytest

from candleodds.models.selection import compare_settings
from candleodds.sources import schemas
from tests.building import make_df, values


def _reference_lasso_probabilities(train_pdf, test_pdf, features, c):
    """Fit L1 logistic regression by accelerated proximal gradient descent and return probabilities for ``test_pdf``."""
    means = train_pdf[features].mean()
    scales = train_pdf[features].std(ddof=0).replace(0, 1)
    x_train, x_test = (
        np.column_stack([np.ones(len(pdf)), (pdf[features] - means) / scales])
        for pdf in (train_pdf, test_pdf)
    )
    step_size = 4 / np.linalg.eigvalsh(x_train.T @ x_train)[-1]
    labels = train_pdf.resolved_yes.to_numpy()
    weights = lookahead = np.zeros(x_train.shape[1])
    for _ in range(1_000):
        new_weights = lookahead - step_size * x_train.T @ (
            1 / (1 + np.exp(-x_train @ lookahead)) - labels
        )
        new_weights[1:] = np.sign(new_weights[1:]) * np.maximum(
            np.abs(new_weights[1:]) - step_size / c, 0
        )
        weights, lookahead = new_weights, new_weights + 0.95 * (new_weights - weights)
    return 1 / (1 + np.exp(-x_test @ weights))


@pytest.mark.parametrize(
    ("labels", "expected"), [([1, 1, 0], []), ([1, 0, 0], [(1, 1, 0.25)] * 2)]
)
def test_fold_requires_validation_rows_and_both_classes_in_training_data(
    spark, labels, expected
):
    markets = (
        {"market_id": f"m{index}", "resolved_yes": label}
        for index, label in enumerate(labels)
    )
    df = make_df(
        spark, schemas.TICK_BUFFER | {"resolved_yes": "int"}, *markets, yes_price=0.1
    )
    assert (
        values(
            compare_settings(df, [["yes_price"]], [1.0]),
            "folds",
            "validation_rows",
            "brier_score",
        )
        == expected
    )
