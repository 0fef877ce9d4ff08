"""Exact binomial upper-tail probabilities, at a cost that grows slowly with the number of trials.

The tail is a regularised incomplete beta function, computed as the probability mass function (PMF) times a
continued fraction. The PMF uses the saddle-point expansion (Loader, 2000), because differences of
log-factorials lose precision beyond a few million trials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_TOLERANCE = 1e-15
_TINY = 1e-300

# Coefficients of 1/n, 1/n^3, ... in Stirling's series. Accurate to double precision for n >= 16.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)


def binomial_tail_column(successes: str, trials: str, success_prob: str) -> Column:
    """Apply :func:`binomial_upper_tail` to three columns, returning null if any input is null."""

    @arrow_udf("double")
    def upper_tail_udf(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [None if None in row else binomial_upper_tail(*row) for row in rows],
            pa.float64(),
        )

    return upper_tail_udf(successes, trials, success_prob)


def binomial_upper_tail(successes: int, trials: int, success_prob: float) -> float:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(trials, success_prob)``."""
    if successes > trials or (successes > 0 and success_prob <= 0):
        return 0.0
    if successes <= 0 or success_prob >= 1:
        return 1.0
    if success_prob * (trials + 3) <= successes + 1:
        return _upper_tail_beta(
            successes, trials - successes, success_prob, 1 - success_prob
        )
    return 1 - _upper_tail_beta(
        trials - successes + 1, successes - 1, 1 - success_prob, success_prob
    )


def _upper_tail_beta(successes: int, failures: int, p: float, q: float) -> float:
    """Return the upper tail for ``successes`` at or above the mean, where the continued fraction converges quickly.

    ``p`` and ``q`` are the success and failure probabilities.
    """
    trials = successes + failures
    if not failures:
        return math.exp(trials * (math.log(p) if p < q else math.log1p(-q)))
    exponent = (
        _stirling_error(trials) - _stirling_error(successes) - _stirling_error(failures)
    )
    exponent -= _deviance(successes, trials * p) + _deviance(failures, trials * q)
    pmf = math.exp(exponent) * math.sqrt(trials / (math.tau * successes * failures))
    return pmf * q / _continued_fraction(_beta_numerators(successes, failures + 1, p))


def _stirling_error(n: int) -> float:
    """Return ``log(n!)`` minus its Stirling approximation."""
    if n < 16:
        return math.log(
            math.factorial(n) / (math.sqrt(math.tau * n) * (n / math.e) ** n)
        )
    return sum(
        coefficient / n ** (2 * i + 1) for i, coefficient in enumerate(_STIRLING_SERIES)
    )


def _deviance(observed: int, expected: float) -> float:
    return observed * math.log1p((observed - expected) / expected) - (
        observed - expected
    )


def _beta_numerators(a: int, b: int, x: float) -> Iterator[float]:
    for m in count():
        yield -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1)) * x
        yield (m + 1) * (b - m - 1) / ((a + 2 * m + 1) * (a + 2 * m + 2)) * x


def _continued_fraction(numerators: Iterator[float]) -> float:
    """Evaluate ``1 + d1 / (1 + d2 / (1 + ...))`` by Lentz's method until two consecutive steps are within tolerance."""
    value, c, d, delta = 1.0, 1.0, 0.0, math.inf
    while True:
        numerator, prev_delta = next(numerators), delta
        c = (1 + numerator / c) or _TINY
        d = 1 / ((1 + numerator * d) or _TINY)
        value, delta = value * c * d, abs(c * d - 1)
        if not numerator or not max(delta, prev_delta) > _TOLERANCE:
            return value
