"""Maximum-likelihood estimation of class priors from a class-balanced model's probabilities.

These probabilities are proportional to the class-conditional likelihoods, so the estimate maximises
the mean of ln(sum of prior * probability). Spark aggregates the gradient and negative Hessian over
all rows, and Newton's method converges on the six priors in a few scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from areascore.functions.conditions import CLASSES

MAX_ITERATIONS = 200
# Damp the Newton step to keep all priors and likelihoods strictly positive.
STEP_LENGTH = 0.99

_PAIRS = list(combinations_with_replacement(CLASSES, 2))


@dataclass(frozen=True)
class _FitState:
    shares: np.ndarray
    log_likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def most_left_to_gain(self) -> float:
        """Upper bound on the optimality gap, given by the gradient of the concave objective."""
        return self.gradient.max() - 1


def _evaluate_likelihood(df: DataFrame, priors: np.ndarray) -> _FitState:
    # Using explode keeps the priors out of the generated code, so it is compiled only once.
    mixture = df.withColumn("shares", explode(array(lit(priors.tolist())))).selectExpr(
        "*", " + ".join(f"shares[{k}] * p{k}" for k in CLASSES) + " AS likelihood"
    )
    ratios = mixture.selectExpr(
        "likelihood", *(f"p{k} / likelihood AS r{k}" for k in CLASSES)
    )
    log_likelihood, *means = ratios.selectExpr(
        "avg(ln(likelihood))",
        *(f"avg(r{k})" for k in CLASSES),
        *(f"avg(r{j} * r{k})" for j, k in _PAIRS),
    ).first()
    curvature = np.zeros((len(CLASSES), len(CLASSES)))
    for (j, k), mean in zip(_PAIRS, means[len(CLASSES) :], strict=True):
        curvature[j, k] = curvature[k, j] = mean
    return _FitState(priors, log_likelihood, np.array(means[: len(CLASSES)]), curvature)


def _newton_target(fit: _FitState) -> np.ndarray:
    """Maximise the quadratic approximation over the simplex by enumerating all support sets."""
    linear_term = fit.gradient + fit.curvature @ fit.shares
    candidates = []
    for size in range(1, len(CLASSES) + 1):
        for support in map(list, combinations(CLASSES, size)):
            kkt = np.ones((size + 1, size + 1))
            kkt[:size, :size], kkt[size, size] = (
                fit.curvature[np.ix_(support, support)],
                0,
            )
            solution = np.linalg.lstsq(kkt, np.append(linear_term[support], 1))[0][
                :size
            ]
            if solution.min() >= 0 and solution.sum() > 0:
                priors = np.zeros(len(CLASSES))
                priors[support] = solution / solution.sum()
                candidates.append(priors)
    return max(candidates, key=lambda x: linear_term @ x - x @ fit.curvature @ x / 2)


def estimate_class_priors(df: DataFrame, tolerance: float = 1e-6) -> list[float]:
    """Return class priors whose mean log-likelihood is within ``tolerance`` of the maximum.

    ``df`` must be non-empty and have columns p0 to p5. It is scanned several times.
    """
    fit = _evaluate_likelihood(df, np.full(len(CLASSES), 1 / len(CLASSES)))
    step = STEP_LENGTH
    for _ in range(MAX_ITERATIONS):
        if fit.most_left_to_gain <= tolerance:
            return (fit.shares / fit.shares.sum()).tolist()
        trial = _evaluate_likelihood(
            df, fit.shares + step * (_newton_target(fit) - fit.shares)
        )
        if (
            trial.log_likelihood >= fit.log_likelihood
            or trial.most_left_to_gain <= tolerance
        ):
            fit, step = trial, STEP_LENGTH
        else:
            step /= 2
    raise RuntimeError(f"the class mix did not converge in {MAX_ITERATIONS} steps")
