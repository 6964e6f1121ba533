"""Logistic regression predicting whether rent growth exceeds inflation from the prior two years."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS
from hearthstat.functions.numbers import clamp
from hearthstat.functions.years import yearly_growth, lag_by_years
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import all_not_null
from hearthstat.sources.scratch import checkpoint_reliably

# In percentage points. Excess below the minimum is floating-point noise; features are clamped
# to the maximum.
_MIN_EXCESS = 1e-6
_MAX_ABS_EXCESS = 20.0

_MAX_PASSES = 100
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-6


def outpace_probabilities(
    rents: DataFrame, inflation_rates: DataFrame, holdout_start_year: int = 2019
) -> DataFrame:
    """Return whether rent ``outpaced`` inflation and the predicted probability, per place and year.

    Excess is rent growth minus inflation, in percentage points. The model uses its one- and
    two-year lags as features and is trained on the years that are not ``held_out``.
    """
    excess = F.col("excess")
    examples = checkpoint_reliably(
        join_lookup(rents, inflation_rates, ["year"], "left")
        .withColumn("excess", 100 * (yearly_growth(F.col("rent")) - 1) - F.col("rate"))
        .withColumns({f"excess_{lag}": lag_by_years(excess, lag) for lag in (1, 2)})
        .where(all_not_null("excess", "excess_1", "excess_2"))
        .select(
            *PLACE_KEYS,
            "year",
            "excess_1",
            "excess_2",
            (excess > _MIN_EXCESS).alias("outpaced"),
        )
    )
    lag_features = [
        clamp(F.col(f"excess_{lag}"), -_MAX_ABS_EXCESS, _MAX_ABS_EXCESS)
        for lag in (1, 2)
    ]
    features = [F.lit(1.0), *lag_features]
    is_holdout = F.col("year") >= holdout_start_year
    weights = fit_logistic(examples.where(~is_holdout), features, F.col("outpaced"))
    probability = _sigmoid(_compute_logit(features, weights))
    return examples.select(
        *PLACE_KEYS,
        "year",
        "outpaced",
        is_holdout.alias("held_out"),
        probability.alias("probability"),
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> np.ndarray:
    """Return the weights that minimise total log loss plus an L2 penalty of ||weights||^2 / 2.

    With few features, Newton's method needs only a few aggregations over the data, whereas
    MLlib's L-BFGS needs dozens to reach the same precision.
    """
    feature_names = [f"x{index}" for index in range(len(features))]
    df = df.select(
        *map(Column.alias, features, feature_names), label.cast("double").alias("label")
    )
    weights = np.zeros(len(feature_names))
    step = np.zeros(len(feature_names))
    best_loss = np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _loss_and_derivatives(
            df, feature_names, weights + step
        )
        if loss <= best_loss * (1 + 1e-12):
            weights, best_loss = weights + step, loss
            step = -np.linalg.solve(hessian, gradient)
        else:
            step /= 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights + step
    raise ArithmeticError(
        f"The logistic model did not converge in {_MAX_PASSES} passes"
    )


def _loss_and_derivatives(
    df: DataFrame, feature_names: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    features = [F.col(name) for name in feature_names]
    logit = F.col("score")
    p = F.col("p")
    label = F.col("label")
    log_loss = (
        F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit))) - label * logit
    )
    error, variance = p - label, p * (1 - p)
    terms = [log_loss, *(error * x for x in features)]
    terms += [variance * x * y for x in features for y in features]
    scored = df.withColumn("score", _compute_logit(features, weights)).withColumn(
        "p", _sigmoid(logit)
    )
    sums = np.array([total or 0.0 for total in scored.agg(*map(F.sum, terms)).first()])
    num_features = len(feature_names)
    return (
        sums[0] + weights @ weights / 2,
        sums[1 : 1 + num_features] + weights,
        sums[1 + num_features :].reshape(num_features, num_features)
        + np.eye(num_features),
    )


def _compute_logit(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(feature * weight for feature, weight in zip(features, weights.tolist()))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
