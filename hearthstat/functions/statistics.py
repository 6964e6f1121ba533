"""Correlation and significance testing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthstat.functions.numbers import clamp, finite_or_null

# Magnitudes within these bounds can be squared without overflow or underflow. Scaling by a power
# of two brings any other double into range without rounding error.
_LEAST_SAFE, _GREATEST_SAFE = 2.0**-450, 2.0**450
_SHRINK, _ENLARGE = 2.0**-600, 2.0**650


def pair_count(x: Column, y: Column) -> Column:
    """Aggregate: count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson's r over non-null pairs, or null if either column is constant.

    Spark's ``corr`` fails on a constant column in ANSI mode, and merging partial aggregates can
    give such a column a tiny nonzero variance, so constant columns are detected with min and max.

    ``y`` may have any magnitude: its moments are computed at three scales in a single pass, and
    its maximum absolute value selects the scale. ``x`` is expected to be a count or a rank. If
    either still overflows, the result is null.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    max_abs_y = F.greatest(-F.min(y), F.max(y))

    def compute_r(scaled_y: Column) -> Column:
        stddev_product = finite_or_null(F.stddev_pop(x) * F.stddev_pop(scaled_y))
        return F.try_divide(finite_or_null(F.covar_pop(x, scaled_y)), stddev_product)

    r = (
        F.when(max_abs_y > _GREATEST_SAFE, compute_r(y * _SHRINK))
        .when(max_abs_y < _LEAST_SAFE, compute_r(y * _ENLARGE))
        .otherwise(compute_r(y))
    )
    return F.when(both_vary, clamp(r, -1.0, 1.0))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value for zero correlation, or null for under three pairs.

    For integer degrees of freedom, Student's t-distribution is a finite series in 1 - r^2
    (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3 and 26.7.4).
    """
    dof = n - 2
    abs_r, unexplained_var = F.abs(r), 1 - r * r
    series = F.aggregate(
        F.sequence(dof, dof % 2, F.lit(-2)),
        F.lit(0.0),
        lambda acc, k: F.when(
            k >= 2, 1 + acc * unexplained_var * (k - 1) / k
        ).otherwise(acc),
    )
    central_prob = F.when(dof % 2 == 0, abs_r * series).otherwise(
        (F.asin(abs_r) + abs_r * F.sqrt(unexplained_var) * series) * (2 / math.pi)
    )
    return F.when(dof >= 1, clamp(1 - central_prob, 0.0, 1.0))
