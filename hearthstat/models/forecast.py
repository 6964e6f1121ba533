"""One-year-ahead rent forecasting.

The baseline adjusts last year's rent for inflation. A ridge regression across all places predicts
growth in excess of that. Each year has its own model, trained only on earlier years; the normal
equations for all models are computed in a single pass over the rows.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, LAST_YEAR, PLACE_KEYS, RENT
from hearthstat.functions.numbers import apply_percent, clamp, percent_factor
from hearthstat.functions.years import lag_by_years
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import all_not_null
from hearthstat.sources.scratch import checkpoint_reliably

# Growth is a natural log difference. ``excess_k`` is the place's growth above inflation lagged by
# k years, ``market`` is last year's mean excess over all places, and ``building`` is last year's
# growth in finished homes.
FEATURES = ("excess_1", "excess_2", "excess_3", "market", "inflation", "building")

# Larger yearly changes are more likely data errors than trends, so they are clipped to this value.
_MAX_ABS_EXCESS = 0.2
# Rescales growth in homes, which is highly volatile, to match the other features.
_BUILDING_SCALE = 0.02
_RIDGE_PENALTY = 0.02


def forecast_rents(
    yearly: DataFrame, rates: DataFrame, start: int = 2010, end: int = LAST_YEAR
) -> DataFrame:
    """Return each actual ``rent`` from start to end with its ``baseline`` and ``predicted`` values.

    ``yearly`` must have the columns ``rent`` and ``finished``. Each prediction uses rents and homes
    from earlier years, and inflation up to and including the forecast year.
    """
    examples = _build_examples(yearly, rates)
    year = F.col("year")
    weights_by_year = _fit_by_year(examples.where(year < end), start, end)
    weights = F.get(F.lit(weights_by_year), year - start)
    excess = _clip_excess(
        sum(weights[index] * F.col(name) for index, name in enumerate(FEATURES))
    )
    return examples.where(year.between(start, end)).select(
        *PLACE_KEYS,
        "year",
        RENT,
        apply_percent(F.col("previous"), F.col("rate")).alias("baseline"),
        (F.col("previous") * F.exp(F.col("inflation") + excess)).alias("predicted"),
    )


def _build_examples(yearly: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the ``excess`` target and ``FEATURES`` for rows with a rent, previous rent and rate."""
    excess = F.ln(RENT) - F.ln("previous") - F.col("inflation")
    log_homes = F.log1p(FINISHED)
    homes_growth = (
        clamp(lag_by_years(log_homes, 1) - lag_by_years(log_homes, 2), -2.0, 2.0)
        * _BUILDING_SCALE
    )
    lags = {
        f"excess_{k}": F.zeroifnull(lag_by_years(F.col("excess"), k)) for k in (1, 2, 3)
    }
    examples = checkpoint_reliably(
        join_lookup(yearly, rates, ["year"], "left")
        .withColumn("inflation", F.zeroifnull(F.ln(percent_factor(F.col("rate")))))
        .withColumn("previous", lag_by_years(F.col(RENT)))
        .withColumn("excess", _clip_excess(excess))
        .withColumns({**lags, "building": F.zeroifnull(homes_growth)})
        .where(all_not_null("excess", "rate"))
    )
    next_year = F.try_add("year", F.lit(1)).alias("year")
    market = examples.groupBy(next_year).agg(F.avg("excess").alias("market"))
    return join_lookup(examples, market, ["year"], "left").fillna({"market": 0.0})


def _fit_by_year(examples: DataFrame, start: int, end: int) -> list[list[float]]:
    """Fit ridge weights for each year from start to end, using only examples from earlier years."""
    terms = [*FEATURES, "excess"]
    products = [
        F.sum(F.col(a) * F.col(b)) for a, b in combinations_with_replacement(terms, 2)
    ]
    first_model_index = F.greatest(F.col("year") + 1, F.lit(start)) - start
    moments = np.zeros((end - start + 1, len(terms), len(terms)))
    rows, columns = np.triu_indices(len(terms))
    for model_index, sums in (
        examples.groupBy(first_model_index).agg(F.array(*products)).collect()
    ):
        moments[model_index, rows, columns] = moments[model_index, columns, rows] = sums
    penalty = _RIDGE_PENALTY * np.eye(len(FEATURES))
    return [
        np.linalg.solve(gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]).tolist()
        for gram_matrix in moments.cumsum(axis=0)
    ]


def _clip_excess(excess: Column) -> Column:
    return clamp(excess, -_MAX_ABS_EXCESS, _MAX_ABS_EXCESS)
