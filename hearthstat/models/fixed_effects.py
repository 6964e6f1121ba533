"""Two-way fixed effects regression of rent on finished homes, controlling for place and year.

The model is least squares with a fixed effect for every place and year. Demeaning within each
place removes the place effects, however many there are. That leaves one effect per calendar year,
solved exactly from the normal equations, even for an unbalanced panel. A second pass removes both
sets of fixed effects from homes and rent, and the coefficient is the slope between the residuals
(the Frisch-Waugh-Lovell theorem).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, FIRST_YEAR, PLACE_KEYS, RENT
from hearthstat.functions.years import collect_distinct_years
from hearthstat.operators.correlation import paired_years
from hearthstat.operators.lookups import join_lookup
from hearthstat.sources.scratch import checkpoint_reliably

# The effect is only estimated if the residual sum of squares of homes exceeds this threshold.
_MIN_VARIATION = 1e-6
_VALUE_COLUMNS = ["homes", "rent"]


def fit_two_way_fixed_effects(yearly: DataFrame, since: int = FIRST_YEAR) -> DataFrame:
    """Regress ln(rent) on ln(1 + homes) per area level, returning the coefficient as ``effect``.

    ``effect`` is null if the place and year fixed effects explain all the variation in homes.
    """
    observations = checkpoint_reliably(
        paired_years(yearly, since)
        .where(F.col(FINISHED) >= 0)
        .select(
            *PLACE_KEYS,
            "year",
            F.log1p(FINISHED).alias("homes"),
            F.ln(RENT).alias("rent"),
        )
    )
    homes, rent = (F.col(name) - F.col(f"{name}_of_year") for name in _VALUE_COLUMNS)
    n = F.count("*")
    variation = F.sum("variation")
    return (
        join_lookup(
            observations, _estimate_year_effects(observations), ["area", "year"]
        )
        .groupBy(*PLACE_KEYS)
        .agg(
            n.alias("n"),
            (n * F.var_pop(homes)).alias("variation"),
            (n * F.covar_pop(homes, rent)).alias("covariation"),
        )
        .groupBy("area")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("places"),
            F.when(variation > _MIN_VARIATION, F.sum("covariation") / variation).alias(
                "effect"
            ),
        )
    )


def _estimate_year_effects(observations: DataFrame) -> DataFrame:
    """Estimate year fixed effects for homes and rent per area level, controlling for place."""
    years = np.array(collect_distinct_years(observations))

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for area, places in batch.groupby("area"):
                sums = _build_normal_equations(places, years)
                row, column = np.nonzero((sums != 0) | np.eye(*sums.shape, dtype=bool))
                entries = {"row": row, "column": column, "total": sums[row, column]}
                yield pd.DataFrame({"area": area, **entries})

    def solve_normal_equations(entries: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((len(years), len(years) + len(_VALUE_COLUMNS)))
        sums[entries["row"], entries["column"]] = entries["total"]
        homes, rent = np.linalg.lstsq(*np.hsplit(sums, [len(years)]), rcond=1e-13)[0].T
        year_effects = {"year": years, "homes_of_year": homes, "rent_of_year": rent}
        return pd.DataFrame({"area": entries["area"].iloc[0], **year_effects})

    series = F.collect_list(F.struct("year", *_VALUE_COLUMNS))
    return (
        observations.groupBy(*PLACE_KEYS)
        .agg(*(series[name].alias(name) for name in ("year", *_VALUE_COLUMNS)))
        .mapInPandas(
            compute_partial_sums, "area string, row int, column int, total double"
        )
        .groupBy("area", "row", "column")
        .agg(F.sum("total").alias("total"))
        .groupBy("area")
        .applyInPandas(
            solve_normal_equations,
            "area string, year int, homes_of_year double, rent_of_year double",
        )
    )


def _build_normal_equations(places: pd.DataFrame, years: np.ndarray) -> np.ndarray:
    """Build [X'X | X'Y] for year dummies X and Y = (homes, rent), all demeaned by place."""
    sizes = places["year"].map(len).to_numpy()
    place_index = np.repeat(np.arange(len(places)), sizes)
    year_index = np.searchsorted(years, np.concatenate(places["year"].to_numpy()))
    has_year = np.zeros((len(places), len(years)))
    has_year[place_index, year_index] = 1
    sums = [np.diag(has_year.sum(axis=0)) - has_year.T @ (has_year / sizes[:, None])]
    for name in _VALUE_COLUMNS:
        values = np.concatenate(places[name].to_numpy())
        deviations = values - (np.bincount(place_index, values) / sizes)[place_index]
        sums.append(np.bincount(year_index, deviations, len(years)))
    return np.column_stack(sums)
