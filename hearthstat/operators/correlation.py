"""Correlations between housing completions and rent.

``yearly`` is the output of ``annual.yearly_figures`` with the columns ``rent`` and ``finished``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import FINISHED, FIRST_YEAR, PLACE_KEYS, RENT
from hearthstat.functions.statistics import correlation_p_value, pair_count, pearson
from hearthstat.functions.years import year_as_long, yearly_growth, lag_by_years
from hearthstat.operators.groups import SkewAwareGroups, LargeGroupKeys
from hearthstat.operators.panels import all_not_null, union_with_label
from hearthstat.sources.scratch import checkpoint_reliably


def align_by_position(
    homes: DataFrame,
    rents: DataFrame,
    keys: Sequence[str] = PLACE_KEYS,
    since: int = FIRST_YEAR,
    large: LargeGroupKeys | None = None,
) -> DataFrame:
    """Pair the i-th annual homes row from ``since`` onwards with the i-th annual rent of any year.

    Both series are ordered by year and value, and the longer one is truncated. A missing or
    duplicate year offsets all later pairs by ``shift`` years. Pass the keys of skewed groups as
    ``large`` if they are already known.
    """
    is_rent = F.col("dataset") == RENT
    # Number each place's homes and then its rents in one sequence, so both share a single shuffle.
    position = F.col("number") - F.when(is_rent, F.col("homes_rows")).otherwise(0)

    def pivot_by_position(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(*keys, position.alias("position")).agg(
            F.max(F.when(~is_rent, F.col("year"))).alias("homes_year"),
            F.max("quantity").alias("quantity"),
            F.max(F.when(is_rent, F.col("year"))).alias("rent_year"),
            F.max("amount").alias("amount"),
        )

    recent_homes = homes.where(F.col("year") >= since).select(*keys, "year", "quantity")
    pairs = (
        SkewAwareGroups.of(
            union_with_label({FINISHED: recent_homes, RENT: rents}), keys, large
        )
        .row_number(["dataset", "year", "quantity", "amount"], "number")
        # Compute the totals after the row numbers to avoid an extra sort.
        .totals(homes_rows=F.count_if(~is_rent), rent_rows=F.count_if(is_rent))
        .where(position <= F.least("homes_rows", "rent_rows"))
        .rows(then=pivot_by_position)
    )
    return pairs.withColumn(
        "shift", year_as_long("homes_year") - year_as_long("rent_year")
    )


def correlate_by_position(
    homes: DataFrame,
    rents: DataFrame,
    keys: Sequence[str] = PLACE_KEYS,
    since: int = FIRST_YEAR,
    large: LargeGroupKeys | None = None,
) -> DataFrame:
    """Compute Pearson's ``r`` over the ``n`` complete pairs from ``align_by_position``."""
    pairs = align_by_position(homes, rents, keys, since, large)
    return pairs.groupBy(*keys).agg(*_correlation(F.col("quantity"), F.col("amount")))


def paired_years(yearly: DataFrame, since: int = FIRST_YEAR) -> DataFrame:
    """Filter to rows from ``since`` onwards that have both completions and rent."""
    return yearly.where((F.col("year") >= since) & all_not_null(FINISHED, RENT))


def correlate_by_year(
    yearly: DataFrame, since: int = FIRST_YEAR, alpha: float = 0.05
) -> DataFrame:
    """Compute Pearson's ``r`` over the years present in both series and test its significance."""
    return (
        paired_years(yearly, since)
        .groupBy(*PLACE_KEYS)
        .agg(*_correlation(F.col(FINISHED), F.col(RENT)))
        .withColumn("significant", correlation_p_value(F.col("r"), F.col("n")) < alpha)
    )


def correlate_with_lags(
    yearly: DataFrame, since: int = FIRST_YEAR, max_lag: int = 5, min_pairs: int = 3
) -> DataFrame:
    """Correlate rent growth with lagged completions for each place and lag in years."""
    lagged_homes = [lag_by_years(F.col(FINISHED), lag) for lag in range(max_lag + 1)]
    return (
        yearly.withColumns(
            {"growth": yearly_growth(F.col(RENT)), "lags": F.array(*lagged_homes)}
        )
        .where((F.col("year") >= since) & all_not_null("growth"))
        .select(*PLACE_KEYS, "growth", F.posexplode("lags").alias("lag_years", "homes"))
        .groupBy(*PLACE_KEYS, "lag_years")
        .agg(*_correlation(F.col("homes"), F.col("growth")))
        .where(F.col("n") >= min_pairs)
    )


def correlate_ranks(
    yearly: DataFrame, since: int = FIRST_YEAR, min_places: int = 3
) -> DataFrame:
    """Compute Spearman's ``rho`` between places' completions and rent growth per level and year."""
    places = checkpoint_reliably(
        yearly.select(
            "area", "year", FINISHED, yearly_growth(F.col(RENT)).alias("growth")
        ).where((F.col("year") >= since) & all_not_null(FINISHED, "growth"))
    )
    ranked = (
        SkewAwareGroups.of(places, ["area", "year"])
        .rank(FINISHED, "fewer_homes", "same_homes")
        .rank("growth", "slower_growth", "same_growth")
        .rows()
    )
    rho = pearson(
        _average_rank("fewer_homes", "same_homes"),
        _average_rank("slower_growth", "same_growth"),
    )
    return (
        ranked.groupBy("area", "year")
        .agg(F.count("*").alias("n"), F.round(rho, 9).alias("rho"))
        .where(F.col("n") >= min_places)
    )


def _correlation(x: Column, y: Column) -> list[Column]:
    return [pair_count(x, y).alias("n"), pearson(x, y).alias("r")]


def _average_rank(lower_count_col: str, tie_count_col: str) -> Column:
    return F.col(lower_count_col) + (F.col(tie_count_col) + 1) / 2
