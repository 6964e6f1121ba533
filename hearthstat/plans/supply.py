"""Reports on the relationship between housing supply and rent."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import FINISHED, RENT
from hearthstat.models.fixed_effects import fit_two_way_fixed_effects
from hearthstat.models.permutation import permutation_test
from hearthstat.operators import correlation
from hearthstat.plans.series import read_homes_and_rent, read_yearly


def align_series_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair completions and rents by position to show misalignment from missing or duplicate years.

    The gold correlation is computed from these pairs. ``shift`` is 0 when both values are from the
    same year.
    """
    homes, rents, skewed_keys = read_homes_and_rent(spark, data_dir)
    return correlation.align_by_position(homes, rents, large=skewed_keys)


def supply_rent_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each place's completions and rent over matching years, and test for significance.

    ``significant`` uses a two-sided t-test at the 5% level and is null with fewer than three years.
    """
    return correlation.correlate_by_year(read_yearly(spark, data_dir, RENT, FINISHED))


def lagged_supply_rent_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each place's housing completions with rent growth up to five years later.

    New supply takes time to affect rents. Returns one row per place and lag with at least three
    years of data.
    """
    return correlation.correlate_with_lags(read_yearly(spark, data_dir, RENT, FINISHED))


def supply_rent_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of completions and rent growth per geographic level and year.

    A negative ``rho`` means that places with more completions have slower rent growth. Ranking
    prevents a few very large places from dominating the result.
    """
    return correlation.correlate_ranks(read_yearly(spark, data_dir, RENT, FINISHED))


def correlation_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a permutation test on each place's correlation between completions and rent.

    Unlike the t-test, this does not assume normality. It requires at least five years of data with
    non-zero variance.
    """
    return permutation_test(read_yearly(spark, data_dir, RENT, FINISHED))


def supply_effect_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress rent on completions per geographic level, with place and year fixed effects.

    ``effect`` is an elasticity: roughly the percent change in rent associated with 1% more homes.
    """
    return fit_two_way_fixed_effects(read_yearly(spark, data_dir, RENT, FINISHED))
