"""Comparisons across places: rankings, inequality, quantiles and coverage.

``rents`` is the output of ``annual.yearly_rent``. The data can be heavily skewed towards one
level or city, so ranks use ``SkewAwareGroups`` and summaries use mergeable sketches.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import CITY, FIRST_YEAR, LAST_YEAR, NEIGHBOURHOOD, PLACE_KEYS
from hearthstat.functions.numbers import integer_divide
from hearthstat.functions.years import year_window, yearly_growth
from hearthstat.operators.geography import with_parent
from hearthstat.operators.groups import SkewAwareGroups
from hearthstat.operators.panels import (
    cast_panel_with_valid_year,
    all_not_null,
    union_panel_figures,
)
from hearthstat.sources.scratch import checkpoint_reliably

# A theta sketch keeps 2^14 hashes: distinct counts are exact up to that, then within about 0.8%.
_SKETCH_BITS = 14


def rank_top_rent_increases(rents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` places by rent growth per level and year, numbered by ``position``."""
    # Spark applies the limit within each partition before it shuffles.
    growth_window = Window.partitionBy("area", "year").orderBy(
        F.desc("growth"), "sub_area"
    )
    return (
        rents.withColumn("growth", yearly_growth(F.col("rent")))
        .where(all_not_null("growth"))
        .withColumn("position", F.row_number().over(growth_window))
        .where(F.col("position") <= top_n)
    )


def count_quintile_transitions(
    rents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Count the places in each level by their rent quintiles in the ``start`` and ``end`` years."""

    def get_rent(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col("rent")))

    def to_quintile(lower_count_col: str) -> Column:
        return (1 + integer_divide(5 * F.col(lower_count_col), F.col("n"))).cast("int")

    places = checkpoint_reliably(
        rents.where(F.col("year").isin(start, end))
        .groupBy(*PLACE_KEYS)
        .agg(get_rent(start).alias("then"), get_rent(end).alias("now"))
        .where(all_not_null("then", "now"))
        .drop("sub_area")
    )
    ranked = (
        SkewAwareGroups.of(places, ["area"])
        .totals(n=F.count("*"))
        .rank("then", "cheaper_then", "same_then")
        .rank("now", "cheaper_now", "same_now")
        .rows()
    )
    start_col = f"fifth_{start}"
    end_col = f"fifth_{end}"
    transitions = ranked.groupBy(
        "area",
        to_quintile("cheaper_then").alias(start_col),
        to_quintile("cheaper_now").alias(end_col),
    ).agg(
        F.count("*").alias("places"),
        F.avg(F.col("now") / F.col("then")).alias("mean_growth"),
    )
    share = F.col("places") / F.sum("places").over(
        Window.partitionBy("area", start_col)
    )
    return transitions.select(
        "area", start_col, end_col, "places", share.alias("share"), "mean_growth"
    )


def neighbourhood_premium(rents: DataFrame, places: DataFrame) -> DataFrame:
    """Compute each neighbourhood's ratio to its city's rent and its city rank, highest first."""
    is_city = F.col("area") == CITY
    rent = F.col("rent")
    both_levels = rents.where(F.col("area").isin(CITY, NEIGHBOURHOOD))
    with_city = with_parent(both_levels, places, CITY, "city")
    # Group each city's own rent with its neighbourhoods to avoid a skewed join.
    rents_by_city = checkpoint_reliably(
        with_city.withColumn(
            "city", F.when(is_city, F.col("sub_area")).otherwise(F.col("city"))
        )
        .where(all_not_null("city"))
        .withColumn("dearest_first", -rent)
    )
    ranked = (
        SkewAwareGroups.of(rents_by_city, ["city", "year"])
        .totals(city_rent=F.max(F.when(is_city, rent)))
        .where(~is_city)
        .rank("dearest_first", "dearer", "same")
        .rows()
    )
    return ranked.select(
        "sub_area",
        "year",
        "city",
        "rent",
        (rent / F.col("city_rent")).alias("premium"),
        (F.col("dearer") + 1).cast("int").alias("city_rank"),
    )


def inequality_within_cities(rents: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the median, spread and Gini coefficient of neighbourhood rents per city and year.

    In ascending order, the i-th of n rents is the larger in i - 1 pairs and the smaller in n - i,
    so the sum of pairwise differences can be computed from row numbers without a self-join.
    """
    rent = F.col("rent")
    position = F.col("position")
    n = F.col("n")
    with_city = with_parent(
        rents.where(F.col("area") == NEIGHBOURHOOD), places, CITY, "city"
    )
    rents_by_city = checkpoint_reliably(
        with_city.where(all_not_null("city")).select("city", "year", "rent")
    )
    ordered = (
        SkewAwareGroups.of(rents_by_city, ["city", "year"])
        .totals(n=F.count("*"), cheapest=F.min(rent))
        .where(n >= 2)
        .row_number(["rent"], "position")
        .rows()
    )
    centred_rank = 2 * position - n - 1
    return ordered.groupBy("city", "year", "n").agg(
        F.avg(F.when(F.abs(centred_rank) <= 1, rent)).alias("median_rent"),
        (F.max(rent) / F.min(rent)).alias("spread"),
        (F.sum(centred_rank * (rent - F.col("cheapest"))) / (n * F.sum(rent))).alias(
            "gini"
        ),
    )


def rent_quantiles(panel: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p10, p50 and p90 of positive rents per level and year, within 1 / ``accuracy``."""
    quantiles = F.percentile_approx("amount", [0.1, 0.5, 0.9], accuracy)
    quantile_cols = [
        quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])
    ]
    positive_rents = cast_panel_with_valid_year(panel).where(F.col("amount") > 0)
    return positive_rents.groupBy("area", "year").agg(
        F.count("*").alias("n"), *quantile_cols
    )


def estimate_reporting_places(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of reporting places per dataset."""
    sketches = (
        union_panel_figures(
            {name: cast_panel_with_valid_year(panel) for name, panel in panels.items()}
        )
        .where(all_not_null("figure"))
        .groupBy("dataset", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64(*PLACE_KEYS), _SKETCH_BITS).alias("sketch"),
        )
    )
    # A sketch union keeps exactly the smallest hashes, so its estimate is independent of row order.
    merged = F.theta_union_agg("sketch", _SKETCH_BITS)
    running_window = year_window(["dataset"])
    return sketches.select(
        "dataset",
        "year",
        "row_count",
        F.theta_sketch_estimate(merged.over(running_window.rowsBetween(0, 0))).alias(
            "places"
        ),
        F.theta_sketch_estimate(merged.over(running_window)).alias("places_to_date"),
    )
