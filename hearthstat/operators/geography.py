"""Place names and the neighbourhood, city and county hierarchy.

The manually maintained ``places`` table may list several names or parents for a place. It is
deduplicated by taking the minimum, so joining it never multiplies rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import CITY, COUNTY, FINISHED, PLACE_KEYS
from hearthstat.operators.panels import all_not_null, union_all
from hearthstat.sources.scratch import stage

UNKNOWN_COUNTY = "unknown"


def with_names(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add each place's trimmed ``name``, or null if it has none."""
    names = (
        _rename_code_to_sub_area(places)
        .groupBy(*PLACE_KEYS)
        .agg(F.min(F.trim("name")).alias("name"))
    )
    return rows.join(names, list(PLACE_KEYS), "left")


def with_parent(
    rows: DataFrame, places: DataFrame, parent_area: str, output_col: str
) -> DataFrame:
    """Add each place's parent code at level ``parent_area`` as ``output_col``, or null if none."""
    children = _rename_code_to_sub_area(places).where(
        F.col("parent_area") == parent_area
    )
    parents = children.groupBy(*PLACE_KEYS).agg(F.min("parent_code").alias(output_col))
    return rows.join(parents, list(PLACE_KEYS), "left")


def county_totals(yearly: DataFrame, places: DataFrame) -> DataFrame:
    """Sum city completions by county and year. A null county or year marks a total across it."""
    cities = yearly.where((F.col("area") == CITY) & all_not_null(FINISHED))
    with_county = with_parent(cities, places, COUNTY, "county").fillna(
        {"county": UNKNOWN_COUNTY}
    )
    # Spark's cube returns no grand total for empty input, so add one all-null row.
    null_row = yearly.sparkSession.range(0, 1, numPartitions=1).select()
    return (
        union_all([with_county, null_row])
        .cube("county", "year")
        .agg(
            F.sum(FINISHED).alias(FINISHED),
            F.count_distinct("sub_area").alias("cities"),
        )
        .where((F.col("cities") > 0) | (F.grouping("county") + F.grouping("year") == 2))
    )


def get_place_parents(places: DataFrame) -> DataFrame:
    """Return one row per child place, with its ``parent`` as a struct of area and sub_area."""
    parent = F.struct(
        F.col("parent_area").alias("area"), F.col("parent_code").alias("sub_area")
    )
    children = _rename_code_to_sub_area(places).where(
        all_not_null("parent_area", "parent_code")
    )
    return children.groupBy(*PLACE_KEYS).agg(F.min(parent).alias("parent"))


def reconcile_with_children(yearly: DataFrame, places: DataFrame) -> DataFrame:
    """Compare each parent's yearly completions with the sum over its children.

    Each yearly row is read once, then exploded to count towards both its own place and its parent.
    """
    parents = stage(get_place_parents(places))
    child_counts = (
        parents.select("parent.*")
        .groupBy(*PLACE_KEYS)
        .agg(F.count("*").alias("children"))
    )
    self_and_parent = F.array_compact(F.array(F.struct(*PLACE_KEYS), "parent"))
    homes = F.col(FINISHED)
    is_child = F.col("role") == 1
    totals = (
        yearly.where(all_not_null(FINISHED))
        .join(parents, list(PLACE_KEYS), "left")
        .select(
            "year", FINISHED, F.posexplode(self_and_parent).alias("role", "counts_for")
        )
        .groupBy("counts_for.area", "counts_for.sub_area", "year")
        .agg(
            F.count_if(is_child).alias("reporting"),
            F.sum(F.when(is_child, homes)).alias("child_total"),
            F.max(F.when(~is_child, homes)).alias("own_total"),
        )
        .where(F.col("reporting") > 0)
    )
    return totals.join(child_counts, list(PLACE_KEYS)).select(
        *PLACE_KEYS,
        "year",
        "children",
        "reporting",
        "child_total",
        "own_total",
        (F.col("own_total") - F.col("child_total")).alias("difference"),
    )


def _rename_code_to_sub_area(places: DataFrame) -> DataFrame:
    return places.withColumnRenamed("code", "sub_area")
