"""Rent analysis around general and local events.

``rents`` is the output of ``annual.yearly_rent`` unless documented otherwise.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.domain import (
    CRISIS,
    INTERVENTION,
    PANDEMIC,
    PLACE_KEYS,
    RENT_CAP,
    Period,
)
from hearthstat.functions.years import (
    collect_distinct_years,
    year_as_long,
    period_labels,
    values_by_year,
)
from hearthstat.operators.lookups import BROADCAST_ROWS, join_lookup
from hearthstat.operators.panels import all_not_null
from hearthstat.sources.scratch import checkpoint_reliably, stage

_EVENT_KEYS = (*PLACE_KEYS, "label", "first_year", "last_year")


def label_periods(
    df: DataFrame, periods: Iterable[Period] = (CRISIS, PANDEMIC, INTERVENTION)
) -> DataFrame:
    """Add the ``labels`` of the periods covering each row to any DataFrame with a ``year``."""
    return df.withColumn("labels", period_labels(F.col("year"), periods))


def label_local_events(rents: DataFrame, events: DataFrame) -> DataFrame:
    """Add the count and sorted labels of the local events covering each place and year.

    Events are first exploded over the distinct years in ``rents``. This turns the range join
    into a one-to-one equi-join, which stays cheap for open-ended events and for places with
    very many events.
    """
    rents = checkpoint_reliably(rents)
    years = np.array(collect_distinct_years(rents, most=BROADCAST_ROWS), np.int32)

    def covers_year(year: Column) -> Column:
        return year.between(F.col("first_year"), F.coalesce("last_year", year))

    labels = F.array_sort(F.collect_set("label"))
    yearly_labels = (
        events.where(all_not_null(*PLACE_KEYS, "label", "first_year"))
        .withColumn("calendar", F.lit(years).cast("array<int>"))
        .select(
            *PLACE_KEYS,
            "label",
            F.explode(F.filter("calendar", covers_year)).alias("year"),
        )
        .groupBy(*PLACE_KEYS, "year")
        .agg(
            F.size(labels).cast("long").alias("events"),
            F.array_join(labels, "|").alias("labels"),
        )
    )
    return rents.join(yearly_labels, [*PLACE_KEYS, "year"], "left").fillna(
        {"events": 0}
    )


def event_impact(rents: DataFrame, events: DataFrame) -> DataFrame:
    """Compare a place's rent growth over each completed event with that of its level's mean."""
    rents = checkpoint_reliably(rents)
    level_means = rents.groupBy("area", "year").agg(F.avg("rent").alias("level"))
    rents = join_lookup(rents, level_means, ["area", "year"])

    def join_rents(df: DataFrame, year: Column, suffix: str) -> DataFrame:
        return (
            df.withColumn("year", year)
            .join(rents, [*PLACE_KEYS, "year"])
            .withColumnsRenamed({"rent": f"rent_{suffix}", "level": f"level_{suffix}"})
        )

    first_year = F.col("first_year")
    last_year = F.col("last_year")
    events_with_rents = (
        events.where(all_not_null(*_EVENT_KEYS) & (first_year <= last_year))
        .select(*_EVENT_KEYS)
        .distinct()
        .transform(join_rents, F.try_subtract(first_year, F.lit(1)), "before")
        .transform(join_rents, last_year, "after")
    )
    growth = F.col("rent_after") / F.col("rent_before")
    level_growth = F.col("level_after") / F.col("level_before")
    return events_with_rents.select(
        *_EVENT_KEYS,
        growth.alias("growth"),
        level_growth.alias("level_growth"),
        F.try_divide(growth, level_growth).alias("relative_growth"),
    )


def get_first_cap_years(events: DataFrame) -> DataFrame:
    """Return the year of each capped place's first rent cap as ``cap_year``."""
    caps = events.where(
        (F.col("label") == RENT_CAP) & all_not_null(*PLACE_KEYS, "first_year")
    )
    return caps.groupBy(*PLACE_KEYS).agg(F.min("first_year").alias("cap_year"))


def build_cap_cohorts(places: DataFrame, events: DataFrame) -> DataFrame:
    """Assign ``places``, which has one row per place, to cohorts by level and ``cap_year``.

    A capped place belongs to the cohort for its cap year, with ``is_capped`` set. A never-capped
    place is a control in every cohort of its level. The number of distinct cap years is
    validated to bound this fan-out.
    """
    caps = stage(get_first_cap_years(events))
    collect_distinct_years(caps.withColumnRenamed("cap_year", "year"))
    level_cap_years = caps.groupBy("area").agg(
        F.collect_set("cap_year").alias("level_cap_years")
    )
    is_capped = F.col("cap_year").isNotNull()
    cohorts = F.when(is_capped, F.array("cap_year")).otherwise(F.col("level_cap_years"))
    return (
        places.join(caps, list(PLACE_KEYS), "left")
        .transform(join_lookup, level_cap_years, ["area"])
        .select(
            *places.columns,
            is_capped.alias("is_capped"),
            F.explode(cohorts).alias("cap_year"),
        )
    )


def cap_event_study(
    rents: DataFrame, events: DataFrame, years_before: int = 4, years_after: int = 3
) -> DataFrame:
    """Compare rent growth in capped and control places, using the year before the cap as baseline.

    Both growth factors are geometric means. An ``effect`` near 1 in the years before the cap
    indicates parallel pre-treatment trends.
    """
    places = rents.groupBy(*PLACE_KEYS).agg(
        values_by_year(F.ln("rent")).alias("log_rents")
    )
    offsets = [
        offset for offset in range(-years_before, years_after + 1) if offset != -1
    ]
    log_rents = F.col("log_rents")
    cap_year = year_as_long("cap_year")
    log_growth = log_rents[cap_year + F.col("years_since")] - log_rents[cap_year - 1]
    capped_log_growth = F.when(F.col("is_capped"), log_growth)
    control_log_growth = F.when(~F.col("is_capped"), log_growth)
    return (
        build_cap_cohorts(places, events)
        .withColumn("years_since", F.explode(F.lit(offsets)))
        .groupBy("area", "cap_year", "years_since")
        .agg(
            F.count(capped_log_growth).alias("capped"),
            F.count(control_log_growth).alias("controls"),
            F.exp(F.avg(capped_log_growth) - F.avg(control_log_growth)).alias("effect"),
        )
        .where(all_not_null("effect"))
    )
