"""Rent reports: inflation adjustment, comparisons across places and local event impact."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import INTERVENTION
from hearthstat.operators import distribution, events, inflation
from hearthstat.operators.annual import interpolate_rent, slumps
from hearthstat.operators.geography import with_names
from hearthstat.plans.series import read_rates, read_rents
from hearthstat.sources.inputs import read_input, read_panels


def interpolated_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual rents per place, filling gaps from quarterly data and by interpolation.

    ``origin`` records the source of each rent. Gaps longer than five years are not filled.
    """
    return interpolate_rent(read_input(spark, data_dir, "rent_prices"))


def rent_slumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's rent drawdowns from a record high, with their depth and recovery year.

    The peak is the last year at the record high, the trough is the first year at the subsequent
    minimum, and ``depth`` is the fractional decline. ``recovery_year`` is the first observed year
    back at or above the peak rent, or null if the drawdown is ongoing.
    """
    return slumps(read_rents(spark, data_dir))


def adjusted_rent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent and adjusted price per place and year, labelled with the rent intervention.

    Equivalent to ``inflation_adjusted_rent`` without duplicate or unparseable rows, for charting.
    """
    rents = read_rents(spark, data_dir)
    rates = read_rates(spark, data_dir)
    return events.label_periods(
        inflation.adjust_yearly_rent(rents, rates), [INTERVENTION]
    )


def real_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deflate rents to the prices of the study's first year and compute real change per place.

    Inflation is compounded into a ``price_level``, which is null from the first year without a
    valid rate. ``real_index`` is 100 in the place's first year.
    """
    return inflation.deflate(read_rents(spark, data_dir), read_rates(spark, data_dir))


def inflation_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, by how much and for how long each place's rent growth exceeded inflation.

    A year is only compared if the previous year also has a rent. A ``mean_ratio`` above 1 means
    that rent grew faster than prices on average.
    """
    return inflation.compare_rent_to_inflation(
        read_rents(spark, data_dir), read_rates(spark, data_dir)
    )


def inflation_capped_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each place's rents with annual increases capped at inflation.

    ``capped_rent`` compounds from ``chain_start`` and never exceeds the actual rent.
    """
    return inflation.cap_at_inflation(
        read_rents(spark, data_dir), read_rates(spark, data_dir)
    )


def top_rent_rises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten places by rent growth per geographic level and year, with their names.

    ``growth`` is the ratio to the previous year's rent. Ties are broken by ascending place code.
    """
    top_increases = distribution.rank_top_rent_increases(read_rents(spark, data_dir))
    enriched = with_names(top_increases, read_input(spark, data_dir, "place_names"))
    return enriched.select(
        "area", "year", "position", "sub_area", "name", "rent", "growth"
    )


def rent_quintile_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between rent quintiles within each geographic level over the study period.

    Quintile 1 is the cheapest. ``share`` is the fraction of places in a starting quintile that
    ended in each destination quintile.
    """
    return distribution.count_quintile_transitions(read_rents(spark, data_dir))


def neighbourhood_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbourhood's rent relative to its city's, and its rank within the city.

    A ``premium`` of 1.2 is 20% above the city's rent. Rank 1 is the most expensive, and ties share
    a rank.
    """
    places = read_input(spark, data_dir, "place_names")
    return distribution.neighbourhood_premium(read_rents(spark, data_dir), places)


def rent_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure neighbourhood rent inequality per city and year.

    Returns the median, the max-to-min ratio and the Gini coefficient for cities with at least two
    neighbourhood rents.
    """
    places = read_input(spark, data_dir, "place_names")
    return distribution.inequality_within_cities(read_rents(spark, data_dir), places)


def rent_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rent quantiles per geographic level and year.

    Returns the 10th, 50th and 90th percentiles of annual and quarterly figures combined.
    """
    return distribution.rent_quantiles(read_input(spark, data_dir, "rent_prices"))


def reporting_places_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative distinct counts of places reporting each dataset.

    A coverage change can look like a trend, so check this before comparing years across places.
    """
    return distribution.estimate_reporting_places(read_panels(spark, data_dir))


def label_place_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each place's yearly rents with the local events active in that year.

    An event without an end year is ongoing. Overlapping events are combined into one row.
    """
    local_events = read_input(spark, data_dir, "place_events")
    return events.label_local_events(read_rents(spark, data_dir), local_events)


def event_rent_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rent growth during each local event with that of the place's geographic level.

    Growth is measured from the year before the event to its last year. A ``relative_growth`` above
    1 means that rent grew faster in the place than in its level overall.
    """
    local_events = read_input(spark, data_dir, "place_events")
    return events.event_impact(read_rents(spark, data_dir), local_events)


def rent_cap_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an event study of rent caps, using never-capped places as the control group.

    Returns one row per geographic level, cap year and relative year. An ``effect`` of 0.95 means
    that capped rents were 5% below the control group's trend.
    """
    local_events = read_input(spark, data_dir, "place_events")
    return events.cap_event_study(read_rents(spark, data_dir), local_events)
