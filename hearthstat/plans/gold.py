"""The gold layer: tables that answer the three housing questions for every place.

1. Is the place building more or fewer homes?
2. Is the number of homes built related to rent?
3. Does rent follow inflation?

``build`` writes all gold tables from the stored silver tables. Each table can also be computed
directly from the raw tables by the function of the same name.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import (
    CRISIS,
    FINISHED,
    CONSTRUCTION_DATASETS,
    INDEX,
    PANDEMIC,
    PLACE_KEYS,
    RENT,
    STARTED,
)
from hearthstat.operators.annual import annual_homes, settle_years
from hearthstat.operators.construction import before_after_means, compare_flows
from hearthstat.operators.correlation import correlate_by_position
from hearthstat.operators.events import label_periods
from hearthstat.operators.groups import LargeGroupKeys
from hearthstat.operators.inflation import adjust_for_inflation, year_end_rates
from hearthstat.operators.panels import all_not_null, union_with_label, union_all
from hearthstat.plans import silver
from hearthstat.plans.series import read_annual_rent, read_homes_and_rent, read_yearly
from hearthstat.sources.inputs import read_input, read_panels
from hearthstat.sources.lake import Lake, run_concurrently

_PLACE_SCHEMA = "area string, sub_area string"
TABLES = {
    "homes_started_vs_finished": (
        f"{_PLACE_SCHEMA}, year int, started bigint, finished bigint, gap bigint,"
        " mean_before double, mean_after double"
    ),
    "homes_before_after_crisis": (
        f"{_PLACE_SCHEMA}, n_before bigint, mean_before double, n_after bigint, mean_after double"
    ),
    "rent_timeline": f"{_PLACE_SCHEMA}, year int, amount double, labels string",
    "supply_rent_correlation_by_position": f"{_PLACE_SCHEMA}, n bigint, r double",
    "year_end_inflation": "year int, value double, label string",
    "inflation_adjusted_rent": f"{_PLACE_SCHEMA}, year int, amount double, adjusted_price double",
}
# Rebuilt incrementally: these are expensive, and each place's rows depend only on its own data.
_AMENDED_BY_PLACE = (
    "homes_started_vs_finished",
    "homes_before_after_crisis",
    "supply_rent_correlation_by_position",
)

# Ignore floating-point noise when checking whether a rent exceeds its adjusted price.
_TOLERANCE = 1e-6


def homes_started_vs_finished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: compare annual homes started and finished with the pre- and post-crisis means.

    One row per place and year. ``gap`` is started minus finished; the two means are of finished
    homes and are repeated on every row for the place.
    """
    return compare_flows(read_yearly(spark, data_dir, *CONSTRUCTION_DATASETS))


def homes_before_after_crisis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: compute the mean number of homes finished per year before and after the crisis.

    One row per place. The crisis year is excluded from both means, and a year with conflicting
    totals counts once per total.
    """
    return before_after_means(
        annual_homes(read_input(spark, data_dir, "homes_finished"))
    )


def homes_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: label each annual total of homes started and finished with that year's event.

    ``label`` is 'crisis', 'pandemic' or null. A year with conflicting totals has one row per total.
    """
    homes = annual_homes(
        union_with_label(read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)),
        ["dataset", *PLACE_KEYS],
    )
    labelled = label_periods(
        homes.where(all_not_null("year")).drop("reported"), [CRISIS, PANDEMIC]
    )
    return labelled.withColumnRenamed("labels", "label")


def rent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: label each annual rent with that year's events.

    ``labels`` joins 'crisis', 'intervention' and 'pandemic' with '|', and is null in other years.
    """
    return _build_timeline(read_annual_rent(spark, data_dir))


def supply_rent_correlation_by_position(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Question 2: correlate finished homes with rent, aligning the series by row position.

    One row per place that has both series. ``r`` is null if either aligned series is constant.
    """
    homes, rents, large_keys = read_homes_and_rent(spark, data_dir)
    return correlate_by_position(homes, rents, large=large_keys)


def year_end_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: return each year's December inflation rate, labelled with events.

    A year with multiple December records has multiple rows; a year with none is omitted.
    """
    return year_end_rates(read_input(spark, data_dir, "consumer_index"))


def inflation_adjusted_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: compare each rent with the previous rent adjusted for current-year inflation.

    Where ``amount`` exceeds ``adjusted_price``, rent rose faster than inflation. Years
    without a December rate are excluded.
    """
    index = read_input(spark, data_dir, "consumer_index")
    return adjust_for_inflation(read_annual_rent(spark, data_dir), index)


def gold_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver and gold from the raw tables and return one summary row per place."""
    lake = Lake(spark, root)
    silver.build(lake, silver.read_raw(spark, data_dir))
    build(lake)
    return summarise(lake)


def gold_from_silver(spark: SparkSession, root: str) -> DataFrame:
    """Build gold from the silver tables under ``root`` and return one summary row per place."""
    lake = Lake(spark, root)
    build(lake)
    return summarise(lake)


def build(lake: Lake, amendment: silver.Amendment | None = None) -> None:
    """Write all gold tables from the lake's silver tables.

    If silver came from an ``amendment``, the construction tables are recomputed for the rebuilt
    places and copied from the previous version for the rest. Adjusted rents are always fully
    recomputed, because an inflation rate affects all places.
    """
    source_lake = amendment.rebuilt if amendment else lake
    rent, started, finished = (
        silver.read(source_lake, name) for name in (RENT, STARTED, FINISHED)
    )
    all_rent = silver.read(lake, RENT) if amendment else rent
    index = silver.read(lake, INDEX)
    homes = {STARTED: started, FINISHED: finished}

    def build_table(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        if amendment is None or name not in _AMENDED_BY_PLACE:
            return builder()
        return builder().unionByName(
            amendment.places.cleared(read(amendment.earlier, name))
        )

    def write_tables(**builders: Callable[[], DataFrame]) -> None:
        lake.store(
            {
                f"gold/{name}": partial(build_table, name, builders[name])
                for name in builders
            }
        )

    def write_order_independent_tables() -> None:
        write_tables(
            homes_started_vs_finished=partial(settle_years, homes, then=compare_flows),
            homes_before_after_crisis=partial(before_after_means, finished),
            rent_timeline=partial(_build_timeline, all_rent),
            year_end_inflation=partial(year_end_rates, index),
        )

    def write_order_dependent_tables() -> None:
        large_keys = LargeGroupKeys.of(
            union_all([all_rent, finished]).select(*PLACE_KEYS), PLACE_KEYS
        )
        correlate = partial(correlate_by_position, finished, rent, large=large_keys)
        write_tables(
            supply_rent_correlation_by_position=correlate,
            inflation_adjusted_rent=partial(
                adjust_for_inflation, all_rent, index, large=large_keys
            ),
        )

    run_concurrently(
        lake.spark, [write_order_dependent_tables, write_order_independent_tables]
    )


def read(lake: Lake, name: str) -> DataFrame:
    """Read a gold table by its name in ``TABLES``."""
    return lake.read(f"gold/{name}", TABLES[name])


def summarise(lake: Lake) -> DataFrame:
    """Summarise each place with rents or finished homes, using one shuffle and no joins.

    ``above`` counts the rents that exceed their adjusted price, out of ``compared``.
    """
    combined = union_all(
        [
            *(silver.read(lake, name).select(*PLACE_KEYS) for name in (RENT, FINISHED)),
            read(lake, "homes_before_after_crisis"),
            read(lake, "supply_rent_correlation_by_position"),
            read(lake, "inflation_adjusted_rent"),
        ]
    )
    return combined.groupBy(*PLACE_KEYS).agg(
        *(F.max(name).alias(name) for name in ("mean_before", "mean_after", "r")),
        F.count_if(all_not_null("amount", "adjusted_price")).alias("compared"),
        F.count_if(F.col("amount") - F.col("adjusted_price") > _TOLERANCE).alias(
            "above"
        ),
    )


def _build_timeline(rent: DataFrame) -> DataFrame:
    return label_periods(rent.where(all_not_null("year")))
