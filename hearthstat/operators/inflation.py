"""Inflation adjustment of rents, and comparisons of rent growth with inflation.

A price ``index`` is a monthly series of year-over-year percentage changes, so December's value is
the annual inflation rate. ``rates`` holds one such value per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import CRISIS, DECEMBER, FIRST_YEAR, PANDEMIC, PLACE_KEYS
from hearthstat.functions.numbers import apply_percent, finite_or_null, percent_factor
from hearthstat.functions.years import (
    year_window,
    year_as_long,
    period_labels,
    lag_by_years,
)
from hearthstat.operators.annual import monthly_index
from hearthstat.operators.groups import SkewAwareGroups, LargeGroupKeys
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import all_not_null

# Rent growth must exceed inflation by more than floating-point error to count as above it.
_ABOVE_INFLATION_THRESHOLD = 1.000000001


def select_month(index: DataFrame, month: int = DECEMBER) -> DataFrame:
    """Return the (year, value) rows for ``month``, keeping duplicates and null values."""
    month_df = monthly_index(index.where(F.col("month") == month))
    return month_df.where(all_not_null("year")).select("year", "value")


def yearly_rates(index: DataFrame, month: int = DECEMBER) -> DataFrame:
    """Return the maximum finite value for ``month`` as ``rate``, for each year that has one."""
    max_rate = F.max(finite_or_null(F.col("value"))).alias("rate")
    return (
        select_month(index, month)
        .groupBy("year")
        .agg(max_rate)
        .where(all_not_null("rate"))
    )


def year_end_rates(index: DataFrame, since: int = FIRST_YEAR) -> DataFrame:
    """Return the December rows from ``since`` onwards, labelling crisis and pandemic years."""
    recent = select_month(index).where(F.col("year") >= since)
    return recent.withColumn("label", period_labels(F.col("year"), [CRISIS, PANDEMIC]))


def adjust_for_inflation(
    rents: DataFrame,
    index: DataFrame,
    keys: Sequence[str] = PLACE_KEYS,
    month: int = DECEMBER,
    large: LargeGroupKeys | None = None,
    with_rate: bool = False,
) -> DataFrame:
    """Return annual rents with ``adjusted_price``, the previous rent indexed by this year's rate.

    Each rent row is joined to every index row for ``month`` in its year, so unmatched years are
    dropped. The rate is applied once and never compounded, however old the previous row is.
    Pass ``large`` to reuse precomputed large-group keys.
    """
    joined = join_lookup(rents, select_month(index, month), ["year"])
    groups = SkewAwareGroups.of(joined, keys, large or LargeGroupKeys.of(rents, keys))
    lagged = groups.lag("amount", ["year", "amount", "value"], "previous").rows()
    adjusted_price = apply_percent(F.col("previous"), F.col("value"))
    rate_cols = [F.col("value").alias("rate")] if with_rate else []
    return lagged.select(
        *keys, "year", "amount", *rate_cols, adjusted_price.alias("adjusted_price")
    )


def adjust_yearly_rent(rents: DataFrame, rates: DataFrame) -> DataFrame:
    """Adjust rents like ``adjust_for_inflation``, for series with one rent and rate per year."""
    adjusted_price = apply_percent(F.lag("rent").over(year_window()), F.col("rate"))
    return join_lookup(rents, rates, ["year"]).select(
        *PLACE_KEYS,
        "year",
        F.col("rent").alias("amount"),
        adjusted_price.alias("adjusted_price")
    )


def price_levels(rates: DataFrame, base_year: int = FIRST_YEAR) -> DataFrame:
    """Compound rates after ``base_year`` into price levels, until one is missing or invalid."""
    # An unpartitioned window is safe here: it holds one row per calendar year.
    running_window = Window.orderBy("year")
    return (
        rates.where((F.col("year") > base_year) & (F.col("rate") > -100))
        .select(
            "year",
            F.product(percent_factor(F.col("rate")))
            .over(running_window)
            .alias("price_level"),
            (F.count("*").over(running_window) == year_as_long() - base_year).alias(
                "unbroken"
            ),
        )
        .where("unbroken")
        .drop("unbroken")
    )


def deflate(
    rents: DataFrame, rates: DataFrame, base_year: int = FIRST_YEAR
) -> DataFrame:
    """Convert rents to ``base_year`` prices and add an index that starts at 100 for each place."""
    year = F.col("year")
    real_rent = F.col("real_rent")
    price_level = F.when(year == base_year, 1.0).otherwise(F.col("price_level"))
    return (
        join_lookup(rents, price_levels(rates, base_year), ["year"], "left")
        .where(year >= base_year)
        .select(*PLACE_KEYS, "year", "rent", price_level.alias("price_level"))
        .withColumn("real_rent", F.try_divide("rent", "price_level"))
        .withColumn(
            "real_index",
            F.try_divide(100 * real_rent, F.first(real_rent).over(year_window())),
        )
    )


def compare_rent_to_inflation(rents: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarise per place how often, by how much and how long rent growth exceeded inflation."""
    rent = F.col("rent")
    rate = F.col("rate")
    is_above = F.col("above")
    run_length = F.col("run")
    compared = (
        join_lookup(rents, rates.where(rate > -100), ["year"], "left")
        .withColumn(
            "ratio", F.try_divide(rent, apply_percent(lag_by_years(rent), rate))
        )
        .where(all_not_null("ratio"))
        .withColumn("above", F.col("ratio") > _ABOVE_INFLATION_THRESHOLD)
        .withColumn("starts_run", ~lag_by_years(is_above).eqNullSafe(True))
        .withColumn("run_start", _latest_year_with(F.col("starts_run")))
        .withColumn("run", F.when(is_above, year_as_long() - F.col("run_start") + 1))
    )
    longest_then_earliest = F.when(is_above, F.struct(-run_length, "run_start"))
    return compared.groupBy(*PLACE_KEYS).agg(
        F.count("*").alias("years_compared"),
        F.count_if(is_above).alias("years_above"),
        F.avg("ratio").alias("mean_ratio"),
        F.zeroifnull(F.max(run_length)).alias("longest_run"),
        F.min_by("run_start", longest_then_earliest).alias("run_start"),
    )


def cap_at_inflation(rents: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each place's rents with annual increases capped at inflation.

    Each capped rent is derived from the previous one. The chain resets to the actual rent after a
    missing year and in any year without a rate.
    """
    starts_chain = lag_by_years(F.col("rent")).isNull() | F.col("rate").isNull()
    chained = (
        join_lookup(rents, rates, ["year"], "left")
        .withColumn("starts_chain", starts_chain)
        .withColumn("chain_start", _latest_year_with(F.col("starts_chain")))
    )
    chain_history = F.collect_list(F.struct("rent", "rate")).over(
        year_window([*PLACE_KEYS, "chain_start"])
    )
    # ``least`` skips nulls, so the first year of a chain uses the actual rent.
    capped_rent = F.aggregate(
        chain_history,
        F.lit(None).cast("double"),
        lambda acc, x: F.least(x["rent"], apply_percent(acc, x["rate"])),
    )
    return chained.select(
        *PLACE_KEYS, "year", "rent", capped_rent.alias("capped_rent"), "chain_start"
    )


def summarise_index_years(entries: DataFrame) -> DataFrame:
    """Return the mean monthly rate, December rate and peak month per series and year."""
    month, rate = F.col("month"), F.col("rate")
    monthly_rates = (
        entries.where(all_not_null("year", "value") & month.between(1, DECEMBER))
        .groupBy("series", "year", "month")
        .agg(F.max("value").alias("rate"))
    )
    return monthly_rates.groupBy("series", "year").agg(
        F.count("*").alias("months"),
        F.round(F.avg(rate), 6).alias("mean_rate"),
        F.max(F.when(month == DECEMBER, rate)).alias("december_rate"),
        F.max_by(month, F.struct(rate, -month)).cast("int").alias("peak_month"),
    )


def _latest_year_with(condition: Column) -> Column:
    """Return the place's latest year, up to the current row, in which ``condition`` is true."""
    return F.max(F.when(condition, F.col("year"))).over(year_window())
