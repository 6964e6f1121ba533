"""Trends in housing starts and completions.

``yearly`` is the output of ``annual.yearly_figures`` and ``quarters`` the output of
``annual.quarters_side_by_side``. Both have one row per place and year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import (
    BREAK_YEAR,
    FINISHED,
    CONSTRUCTION_DATASETS,
    PLACE_KEYS,
    QUARTERS,
    STARTED,
)
from hearthstat.functions.numbers import integer_divide
from hearthstat.functions.statistics import pearson
from hearthstat.functions.years import year_window, year_as_long
from hearthstat.operators.annual import QUARTER_COLUMNS
from hearthstat.operators.groups import group_window
from hearthstat.operators.panels import (
    cast_panel_with_valid_year,
    is_quarterly,
    all_not_null,
    union_all,
)

# Scores and correlations this close to the maximum count as ties; the earliest candidate is chosen.
_TIE_TOLERANCE = 1e-9

# Pseudocount added to each quarter's seasonal weight to limit the influence of a short history.
_PRIOR_HOMES = 5


def compare_flows(
    yearly: DataFrame, keys: Sequence[str] = PLACE_KEYS, break_year: int = BREAK_YEAR
) -> DataFrame:
    """Compare yearly starts and completions, with mean completions before and after the break."""
    before, after = _split_at_break_year(F.col(FINISHED), break_year)
    series_window = group_window(keys)
    return yearly.select(
        *keys,
        "year",
        STARTED,
        FINISHED,
        (F.col(STARTED) - F.col(FINISHED)).alias("gap"),
        F.avg(before).over(series_window).alias("mean_before"),
        F.avg(after).over(series_window).alias("mean_after"),
    )


def before_after_means(
    homes: DataFrame, keys: Sequence[str] = PLACE_KEYS, break_year: int = BREAK_YEAR
) -> DataFrame:
    """Count and average annual quantities strictly before and after ``break_year``."""
    before, after = _split_at_break_year(F.col("quantity"), break_year)
    return (
        homes.where(all_not_null("year", "quantity"))
        .groupBy(*keys)
        .agg(
            F.count(before).alias("n_before"),
            F.avg(before).alias("mean_before"),
            F.count(after).alias("n_after"),
            F.avg(after).alias("mean_after"),
        )
    )


def find_change_point(yearly: DataFrame, min_years: int = 3) -> DataFrame:
    """Find the year that best splits each place's completions into two segments.

    Each candidate year is scored by the variance that the two segment means explain. Each
    segment needs at least ``min_years`` values.
    """
    prior_window = year_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = year_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segment_totals = yearly.where(all_not_null(FINISHED)).select(
        *PLACE_KEYS,
        "year",
        F.count("*").over(prior_window).alias("m"),
        F.sum(FINISHED).over(prior_window).alias("sum_before"),
        (F.count("*").over(full_window) - 1).alias("others"),
        (F.sum(FINISHED).over(full_window) - F.col(FINISHED)).alias("sum_others"),
    )
    m, n = F.col("m"), F.col("others") - F.col("m")
    mean_before = F.col("sum_before") / m
    mean_after = (F.col("sum_others") - F.col("sum_before")) / n
    candidates = segment_totals.where((m >= min_years) & (n >= min_years)).select(
        *PLACE_KEYS,
        F.col("year").alias("break_year"),
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        (m * n / (m + n) * F.pow(mean_before - mean_after, 2)).alias("score"),
    )
    tie_threshold = F.max("score").over(Window.partitionBy(*PLACE_KEYS)) * (
        1 - _TIE_TOLERANCE
    )
    return _first_per_place(
        candidates,
        F.col("score") >= tie_threshold,
        "break_year",
        "mean_before",
        "mean_after",
    )


def running_backlog(yearly: DataFrame) -> DataFrame:
    """Compute cumulative starts minus completions over the years that have both values."""
    started = F.sum(STARTED).over(year_window())
    finished = F.sum(FINISHED).over(year_window())
    return yearly.where(all_not_null(STARTED, FINISHED)).select(
        *PLACE_KEYS,
        "year",
        started.alias("started_to_date"),
        finished.alias("finished_to_date"),
        (started - finished).alias("backlog"),
        F.try_divide(finished, started).alias("completion_share"),
    )


def smooth_homes(yearly: DataFrame, years: int = 5) -> DataFrame:
    """Return completions with their running peak and trailing mean over calendar ``years``."""
    trailing_window = year_window().rangeBetween(1 - years, 0)
    highest_then_earliest = F.struct(FINISHED, -year_as_long())
    return yearly.where(all_not_null(FINISHED)).select(
        *PLACE_KEYS,
        "year",
        FINISHED,
        F.avg(FINISHED).over(trailing_window).alias("moving_mean"),
        F.count("*").over(trailing_window).alias("years_used"),
        F.max(FINISHED).over(year_window()).alias("peak"),
        F.max_by("year", highest_then_earliest).over(year_window()).alias("peak_year"),
    )


def seasonal_shares(quarters: DataFrame, keys: Sequence[str] = PLACE_KEYS) -> DataFrame:
    """Compute each quarter's share of homes across complete years, and the peak quarter."""
    sums = [F.sum(name) for name in QUARTER_COLUMNS]
    shares = [
        F.try_divide(part, sum(sums)).alias(q) for q, part in zip(QUARTER_COLUMNS, sums)
    ]
    peak_quarter = F.array_position(F.array(*sums), F.greatest(*sums)).cast("int")
    return (
        quarters.where(all_not_null(*QUARTER_COLUMNS))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("complete_years"),
            *shares,
            peak_quarter.alias("peak_quarter"),
        )
    )


def project_years(quarters: DataFrame, keys: Sequence[str] = PLACE_KEYS) -> DataFrame:
    """Estimate missing totals for partially reported years from earlier years' seasonality."""
    values = [F.col(name) for name in QUARTER_COLUMNS]
    prior_window = year_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    past_totals = (
        F.sum(F.when(all_not_null(*QUARTER_COLUMNS), value)).over(prior_window)
        for value in values
    )
    seasonal_weights = [
        F.coalesce(total, F.lit(0)) + _PRIOR_HOMES for total in past_totals
    ]

    def sum_over_published(terms: Sequence[Column | int]) -> Column:
        pairs = zip(values, terms, strict=True)
        return sum(
            F.when(value.isNotNull(), term).otherwise(0) for value, term in pairs
        )

    metrics = {
        "quarters": sum_over_published([1] * len(values)),
        "published": sum_over_published(values),
        "usual_share": sum_over_published(seasonal_weights) / sum(seasonal_weights),
    }
    estimate = F.col("published") / F.col("usual_share")
    return (
        quarters.withColumns(metrics)
        .where(~all_not_null("total") & F.col("quarters").between(1, len(values) - 1))
        .select(*keys, "year", *metrics, estimate.alias("estimate"))
    )


def scale_quarters(quarters: DataFrame) -> DataFrame:
    """Allocate each reported total to its quarters as integers by the largest remainder method."""
    values = [F.col(name) for name in QUARTER_COLUMNS]
    total, quarter_sum = F.col("total"), sum(values)
    floors = [integer_divide(total * value, quarter_sum) for value in values]
    remainders = [(total * value) % quarter_sum for value in values]
    unallocated = total - sum(floors)

    def scale_quarter(index: int) -> Column:
        remainder = remainders[index]
        ranks_higher = [other >= remainder for other in remainders[:index]]
        ranks_higher += [other > remainder for other in remainders[index + 1 :]]
        rounds_up = sum(flag.cast("int") for flag in ranks_higher) < unallocated
        return F.struct(
            F.lit(index + 1).alias("quarter"),
            values[index].alias("quantity"),
            (floors[index] + rounds_up.cast("long")).alias("scaled"),
        )

    scalable = quarters.where(all_not_null("total") & (quarter_sum > 0))
    scaled = F.array(*(scale_quarter(index) for index in range(len(values))))
    return scalable.select(*PLACE_KEYS, "year", F.inline(scaled))


def estimate_construction_lag(
    started: DataFrame, finished: DataFrame, max_lag: int = 16, min_pairs: int = 12
) -> DataFrame:
    """Find each place's lag in quarters that maximises the correlation of starts and completions.

    Takes the two raw panels. The first aggregation reduces them to one row per place and
    calendar year, and all later steps reuse a single partitioning by place.
    """
    combined = union_all(
        cast_panel_with_valid_year(panel.where(is_quarterly())).withColumnRenamed(
            "quantity", name
        )
        for name, panel in {STARTED: started, FINISHED: finished}.items()
    )
    quarterly = _quarters_by_place(combined)
    lag_window = (
        Window.partitionBy(*PLACE_KEYS).orderBy("period").rangeBetween(-max_lag, -1)
    )
    starts = F.collect_list(F.struct(F.col("period").alias("start"), STARTED)).over(
        lag_window
    )
    correlations = (
        quarterly.withColumn("starts", starts)
        .where(all_not_null(FINISHED))
        .select(*PLACE_KEYS, "period", FINISHED, F.inline("starts"))
        .where(all_not_null(STARTED))
        .groupBy(
            *PLACE_KEYS,
            (F.col("period") - F.col("start")).cast("int").alias("lag_quarters"),
        )
        .agg(
            F.count("*").alias("n"), pearson(F.col(STARTED), F.col(FINISHED)).alias("r")
        )
        .where((F.col("n") >= min_pairs) & all_not_null("r"))
    )
    tie_threshold = F.max("r").over(Window.partitionBy(*PLACE_KEYS)) - _TIE_TOLERANCE
    return _first_per_place(
        correlations, F.col("r") >= tie_threshold, "lag_quarters", "n", "r"
    )


def _quarters_by_place(df: DataFrame) -> DataFrame:
    """Return the maximum non-negative starts and completions per ``period``, partitioned by place.

    The keys are wider than the values, so a year's quarters stay in one row for both shuffles.
    """

    def max_non_negative(name: str, quarter: str) -> Column:
        homes = F.max(F.when(F.col("quarter") == quarter, F.col(name)))
        return F.when(homes >= 0, homes).alias(f"{name}_{quarter}")

    def build_period_struct(quarter: str) -> Column:
        values = (
            F.col(f"{name}_{quarter}").alias(name) for name in CONSTRUCTION_DATASETS
        )
        return F.struct((4 * year_as_long() + int(quarter)).alias("period"), *values)

    # Set the partition count explicitly, or AQE would coalesce these compact rows into fewer tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.groupBy(*PLACE_KEYS, "year")
        .agg(
            *(
                max_non_negative(name, quarter)
                for name in CONSTRUCTION_DATASETS
                for quarter in QUARTERS
            )
        )
        .repartition(num_partitions, *PLACE_KEYS)
        .select(*PLACE_KEYS, F.inline(F.array(*map(build_period_struct, QUARTERS))))
        .where(all_not_null(STARTED) | all_not_null(FINISHED))
    )


def _split_at_break_year(value: Column, break_year: int) -> tuple[Column, Column]:
    year = F.col("year")
    return F.when(year < break_year, value), F.when(year > break_year, value)


def _first_per_place(
    candidates: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return each place's first candidate matching ``condition``, ordered by ``columns``."""
    return (
        candidates.withColumn("qualifies", condition)
        .where("qualifies")
        .groupBy(*PLACE_KEYS)
        .agg(F.min(F.struct(*columns)).alias("first"))
        .select(*PLACE_KEYS, "first.*")
    )
