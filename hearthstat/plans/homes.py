"""Reports on housing construction."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import FINISHED, CONSTRUCTION_DATASETS, PLACE_KEYS, STARTED
from hearthstat.operators import construction, geography
from hearthstat.operators.annual import quarters_side_by_side, reported_or_summed_homes
from hearthstat.operators.panels import union_with_label
from hearthstat.plans.series import read_yearly
from hearthstat.sources.inputs import read_input, read_panels

_SERIES_KEYS = ("dataset", *PLACE_KEYS)


def annual_homes_prefer_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual totals of homes, falling back to summed quarters if no total was reported.

    ``origin`` is 'reported' or 'summed'. Unlike in the silver layer, no year has both.
    """
    return reported_or_summed_homes(
        union_with_label(read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)),
        _SERIES_KEYS,
    )


def provisional_annual_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual totals for years with only one to three published quarters.

    The sum of a partial year looks like a sharp drop in construction. ``estimate`` divides it by
    the ``usual_share`` of those quarters in the place's earlier complete years, or by a uniform
    share if there are none. Years with a reported total need no estimate and are excluded.
    """
    quarters = quarters_side_by_side(
        union_with_label(read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)),
        _SERIES_KEYS,
    )
    return construction.project_years(quarters, _SERIES_KEYS)


def construction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance of homes started but not yet finished in each place.

    Only years with both figures are included. The balance starts at zero, so it can be negative.
    """
    return construction.running_backlog(
        read_yearly(spark, data_dir, *CONSTRUCTION_DATASETS)
    )


def homes_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report finished homes with a five-year moving average and a running peak comparison.

    A missing year reduces the sample size instead of extending the window; see ``years_used``.
    """
    return construction.smooth_homes(read_yearly(spark, data_dir, FINISHED))


def best_break_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each place's construction instead of assuming the crisis year.

    One row per place with at least seven years of data, with mean completions before and after.
    """
    return construction.find_change_point(read_yearly(spark, data_dir, FINISHED))


def quarterly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly distribution of each place's starts and completions.

    ``q1`` to ``q4`` are shares of the homes in years that have all four quarters.
    """
    quarters = quarters_side_by_side(
        union_with_label(read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)),
        _SERIES_KEYS,
    )
    return construction.seasonal_shares(quarters, _SERIES_KEYS)


def quarters_scaled_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale quarterly finished homes to integers that sum to the reported annual total.

    Covers the years with a total and four quarters that are not all zero. ``quantity`` is the
    published figure and ``scaled`` the adjusted one.
    """
    finished = read_input(spark, data_dir, "homes_finished")
    return construction.scale_quarters(quarters_side_by_side(finished))


def completion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each place's lag from starts to completions, in quarters, by cross-correlation.

    Lags of up to four years are tested. ``r`` is the best lag's correlation, over ``n`` quarters.
    """
    panels = read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)
    return construction.estimate_construction_lag(panels[STARTED], panels[FINISHED])


def homes_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cities' finished homes by county and year, with subtotals and a grand total.

    A null county or year marks a total over that dimension. Cities without a county are grouped
    under 'unknown'.
    """
    places = read_input(spark, data_dir, "place_names")
    return geography.county_totals(read_yearly(spark, data_dir, FINISHED), places)


def child_parent_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile neighbourhood sums with city totals, and city sums with county totals.

    One row per parent and year. A ``difference`` is expected when only some of the parent's
    children are ``reporting``.
    """
    places = read_input(spark, data_dir, "place_names")
    return geography.reconcile_with_children(
        read_yearly(spark, data_dir, FINISHED), places
    )
