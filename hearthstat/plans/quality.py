"""Data quality reports on the raw panels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import DATASETS, CONSTRUCTION_DATASETS
from hearthstat.operators import quality
from hearthstat.plans.panels import STORE_SCHEMA
from hearthstat.plans.series import read_yearly
from hearthstat.sources.inputs import read_input, read_panels
from hearthstat.sources.lake import Lake


def validate_panels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cast and write the valid rows; quarantine and return the invalid rows with a reason.

    The reason is the first check that fails: 'place', 'year', 'quarter', 'missing' for a blank or
    suppressed figure, 'unreadable', or 'range' for negative homes or a rent that is not positive.
    """
    lake = Lake(spark, root)
    panels = read_panels(spark, data_dir)
    valid_builders = {
        f"validated/{dataset}": partial(quality.accepted_rows, panel, dataset)
        for dataset, panel in panels.items()
    }
    lake.store(
        {
            **valid_builders,
            "validated/quarantine": partial(quality.rejected_rows, panels),
        }
    )
    return lake.read("validated/quarantine", f"{STORE_SCHEMA}, reason string")


def annual_total_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years whose reported total of homes differs from the sum of their quarters.

    Fewer than four ``quarters`` indicates a partial year; more ``quarter_rows`` than quarters
    indicates duplicate rows.
    """
    return quality.find_total_conflicts(
        read_panels(spark, data_dir, *CONSTRUCTION_DATASETS)
    )


def conflicting_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting figures for the same place and period, which violate the assumed key.

    Figures are compared numerically, so duplicates and formatting differences are not conflicts.
    """
    return quality.find_figure_conflicts(read_panels(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing years within each series, which distort year-over-year comparisons.

    One row per dataset, place and gap. Leading and trailing missing years do not count as gaps.
    """
    return quality.find_year_gaps(read_yearly(spark, data_dir), DATASETS)


def place_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes present only in the panels or only in the place lookup, and suggest corrections.

    Codes are always compared as exact strings, so a padded code is treated as a separate place
    until it is corrected.
    """
    places = read_input(spark, data_dir, "place_names")
    return quality.audit_codes(read_panels(spark, data_dir), places)


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rent outliers within each place and year, such as misplaced decimal points.

    A figure is flagged if it is over four times, or under a quarter of, the ``typical`` value: the
    lower median of a year with at least three figures.
    """
    return quality.find_rent_outliers(read_input(spark, data_dir, "rent_prices"))
