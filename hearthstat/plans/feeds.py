"""Scheduled streaming jobs that incrementally process the data landed since their last run."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans.series import read_annual_rent
from hearthstat.sources.inputs import read_input
from hearthstat.streaming import figures
from hearthstat.streaming.downloads import record_history
from hearthstat.streaming.index import index_revisions
from hearthstat.streaming.job import read_arrivals


def update_record_history(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Append the records of newly landed indicator downloads to the raw history."""
    return record_history(
        read_arrivals(spark, landing, "indicator_downloads"), folder
    ).catch_up()


def update_current_figures(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Refresh the current value of each figure from newly landed updates."""
    return figures.current_figures(_read_updates(spark, landing), folder).catch_up()


def update_annual_homes(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Refresh the annual totals of homes started and finished from newly landed updates."""
    return figures.annual_homes(_read_updates(spark, landing), folder).catch_up()


def update_adjusted_rent(
    spark: SparkSession, landing: str, folder: str, data_dir: str
) -> DataFrame:
    """Refresh the inflation-adjusted rents from newly landed updates."""
    index = read_input(spark, data_dir, "consumer_index")
    return figures.adjusted_rent(
        _read_updates(spark, landing), folder, index
    ).catch_up()


def update_index_revisions(
    spark: SparkSession, landing: str, folder: str, data_dir: str
) -> DataFrame:
    """Refresh the consumer price index and the adjusted rents from newly landed rates."""
    updates = read_arrivals(spark, landing, "index_updates")
    rents = read_annual_rent(spark, data_dir)
    index = read_input(spark, data_dir, "consumer_index")
    return index_revisions(updates, folder, rents, index).catch_up()


def update_daily_counts(spark: SparkSession, landing: str, folder: str) -> DataFrame:
    """Refresh the feed's daily counts of updates, withdrawals and late arrivals."""
    return figures.daily_update_counts(_read_updates(spark, landing), folder).catch_up()


def update_revision_alerts(
    spark: SparkSession, landing: str, folder: str, threshold: float = 0.1
) -> DataFrame:
    """Raise and clear alerts on heavily revised figures based on newly landed updates."""
    return figures.revision_alerts(
        _read_updates(spark, landing), folder, threshold
    ).catch_up()


def _read_updates(spark: SparkSession, landing: str) -> DataFrame:
    return read_arrivals(spark, landing, "figure_updates")
