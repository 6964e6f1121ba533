"""Readers for the yearly series used by most reports."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import FINISHED, PLACE_KEYS, RENT
from hearthstat.operators.annual import (
    annual_homes,
    annual_rent,
    yearly_figures,
    yearly_rent,
)
from hearthstat.operators.groups import LargeGroupKeys
from hearthstat.operators.inflation import yearly_rates
from hearthstat.operators.panels import is_annual, all_not_null, union_all
from hearthstat.sources.inputs import read_input, read_panels


def read_annual_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all reported annual rents in silver layer format."""
    return annual_rent(read_input(spark, data_dir, "rent_prices"))


def read_homes_and_rent(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, LargeGroupKeys]:
    """Return annual housing completions and rents in silver format, plus the skewed place keys.

    Skew is detected from raw annual row counts, which avoids parsing or summing the figures.
    """
    panels = read_panels(spark, data_dir, FINISHED, RENT)
    annual_rows = union_all(panels.values()).where(
        is_annual() & all_not_null(*PLACE_KEYS)
    )
    skewed_keys = LargeGroupKeys.of(annual_rows.select(*PLACE_KEYS), PLACE_KEYS)
    return annual_homes(panels[FINISHED]), annual_rent(panels[RENT]), skewed_keys


def read_yearly(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Return one row per place and year, with a column per dataset (all three by default)."""
    return yearly_figures(read_panels(spark, data_dir, *datasets))


def read_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive ``rent`` per place and year, where available."""
    return yearly_rent(read_input(spark, data_dir, "rent_prices"))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one inflation ``rate`` per year, where available."""
    return yearly_rates(read_input(spark, data_dir, "consumer_index"))
