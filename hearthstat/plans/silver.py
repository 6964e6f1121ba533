"""Silver layer: convert raw tables to typed annual and monthly series, sorted chronologically."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import (
    DATASETS,
    FINISHED,
    CONSTRUCTION_DATASETS,
    INDEX,
    MEASURES,
    PLACE_KEYS,
    RENT,
    STARTED,
)
from hearthstat.operators.annual import annual_homes, annual_rent, monthly_index
from hearthstat.operators.exclusion import KeyBloomFilter
from hearthstat.operators.groups import SkewAwareGroups, sort_skew_aware
from hearthstat.operators.panels import union_with_label
from hearthstat.plans import bronze
from hearthstat.sources.inputs import SCHEMAS, read_input, read_panels
from hearthstat.sources.lake import Lake
from hearthstat.sources.tables import replace_table

# Columns following the place keys. ``reported`` distinguishes a reported total from a sum of
# quarters, so that the gold layer can choose between the two.
_HOMES_COLUMNS = "year int, quantity bigint, reported boolean"
TABLES = {
    RENT: "year int, amount double",
    STARTED: _HOMES_COLUMNS,
    FINISHED: _HOMES_COLUMNS,
    INDEX: "year int, month int, value double",
}


class Amendment(NamedTuple):
    """An incremental update: ``rebuilt`` silver panels for ``places``, ``earlier`` for the rest."""

    earlier: Lake
    places: KeyBloomFilter
    rebuilt: Lake


def silver_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build typed, sorted silver tables from the four raw tables and return summary statistics.

    The summary has one row per table with its row count, the count and sum of its non-null
    figures, and its year range.
    """
    lake = Lake(spark, root)
    build(lake, read_raw(spark, data_dir))
    return _summarise(lake)


def silver_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Like ``silver_load``, but read from the existing bronze tables under ``root``."""
    lake = Lake(spark, root)
    build(lake, read_bronze(lake))
    return _summarise(lake)


def silver_annual_rent(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return each place's reported annual rents, cast to numeric types.

    Quarterly rents are excluded. An unparseable year or amount becomes null and the row is kept.
    """
    lake = Lake(spark, root)
    build(lake, read_panels(spark, data_dir, RENT))
    return read(lake, RENT)


def silver_annual_homes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return reported and summed annual housing totals, keeping both if they differ."""
    lake = Lake(spark, root)
    build(lake, read_panels(spark, data_dir, *CONSTRUCTION_DATASETS))
    return union_with_label(
        {dataset: read(lake, dataset) for dataset in CONSTRUCTION_DATASETS}
    ).drop("reported")


def type_index_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Overwrite the raw monthly index at ``path`` with a typed, sorted version."""
    return replace_table(
        spark, path, SCHEMAS["consumer_index"], partial(_build_silver_table, INDEX)
    )


def read_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four raw tables, keyed by their names in ``TABLES``. All are validated up front."""
    return {
        **read_panels(spark, data_dir),
        INDEX: read_input(spark, data_dir, "consumer_index"),
    }


def read_bronze(lake: Lake) -> dict[str, DataFrame]:
    """Read the four raw tables from the lake's bronze layer."""
    return {name: bronze.read(lake, name) for name in TABLES}


def build(
    lake: Lake, raw: Mapping[str, DataFrame], keys: Sequence[str] = PLACE_KEYS
) -> None:
    """Build and write a silver table for each of the ``raw`` tables."""
    lake.store(
        {
            f"silver/{name}": partial(_build_silver_table, name, raw[name], keys)
            for name in raw
        }
    )


def amend(lake: Lake, amendment: Amendment) -> None:
    """Write the three full silver panels, merging rebuilt places with the other existing rows."""

    def merge_panel(name: str) -> DataFrame:
        existing = read(amendment.earlier, name)
        rebuilt = read(amendment.rebuilt, name)
        merged = amendment.places.cleared(existing).unionByName(rebuilt)
        # File read order is not guaranteed. One task per file keeps each sort at its original size.
        num_files = len(existing.inputFiles()) + len(rebuilt.inputFiles())
        return sort_skew_aware(
            merged, *PLACE_KEYS[::-1], "year", MEASURES[name], partitions=num_files
        )

    lake.store({f"silver/{name}": partial(merge_panel, name) for name in DATASETS})


def read(lake: Lake, name: str, keys: Sequence[str] = PLACE_KEYS) -> DataFrame:
    """Read a silver table by its name in ``TABLES``."""
    key_fields = [] if name == INDEX else [f"{key} string" for key in keys]
    return lake.read(f"silver/{name}", ", ".join([*key_fields, TABLES[name]]))


def _build_silver_table(
    name: str, raw: DataFrame, keys: Sequence[str] = PLACE_KEYS
) -> DataFrame:
    if name == INDEX:
        return sort_skew_aware(monthly_index(raw), "year", "month")
    if name == RENT:
        return SkewAwareGroups.of(annual_rent(raw, keys), keys).sorted_rows(
            ["year", "amount"]
        )
    return annual_homes(raw, keys, ordered=True)


def _summarise(lake: Lake) -> DataFrame:
    summaries = {
        name: read(lake, name).agg(
            F.count("*").alias("row_count"),
            F.count(measure).alias("filled"),
            F.sum(F.col(measure).cast("double")).alias("total"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        for name, measure in {**MEASURES, INDEX: "value"}.items()
    }
    return union_with_label(summaries, "table_name")
