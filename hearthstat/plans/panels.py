"""Jobs that write, upsert, deduplicate and publish the panels."""

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import DATASETS, FINISHED, PLACE_KEYS
from hearthstat.operators.geography import with_names
from hearthstat.operators.lookups import join_lookup
from hearthstat.operators.panels import is_annual, union_panel_figures
from hearthstat.operators.parts import aggregate_in_parts
from hearthstat.operators.revisions import merge_updates
from hearthstat.plans.series import read_rates, read_yearly
from hearthstat.sources.inputs import PANEL_TABLES, SCHEMAS, read_input, read_panels
from hearthstat.sources.lake import Lake, run_concurrently
from hearthstat.sources.tables import read_table, replace_table, write_table

STORE_SCHEMA = "dataset string, area string, sub_area string, year string, quarter string, figure string"
STORE_PARTITION_COLUMNS = ("dataset", "area")


def partitioned_panel_store(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the panels as one table partitioned by dataset and area; return per-partition counts."""
    panel_store = store_panels(spark, data_dir, Lake(spark, root).path("panels"))
    return panel_store.groupBy(*STORE_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sub_area").alias("codes"),
        F.count_if(is_annual()).alias("annual_rows"),
        F.count("figure").alias("filled"),
    )


def store_panels(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Overwrite the panel store. Spark reads an empty ``area`` partition value back as null."""
    return write_table(
        union_panel_figures(read_panels(spark, data_dir)), path, STORE_PARTITION_COLUMNS
    )


def read_panel_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the panel store as strings. Filters on dataset and area use partition pruning."""
    return read_table(spark, path, STORE_SCHEMA, STORE_PARTITION_COLUMNS)


def upsert_panels(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the panels, upsert all published updates, and return the merged rows.

    Each updated key keeps only its latest published figure, or none if the latest update is a
    withdrawal. All other rows are unchanged.
    """
    lake = Lake(spark, root)
    panels = read_panels(spark, data_dir)
    lake.store(
        {f"merged/{dataset}": partial(panels.get, dataset) for dataset in DATASETS}
    )
    return merge_into_panels(spark, data_dir, lake.path("merged"))


def merge_into_panels(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Merge the updates into the three panels stored in ``folder``, such as a bronze layer.

    An interrupted run leaves each panel either unchanged or fully merged, and a rerun completes
    the merge. Stored rows have no publication timestamp, so the updates must include the latest
    version of every key they affect.
    """
    updates = read_input(spark, data_dir, "figure_updates")

    def merge_panel(dataset: str) -> DataFrame:
        path = posixpath.join(folder, dataset)
        schema = SCHEMAS[PANEL_TABLES[dataset]]
        return replace_table(
            spark, path, schema, lambda target: merge_updates(target, updates, dataset)
        )

    merged = run_concurrently(
        spark, [partial(merge_panel, dataset) for dataset in DATASETS]
    )
    return union_panel_figures(dict(zip(DATASETS, merged)))


def dedupe_panel(spark: SparkSession, path: str, dataset: str = FINISHED) -> DataFrame:
    """Deduplicate the raw panel at ``path`` in place, keeping its distinct rows."""

    def deduplicate(panel: DataFrame) -> DataFrame:
        return aggregate_in_parts(panel, panel.columns, lambda df: df.distinct())

    return replace_table(spark, path, SCHEMAS[PANEL_TABLES[dataset]], deduplicate)


def yearly_place_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a wide fact table of name, rent, homes and inflation for each place and year.

    A year is included if it has at least one of the three figures. This table is intended for
    dashboards.
    """
    facts = (
        read_yearly(spark, data_dir)
        .where(F.coalesce(*DATASETS).isNotNull())
        .transform(with_names, read_input(spark, data_dir, "place_names"))
        .transform(join_lookup, read_rates(spark, data_dir), ["year"], "left")
        .select(*PLACE_KEYS, "year", "name", *DATASETS, "rate")
    )
    return write_table(facts, Lake(spark, root).path("yearly_place_facts"))
