"""The bronze layer: parse downloaded documents into raw tables, preserving the source text.

Only the latest valid download of each URL is loaded. Invalid downloads and malformed records
never fail a load; they are recorded under ``<root>/rejects``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.domain import (
    DATASETS,
    GENERAL_SERIES,
    INDEX,
    MEASURES,
    NEIGHBOURHOOD,
    RENT,
)
from hearthstat.operators.downloads import bad_downloads, drop_superseded
from hearthstat.operators.panels import union_with_label, union_panel_figures
from hearthstat.sources import documents
from hearthstat.sources.inputs import PANEL_TABLES, SCHEMAS, read_input
from hearthstat.sources.lake import Lake, run_concurrently
from hearthstat.sources.scratch import checkpoint_reliably, stage
from hearthstat.sources.tables import write_table

TABLES = {
    **{dataset: SCHEMAS[table] for dataset, table in PANEL_TABLES.items()},
    "neighbourhoods": "code string, name string",
    INDEX: SCHEMAS["consumer_index"],
}


def bronze_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the downloads into the five bronze tables and return their row counts.

    Returns one row per table with its total rows, distinct rows, and rows with a non-null figure
    or name (``filled``). A sudden change in these counts is the first sign of a broken source.
    """
    lake = Lake(spark, root)
    build(lake, data_dir)
    return union_with_label(
        {name: _count_rows(read(lake, name)) for name in TABLES}, "table_name"
    )


def bronze_indicator_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the indicator documents into the three raw panels and return their rows.

    Records may be arrays or objects. Nothing is trimmed, cast or deduplicated, and numbers
    keep their source formatting.
    """
    lake = Lake(spark, root)
    load_indicators(lake, read_input(spark, data_dir, "indicator_downloads"))
    return union_panel_figures({dataset: read(lake, dataset) for dataset in DATASETS})


def bronze_neighbourhood_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the neighbourhood codes and names listed in the rent documents.

    A neighbourhood appears once per URL that lists it; use ``code_lists_all_levels`` for a
    deduplicated list.
    """
    downloads = read_input(spark, data_dir, "indicator_downloads").where(
        F.col("dataset") == RENT
    )
    current = drop_superseded(documents.parse_indicator_documents(downloads))
    return write_table(
        _extract_neighbourhoods(current),
        Lake(spark, root).path("bronze/neighbourhoods"),
    )


def bronze_index_series(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the monthly rates of every downloaded price series.

    Unlike ``bronze_load``, which keeps only the general index, this includes the baskets of goods.
    """
    lake = Lake(spark, root)
    current = _current_index_documents(
        read_input(spark, data_dir, "index_downloads"), F.lit(True)
    )
    lake.store(
        {
            "bronze/price_series": partial(documents.index_entries, current, "series"),
            "rejects/index_downloads": partial(bad_downloads, current),
        }
    )
    return lake.read("bronze/price_series", f"series string, {TABLES[INDEX]}")


def build(lake: Lake, data_dir: str) -> None:
    """Write all bronze tables from the two download logs in ``data_dir``."""
    indicator_log = read_input(lake.spark, data_dir, "indicator_downloads")
    index_log = read_input(lake.spark, data_dir, "index_downloads")
    run_concurrently(
        lake.spark,
        [
            partial(load_indicators, lake, indicator_log),
            partial(load_index, lake, index_log),
        ],
    )


def read(lake: Lake, name: str) -> DataFrame:
    """Read a bronze table by its name in ``TABLES``."""
    return lake.read(f"bronze/{name}", TABLES[name])


def load_indicators(lake: Lake, downloads: DataFrame) -> None:
    """Write the three panels, the neighbourhoods and the rejects, parsing each body once."""
    extractors = {
        **{
            f"bronze/{dataset}": partial(_extract_panel, dataset=dataset)
            for dataset in DATASETS
        },
        "bronze/neighbourhoods": _extract_neighbourhoods,
        "rejects/indicator_downloads": partial(
            _rejected_downloads, downloads=downloads
        ),
        "rejects/indicator_elements": documents.misshapen_elements,
    }
    if lake.is_done(*extractors):
        return
    parsed = documents.parse_indicator_documents(
        downloads.where(F.col("dataset").isin(*DATASETS))
    )
    current = stage(drop_superseded(parsed.drop("body")), partition_by=["dataset"])
    lake.store(
        {table: partial(extract, current) for table, extract in extractors.items()}
    )


def load_index(lake: Lake, downloads: DataFrame) -> None:
    """Store the general consumer index and the rejected index downloads."""
    extractors = {
        "bronze/index": _extract_general_index,
        "rejects/index_downloads": bad_downloads,
    }
    if lake.is_done(*extractors):
        return
    current = _current_index_documents(downloads, F.col("series") == GENERAL_SERIES)
    lake.store(
        {table: partial(extract, current) for table, extract in extractors.items()}
    )


def _current_index_documents(downloads: DataFrame, keep_entries: Column) -> DataFrame:
    """Parse the index downloads, drop superseded ones and checkpoint the result.

    ``elements`` is set to null unless ``keep_entries`` is true, to reduce the shuffle size.
    """
    parsed = documents.parse_index_documents(downloads).drop("body")
    return checkpoint_reliably(
        drop_superseded(
            parsed.withColumn("elements", F.when(keep_entries, F.col("elements")))
        )
    )


def _rejected_downloads(current: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return invalid downloads and those matching no single panel, with the reason in ``state``."""
    dataset = F.col("dataset")
    reason = F.when(dataset.contains("|"), "several_datasets").otherwise(
        "unknown_dataset"
    )
    unmatched = downloads.where(~dataset.isin(*DATASETS)).withColumn("state", reason)
    return bad_downloads(current).unionByName(bad_downloads(unmatched))


def _extract_panel(current: DataFrame, dataset: str) -> DataFrame:
    records = documents.indicator_records(current.where(F.col("dataset") == dataset))
    return records.drop("position").withColumnRenamed("figure", MEASURES[dataset])


def _extract_neighbourhoods(current: DataFrame) -> DataFrame:
    rent_documents = current.where(
        (F.col("dataset") == RENT) & documents.is_valid_document()
    )
    return (
        documents.code_entries(rent_documents)
        .where(F.col("area") == NEIGHBOURHOOD)
        .drop("area")
    )


def _extract_general_index(current: DataFrame) -> DataFrame:
    return documents.index_entries(current.where(F.col("series") == GENERAL_SERIES))


def _count_rows(df: DataFrame) -> DataFrame:
    """Count total rows, distinct rows, and rows whose last column is not null."""
    occurrences = F.col("count")
    has_value = F.col(df.columns[-1]).isNotNull()
    return (
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.zeroifnull(F.sum(occurrences)).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.zeroifnull(F.sum(F.when(has_value, occurrences))).alias("filled"),
        )
    )
