"""Job input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``.

An existing bronze layer can also be used as ``data_dir`` for the tables it contains.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from hearthstat.domain import DATASETS, FINISHED, INDEX, RENT, STARTED
from hearthstat.sources.tables import is_readable, read_table

_PERIOD_SCHEMA = "area string, sub_area string, year string, quarter string"
_ATTEMPT_SCHEMA = "fetched_at timestamp_ntz, status int, body string"

SCHEMAS = {
    "rent_prices": f"{_PERIOD_SCHEMA}, amount string",
    "homes_started": f"{_PERIOD_SCHEMA}, quantity string",
    "homes_finished": f"{_PERIOD_SCHEMA}, quantity string",
    "consumer_index": "year bigint, month bigint, value double",
    "place_names": "area string, code string, name string, parent_area string, parent_code string",
    "place_events": "area string, sub_area string, label string, first_year int, last_year int",
    "figure_updates": (
        f"update_id bigint, dataset string, {_PERIOD_SCHEMA}, figure string, withdrawn boolean,"
        " published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "index_updates": (
        "update_id bigint, series string, year bigint, month bigint, value double,"
        " withdrawn boolean, published_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "source_series": "url string, series string",
    "source_links": "url string, dataset string",
    "indicator_downloads": f"download_id bigint, url string, dataset string, {_ATTEMPT_SCHEMA}",
    "index_downloads": f"download_id bigint, url string, series string, {_ATTEMPT_SCHEMA}",
}
PANEL_TABLES = {
    RENT: "rent_prices",
    STARTED: "homes_started",
    FINISHED: "homes_finished",
}
_BRONZE_NAMES = {
    **{table: name for name, table in PANEL_TABLES.items()},
    "consumer_index": INDEX,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    bronze_path = posixpath.join(data_dir, _BRONZE_NAMES.get(name, name))
    path = (
        bronze_path if is_readable(spark, bronze_path) else input_path(data_dir, name)
    )
    return read_table(spark, path, SCHEMAS[name])


def read_panels(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, DataFrame]:
    """Read raw panels, keyed by dataset name. Defaults to all three datasets."""
    return {
        name: read_input(spark, data_dir, PANEL_TABLES[name])
        for name in datasets or DATASETS
    }
