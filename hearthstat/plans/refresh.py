"""The end-to-end pipeline: downloads to bronze, bronze to silver, silver to gold.

Each layer reads only the previous layer's stored output, and every completed table is recorded
in the run journal.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from hearthstat.plans import bronze, downloads, gold, silver
from hearthstat.sources.lake import RunJournal, Lake
from hearthstat.sources.scratch import new_folder


def refresh_from_sources(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    general_url: str | None = None,
    timeout: float = 30.0,
    mirror: str | None = None,
) -> DataFrame:
    """Fetch the source URLs, rebuild all three layers, and return the adjusted rents.

    Runs ``download_sources`` into ``<root>/logs``, followed by ``full_refresh``. Every URL is
    loaded into bronze or recorded with a reason under ``<root>/rejects``. A URL that fails in this
    run falls back to its latest valid download under the same root.
    """
    root = root or new_folder(spark, "lake")
    log_dir = posixpath.join(root, "logs")
    downloads.download_sources(spark, data_dir, log_dir, general_url, timeout, mirror)
    return full_refresh(spark, log_dir, root)


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, resume: bool = False
) -> DataFrame:
    """Rebuild all three layers from the downloads, and return the inflation-adjusted rents.

    With ``resume``, continue the last run under ``root`` instead: its completed tables are kept,
    and all others, whether partially written or left by an earlier run, are rebuilt.
    """
    root = root or new_folder(spark, "lake")
    lake = Lake(spark, root, RunJournal(spark, root, resume))
    build(lake, data_dir)
    return gold.read(lake, "inflation_adjusted_rent")


def build(lake: Lake, data_dir: str) -> None:
    """Build the bronze, silver and gold layers in order."""
    bronze.build(lake, data_dir)
    silver.build(lake, silver.read_bronze(lake))
    gold.build(lake)
