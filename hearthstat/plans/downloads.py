"""Jobs that download the sources and report on the downloaded documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.operators import downloads
from hearthstat.operators.inflation import summarise_index_years
from hearthstat.operators.panels import union_all
from hearthstat.sources import documents, folders
from hearthstat.sources.download_log import (
    classify_addresses,
    log_downloads,
    require_general_series,
)
from hearthstat.sources.fetch import fetch_documents, fetch_outcomes, get_mirror_options
from hearthstat.sources.inputs import input_path, read_input
from hearthstat.sources.lake import Lake
from hearthstat.sources.scratch import new_folder, stage
from hearthstat.sources.tables import write_table


def download_sources(
    spark: SparkSession,
    data_dir: str,
    log_dir: str,
    general_url: str | None = None,
    timeout: float = 30.0,
    mirror: str | None = None,
) -> DataFrame:
    """Fetch every source URL into the download logs and return the outcome of each fetch.

    ``log_dir`` can then be used as the ``data_dir`` of ``full_refresh``. The optional
    ``source_series`` table or ``general_url`` identifies the general consumer price index; if no
    series is identified, the job fails before fetching anything. ``mirror`` is the URI of a
    directory to fetch from instead, in which each response body is named by the SHA-256 of its URL.
    """
    has_series_names = folders.exists(spark, input_path(data_dir, "source_series"))
    series_names = (
        read_input(spark, data_dir, "source_series") if has_series_names else None
    )
    links = read_input(spark, data_dir, "source_links")
    urls = stage(classify_addresses(links, series_names, general_url))
    require_general_series(urls)
    mirror_options = get_mirror_options(mirror) if mirror else {}
    fetched = fetch_documents(
        urls, new_folder(spark, "fetched"), timeout=timeout, **mirror_options
    )
    log_downloads(fetched, urls, log_dir)
    return fetch_outcomes(fetched)


def inspect_documents(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Classify documents as valid or corrupt in a directory of files named by download_id.

    The results are written to the lake, together with the ``corrupt_text`` of each corrupt file.
    """
    download_id = F.substring_index("file_name", ".", 1).try_cast("long")
    corrupt_text = F.when(F.col("state") == documents.CORRUPT, F.col("body"))
    parsed = documents.parse_indicator_documents(
        documents.read_documents(spark, folder)
    )
    summary = downloads.summarise_documents(
        parsed.withColumns({"download_id": download_id, "corrupt_text": corrupt_text}),
        "download_id",
        "corrupt_text",
    )
    return write_table(summary, Lake(spark, root).path("inspected")).drop(
        "corrupt_text"
    )


def download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the download reliability of each URL and whether its data is stale.

    The bronze layer silently falls back to an older download when the latest is invalid. Such
    URLs are marked ``stale`` here.
    """
    logs = [
        _read_indicator_documents(spark, data_dir),
        _read_index_documents(spark, data_dir),
    ]
    return downloads.summarise_url_health(union_all(logs))


def code_lists_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the place codes from all valid downloads into one list with their current names.

    A ``spellings`` count above one indicates a renamed or inconsistently spelled place.
    """
    return downloads.merge_code_lists(_read_indicator_documents(spark, data_dir))


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added or removed by the latest reload of each URL.

    The two latest valid downloads are compared as text, so a revised figure appears as one
    removed record and one added record.
    """
    return downloads.find_changed_records(_read_indicator_documents(spark, data_dir))


def index_series_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each price series by year, to show how representative December is.

    Returns the number of months with a rate, the mean rate, December's rate and the peak month.
    """
    current = downloads.drop_superseded(_read_index_documents(spark, data_dir))
    return summarise_index_years(documents.index_entries(current, "series"))


def index_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly index rates that have been revised since their first download.

    Statistical offices publish early estimates and correct them later. A revised December rate
    affects every adjusted rent for that year.
    """
    return downloads.find_revised_rates(_read_index_documents(spark, data_dir))


def _read_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_index_documents(
        read_input(spark, data_dir, "index_downloads")
    )


def _read_indicator_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.parse_indicator_documents(
        read_input(spark, data_dir, "indicator_downloads")
    )
