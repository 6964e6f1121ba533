"""Operators on the download log, where a URL's latest valid download supersedes earlier ones.

``documents`` are downloads parsed by ``sources.documents``. Spark applies a row number filter
within each partition before the shuffle, so even for a frequently fetched URL only the latest
few downloads per partition are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.operators.panels import all_not_null
from hearthstat.sources.documents import (
    CORRUPT,
    RECORD_COLUMNS,
    code_count,
    code_entries,
    index_entries,
    indicator_records,
    is_valid_document,
)

FETCH_ORDER = ("fetched_at", "download_id")


def drop_superseded(documents: DataFrame) -> DataFrame:
    """Keep the latest valid download per URL, plus all invalid downloads for quarantine."""
    invalid_download_id = F.when(~is_valid_document(), F.col("download_id"))
    ranked = documents.withColumn("age", _recency_rank("url", invalid_download_id))
    return ranked.where(F.col("age") == 1).drop("age")


def bad_downloads(documents: DataFrame) -> DataFrame:
    """Return metadata for invalid downloads. Their bodies stay in the log under ``download_id``."""
    return documents.where(~is_valid_document()).select(
        "download_id", "url", "fetched_at", "status", "state"
    )


def summarise_url_health(documents: DataFrame) -> DataFrame:
    """Count each URL's attempts by outcome. A URL is ``stale`` if its latest attempt is invalid."""
    attempt = F.struct(*FETCH_ORDER)
    latest = F.max(attempt)
    latest_valid = F.max(F.when(is_valid_document(), attempt))
    return documents.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_valid_document()).alias("good"),
        F.count_if(F.col("state") == CORRUPT).alias("corrupt"),
        latest["fetched_at"].alias("last_attempt_at"),
        latest_valid["fetched_at"].alias("last_good_at"),
        (~latest.eqNullSafe(latest_valid)).alias("stale"),
    )


def summarise_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each indicator document's state and, if it is valid, its element and code counts."""
    return documents.select(
        *passthrough_cols,
        "state",
        F.array_size("elements").cast("long").alias("elements"),
        F.when(is_valid_document(), code_count()).alias("codes"),
    )


def merge_code_lists(documents: DataFrame) -> DataFrame:
    """Merge valid downloads into one row per level and code, keeping the latest non-null name."""
    entries = code_entries(documents.where(is_valid_document()), *FETCH_ORDER)
    name_recency = F.when(all_not_null("name"), F.struct(*FETCH_ORDER))
    return entries.groupBy("area", "code").agg(
        F.max_by("name", name_recency).alias("name"),
        F.count_distinct("name").alias("spellings"),
        F.count_distinct("download_id").alias("downloads"),
    )


def find_changed_records(documents: DataFrame) -> DataFrame:
    """Find records whose occurrence count differs between a URL's two latest valid downloads."""
    recency_rank = F.col("age")
    latest_two = (
        documents.where(is_valid_document())
        .withColumn("age", _recency_rank("url"))
        .where(recency_rank <= 2)
        .withColumn("loads", F.count("*").over(Window.partitionBy("url")))
        .where(F.col("loads") == 2)
    )
    return (
        indicator_records(latest_two, "url", "age")
        .groupBy("url", *RECORD_COLUMNS)
        .agg(
            F.count_if(recency_rank == 2).alias("old_count"),
            F.count_if(recency_rank == 1).alias("new_count"),
        )
        .where(F.col("old_count") != F.col("new_count"))
    )


def find_revised_rates(documents: DataFrame) -> DataFrame:
    """Find months whose rate differs between the first and last index downloads that report it.

    If a download contains duplicate entries for a month, the maximum value is used.
    """
    entries = index_entries(documents, "series", *FETCH_ORDER)
    release = F.struct(*FETCH_ORDER, "rate")
    first = F.min(release)["rate"]
    last = F.max(release)["rate"]
    return (
        entries.where(all_not_null("year", "month", "value"))
        .groupBy("series", "year", "month", *FETCH_ORDER)
        .agg(F.max("value").alias("rate"))
        .groupBy("series", "year", "month")
        .agg(
            first.alias("first_rate"),
            last.alias("last_rate"),
            (last - first).alias("revision"),
        )
        .where(F.col("revision") != 0)
    )


def _recency_rank(*partition_cols: Column | str) -> Column:
    """Number the downloads in each window partition from latest to earliest, starting at 1."""
    latest_first = [F.desc(name) for name in FETCH_ORDER]
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*latest_first)
    )
