"""Record fetched URLs in the download logs that feed the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.domain import DATASETS, GENERAL_SERIES, INDEX, RENT
from hearthstat.sources import folders
from hearthstat.sources.inputs import SCHEMAS, input_path, read_input
from hearthstat.sources.tables import TableError

UNLISTED = "unlisted"

_NAMES = "names"
_LAST_PATH_SEGMENT = r"([^/?#]*)(?:[?#]|\z)"


def classify_addresses(
    links: DataFrame,
    series_names: DataFrame | None = None,
    general_url: str | None = None,
) -> DataFrame:
    """Return one row per distinct URL, with the ``dataset`` and price ``series`` to log it under.

    A URL listed only under 'names' is treated as a rent document. A URL listed for several panels
    gets a dataset such as 'finished|rent', and one with no known dataset gets 'unlisted'. The
    bronze layer rejects both, since guessing could load rents as housing counts.

    A price series is the general consumer index if any row in ``series_names`` labels it as such,
    or if its URL is ``general_url``. Other series use their lexicographically smallest name,
    falling back to the last path segment of the URL.
    """
    url = F.col("url")
    dataset = F.col("dataset")
    listed = F.col("listed")
    url_labels = links.withColumn("name", F.lit(None).cast("string"))
    if series_names is not None:
        matched_series = series_names.join(links, "url", "semi").withColumnRenamed(
            "series", "name"
        )
        url_labels = url_labels.unionByName(matched_series, allowMissingColumns=True)
    urls = (
        url_labels.where(url.isNotNull())
        .groupBy(url)
        .agg(
            F.collect_set(
                F.when(dataset.isin(*DATASETS, _NAMES, INDEX), dataset)
            ).alias("listed"),
            F.bool_or(F.col("name") == GENERAL_SERIES).alias("is_general"),
            F.min("name").alias("name"),
        )
    )
    panels = F.sort_array(F.array_intersect(listed, F.lit(list(DATASETS))))
    is_index = F.array_contains(listed, INDEX)
    dataset_label = (
        F.when(F.size(panels) > 0, F.array_join(panels, "|"))
        .when(F.array_contains(listed, _NAMES), RENT)
        .when(~is_index, UNLISTED)
    )
    series = F.when(
        F.col("is_general") | (url == F.lit(general_url)), GENERAL_SERIES
    ).otherwise(F.coalesce("name", F.regexp_extract(url, _LAST_PATH_SEGMENT, 1)))
    columns = {"dataset": dataset_label, "series": F.when(is_index, series)}
    return urls.withColumns(columns).select(url, *columns)


def require_general_series(urls: DataFrame) -> None:
    """Raise ``TableError`` if price series are listed but the one used to adjust rents is not."""
    has_general = urls.agg(F.bool_or(F.col("series") == GENERAL_SERIES)).first()[0]
    if has_general is False:
        raise TableError(
            f"No index address is the general consumer index. Name it '{GENERAL_SERIES}' in"
            " source_series, or pass its address as general_url"
        )


def log_downloads(downloads: DataFrame, urls: DataFrame, log_dir: str) -> None:
    """Append the download attempts written by ``fetch_documents`` to the two logs in ``log_dir``.

    Each of the classified ``urls`` is routed to at least one log.
    """
    _append_to_log(
        downloads, urls.where("dataset IS NOT NULL"), log_dir, "indicator_downloads"
    )
    _append_to_log(
        downloads, urls.where("series IS NOT NULL"), log_dir, "index_downloads"
    )


def _append_to_log(
    downloads: DataFrame, urls: DataFrame, log_dir: str, log_name: str
) -> None:
    spark = downloads.sparkSession
    path = input_path(log_dir, log_name)
    last_id = 0
    if folders.exists(spark, path):
        last_id = (
            read_input(spark, log_dir, log_name).agg(F.max("download_id")).first()[0]
            or 0
        )
    # Assign IDs while scanning the stored rows so that they are deterministic across task retries.
    attempts = downloads.withColumns(
        {
            "download_id": last_id + 1 + F.monotonically_increasing_id(),
            "body": F.make_valid_utf8(F.col("body").cast("string")),
        }
    )
    columns = StructType.fromDDL(SCHEMAS[log_name]).names
    attempts.join(urls, "url").select(*columns).write.mode("append").parquet(path)
