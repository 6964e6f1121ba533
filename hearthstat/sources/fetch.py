"""Distributed fetching of a table of URLs on the executors."""

import urllib.request
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.sources.tables import write_table

WEB_SCHEMES = ("https", "http")

_RESULT_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("status", pa.int32()),
        ("body", pa.binary()),
        ("error", pa.string()),
    ]
)


def fetch_documents(
    links: DataFrame,
    path: str,
    *,
    location: Column | None = None,
    schemes: Collection[str] = WEB_SCHEMES,
    timeout: float = 30.0,
    tasks: int | None = None,
    connections: int = 8,
) -> DataFrame:
    """Fetch each distinct ``url`` once, write the results to ``path`` and return them.

    The output columns are (url, status, body, error, fetched_at), and every row has either the
    raw body bytes or an error. The results are materialized first because each action on the
    lazy DataFrame would otherwise repeat the requests.

    ``location`` overrides where a URL is fetched from, for example to use a mirror. Only the
    given ``schemes`` are allowed, so an unexpected ``file:`` URL cannot read from the executors'
    local disks. Each of the ``tasks`` makes up to ``connections`` concurrent requests.
    """
    urls = (
        links.where(F.col("url").isNotNull())
        .select("url")
        .distinct()
        # URLs are small but slow to fetch, so parallelism must not depend on data size.
        .repartition(tasks or links.sparkSession.sparkContext.defaultParallelism)
        .withColumn("location", F.col("url") if location is None else location)
    )
    fetch = partial(fetch_one, schemes=tuple(schemes), timeout=timeout)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Limit memory use to a few response bodies per connection.
        chunk_size = 4 * connections
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(offset, chunk_size).to_pydict()
                    results = pool.map(fetch, chunk["url"], chunk["location"])
                    yield pa.RecordBatch.from_pylist(
                        list(results), schema=_RESULT_SCHEMA
                    )

    responses = urls.mapInArrow(
        fetch_partition, "url string, status int, body binary, error string"
    )
    now_in_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return write_table(responses.withColumn("fetched_at", now_in_utc), path)


def get_mirror_options(mirror_dir: str) -> dict:
    """Return ``fetch_documents`` options that read bodies from ``<mirror_dir>/<SHA-256 of url>``."""
    location = F.concat(F.lit(f"{mirror_dir.rstrip('/')}/"), F.sha2("url", 256))
    return {"location": location, "schemes": [urlsplit(mirror_dir).scheme]}


def fetch_one(
    url: str, location: str, schemes: Collection[str], timeout: float
) -> dict:
    """Fetch one URL. Any failure is returned in ``error`` instead of being raised."""
    try:
        scheme = urlsplit(location).scheme
        if scheme not in schemes:
            raise ValueError(f"addresses of scheme '{scheme}' are not fetched")
        if scheme in WEB_SCHEMES:
            # urlopen verifies certificates and hostnames using the system trust store.
            with urllib.request.urlopen(location, timeout=timeout) as response:
                return {"url": url, "status": response.status, "body": response.read()}
        fs, file_path = FileSystem.from_uri(location)
        with fs.open_input_file(file_path) as stream:
            return {"url": url, "body": stream.read()}
    except HTTPError as error:
        return {"url": url, "status": error.code, "error": str(error)}
    except Exception as error:
        return {"url": url, "error": f"{type(error).__name__}: {error}"}


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return each URL's success flag, with its body size and SHA-256 or its error."""
    return responses.select(
        "url",
        F.col("error").isNull().alias("ok"),
        F.length("body").cast("long").alias("body_bytes"),
        F.sha2("body", 256).alias("body_sha256"),
        "error",
    )
