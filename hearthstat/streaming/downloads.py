"""Streaming ingestion of downloaded indicator documents."""

from functools import partial

from pyspark.sql import DataFrame

from hearthstat.operators.downloads import bad_downloads
from hearthstat.sources import folders
from hearthstat.sources.documents import (
    RECORD_COLUMNS,
    indicator_records,
    parse_indicator_documents,
)
from hearthstat.sources.lake import Lake
from hearthstat.streaming.job import StreamJob

HISTORY_SCHEMA = ", ".join(
    [
        "download_id bigint, position int, dataset string",
        *(f"{name} string" for name in RECORD_COLUMNS),
    ]
)


def record_history(downloads: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends the records of every valid download to ``<folder>/history``.

    Superseded downloads are included, and invalid ones are listed in ``<folder>/rejects``. The
    job is stateless and needs no shuffle.
    """
    spark = downloads.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents = batch_df.persist()
        try:
            Lake(documents.sparkSession, folder).store(
                {
                    f"history/batch={batch_id}": partial(
                        indicator_records, documents, "download_id", "dataset"
                    ),
                    f"rejects/batch={batch_id}": partial(bad_downloads, documents),
                }
            )
        finally:
            documents.unpersist()

    def read_history() -> DataFrame:
        history_path = Lake(spark, folder).path("history")
        if not folders.exists(spark, history_path):
            return spark.createDataFrame([], HISTORY_SCHEMA)
        return spark.read.schema(HISTORY_SCHEMA).parquet(history_path).drop("batch")

    parsed = parse_indicator_documents(downloads).drop("body", "code_lists")
    return StreamJob(folder, parsed, write_batch, read_history)
