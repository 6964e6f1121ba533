"""The file source and query runner shared by all streaming jobs."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthstat.sources.inputs import SCHEMAS


def read_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, with the schema of the input ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``changes``, with callbacks to ``store`` each micro-batch and ``read`` the result.

    Offsets and state are checkpointed in ``<folder>/progress``, so a job recreated with the same
    ``folder`` resumes where it stopped. Spark then replays the last batch with the same batch ID,
    and ``store`` is idempotent per batch ID, so no data is lost or duplicated.
    """

    folder: str
    changes: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query with the given trigger, which defaults to once a minute."""
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", posixpath.join(self.folder, "progress"))
            .foreachBatch(self.store)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
