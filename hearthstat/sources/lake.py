"""Data lake tables under one output root, and a journal for resuming runs."""

import posixpath
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources import folders
from hearthstat.sources.scratch import new_folder
from hearthstat.sources.tables import TableError, is_readable, read_table, write_table


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently. A failure is raised only after all finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


class RunJournal:
    """Tracks a run's completed tables, with one marker file each in ``<root>/runs/<run_id>``."""

    def __init__(self, spark: SparkSession, root: str, resume: bool = False):
        """Start a journal for a new run, or reopen the latest one if ``resume`` is set."""
        runs_dir = posixpath.join(root, "runs")
        run_ids = [
            int(name) for name in folders.children(spark, runs_dir) if name.isdigit()
        ]
        latest_id = max(run_ids, default=0)
        self.spark = spark
        self.folder = (
            f"{runs_dir}/{latest_id if resume and run_ids else latest_id + 1:06d}"
        )
        folders.touch(spark, f"{self.folder}/started")

    def has(self, table: str) -> bool:
        """Return whether this run has completed ``table``."""
        return folders.exists(self.spark, f"{self.folder}/{table}")

    def record(self, table: str) -> None:
        """Mark ``table`` as complete."""
        folders.touch(self.spark, f"{self.folder}/{table}")


class Lake:
    """Parquet tables with names such as ``silver/rent`` under one root directory.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. If a ``journal`` is
    given, tables that the run has already completed are not rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        journal: RunJournal | None = None,
    ):
        self.spark = spark
        self.root = root or new_folder(spark, "lake")
        self.journal = journal
        self._stored: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return posixpath.join(self.root, table)

    def is_done(self, *tables: str) -> bool:
        """Return whether all ``tables`` are marked complete in the journal and are readable."""
        return self.journal is not None and all(
            self.journal.has(table) and is_readable(self.spark, self.path(table))
            for table in tables
        )

    def store(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and overwrite independent tables concurrently."""
        pending = [table for table in builders if not self.is_done(table)]
        run_concurrently(
            self.spark, [partial(self._write, name, builders[name]) for name in pending]
        )

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table, raising ``TableError`` if it is missing or partially written."""
        if table in self._stored:
            return self._stored[table]
        if not is_readable(self.spark, self.path(table)):
            raise TableError(
                f"The table {table} under {self.root} is missing or half-written"
            )
        return read_table(self.spark, self.path(table), schema)

    def _write(self, table: str, build: Callable[[], DataFrame]) -> None:
        self._stored[table] = write_table(build(), self.path(table))
        if self.journal is not None:
            self.journal.record(table)
