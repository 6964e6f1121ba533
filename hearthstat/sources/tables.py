"""Parquet table I/O: schema-validated reads, overwrites and safe in-place replacement."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.sources import folders

COMPLETE_MARKER = "_SUCCESS"

# Matches the entries that an incomplete write can leave in a table directory.
_SPARK_OUTPUT_PATTERN = re.compile(r"(part-|_|\.spark-staging-|\w+=).*|\..*\.crc")


class TableError(Exception):
    """Raised when a required table is missing, incomplete or in an unexpected state."""


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to the table at ``path`` completed."""
    return folders.exists(spark, posixpath.join(path, COMPLETE_MARKER))


def is_readable(spark: SparkSession, path: str) -> bool:
    """Return whether ``read_table`` can find a complete table, either at ``path`` or staged."""
    return is_complete(spark, path) or _staged_table(spark, path) is not None


def read_table(
    spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the columns in ``schema``, cast to their declared types. Raise if any are missing.

    List the table's partition columns in ``partition_by``. Spark would otherwise infer their
    types and read the code '0105' as the integer 105.
    """
    location = _readable_location(spark, path)
    expected_schema = StructType.fromDDL(schema)
    df = _read_with_file_schema(spark, location, expected_schema)
    missing_cols = [name for name in expected_schema.names if name not in df.columns]
    if missing_cols:
        raise TableError(
            f"The table at {path} lacks the column(s) {', '.join(missing_cols)}"
        )
    if partition_by:
        fields = [
            expected_schema[f.name] if f.name in partition_by else f for f in df.schema
        ]
        df = spark.read.schema(StructType(fields)).parquet(location)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()})" for f in expected_schema)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads from it.

    If the path contains anything other than a complete or partially written table, raise
    ``TableError`` and leave it unchanged. Any pending staged replacement is archived as stale.
    """
    spark = rows.sparkSession
    if not is_complete(spark, path):
        for name in folders.children(spark, path):
            if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
                raise TableError(
                    f"Will not overwrite {path}: {name} is no part of a table"
                )
    _archive_staged(spark, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    # Some clusters disable the _SUCCESS marker that Spark normally writes.
    folders.touch(spark, posixpath.join(path, COMPLETE_MARKER))
    return _read_back(spark, path, rows.schema)


def replace_table(
    spark: SparkSession,
    path: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to the table at ``path``, replace it and return the new table.

    Overwriting a path that the query plan reads from can destroy the table. The new table is
    therefore fully written to ``<path>.staged`` before being swapped in, and the old one is
    archived in ``<path>.previous``. If the job fails at any point, ``read_table`` still finds a
    complete table, and the next call finishes the swap before transforming again. ``transform``
    should therefore be idempotent. A staged table is named with the fingerprint of its source
    files and never replaces any other version. Concurrent writers are not supported.
    """
    path = path.rstrip("/")
    _finish_swap(spark, path)
    df = read_table(spark, path, schema, partition_by)
    extra_cols = sorted(
        set(_read_with_file_schema(spark, path, df.schema).columns) - set(df.columns)
    )
    if extra_cols:
        raise TableError(
            f"Replacing {path} would lose the column(s) {', '.join(extra_cols)}"
        )
    replacement = transform(df)
    attempt_id = f"{_fingerprint(spark, path)}-{uuid.uuid4().hex}"
    write_table(replacement, f"{path}.staged/{attempt_id}", partition_by)
    _finish_swap(spark, path)
    return _read_back(spark, path, replacement.schema)


def _read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a newly written table in its original column order, escaping the column names."""
    quoted_cols = (f"`{name.replace('`', '``')}`" for name in schema.names)
    return spark.read.schema(schema).parquet(path).select(*quoted_cols)


def _read_with_file_schema(
    spark: SparkSession, location: str, fallback_schema: StructType
) -> DataFrame:
    """Read a table with the schema inferred from its files, or ``fallback_schema`` if it has none."""
    try:
        return spark.read.parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        if not is_complete(spark, location):
            raise TableError(f"There is no table at {location}") from error
    # An empty partitioned table has no data files to infer a schema from.
    return spark.read.schema(fallback_schema).parquet(location)


def _fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the directory listing that changes whenever the table is rewritten."""
    listing = folders.modification_times(spark, path)
    return hashlib.sha256(repr(sorted(listing.items())).encode()).hexdigest()[:16]


def _finished_attempts(spark: SparkSession, path: str) -> list[str]:
    staging_dir = f"{path.rstrip('/')}.staged"
    attempt_paths = (
        f"{staging_dir}/{name}" for name in folders.children(spark, staging_dir)
    )
    return [
        attempt_path
        for attempt_path in attempt_paths
        if is_complete(spark, attempt_path)
    ]


def _staged_table(spark: SparkSession, path: str) -> str | None:
    """Return the path of a complete staged replacement, unless the table changed after staging."""
    for attempt_path in _finished_attempts(spark, path):
        source_fingerprint = posixpath.basename(attempt_path).split("-")[0]
        if not folders.exists(spark, path) or source_fingerprint == _fingerprint(
            spark, path
        ):
            return attempt_path
    return None


def _archive_staged(spark: SparkSession, path: str) -> None:
    """Move stale staged replacements to ``<path>.previous`` so they are never swapped in."""
    for attempt_path in _finished_attempts(spark, path):
        archive_name = f"{posixpath.basename(attempt_path)}-unused"
        folders.rename(
            spark, attempt_path, f"{path.rstrip('/')}.previous/{archive_name}"
        )


def _finish_swap(spark: SparkSession, path: str) -> None:
    staged_path = _staged_table(spark, path)
    if staged_path is not None:
        if folders.exists(spark, path):
            folders.rename(
                spark, path, f"{path}.previous/{posixpath.basename(staged_path)}"
            )
        folders.rename(spark, staged_path, path)
    _archive_staged(spark, path)


def _readable_location(spark: SparkSession, path: str) -> str:
    if is_complete(spark, path):
        return path
    location = _staged_table(spark, path) or path
    if not folders.exists(spark, location):
        raise TableError(f"There is no table at {path}")
    return location
