"""Numbered versions of a set of tables, published atomically.

Each version is written to its own directory and published by creating a marker file. Earlier
versions are immutable, and incomplete versions are never read.
"""

import posixpath

from pyspark.sql import SparkSession

from hearthstat.sources import folders

_STARTED = "_STARTED"
_PUBLISHED = "_PUBLISHED"


def begin(spark: SparkSession, folder: str) -> str:
    """Reserve the directory for the next version and return its path."""
    version = posixpath.join(
        folder, f"{max(_list_version_numbers(spark, folder), default=0) + 1:06d}"
    )
    folders.touch(spark, posixpath.join(version, _STARTED))
    return version


def publish(spark: SparkSession, version: str) -> None:
    """Publish a completed version, making it the current one."""
    folders.touch(spark, posixpath.join(version, _PUBLISHED))


def published(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the published versions, oldest first. The last is the current one."""
    versions = (
        posixpath.join(folder, f"{number:06d}")
        for number in _list_version_numbers(spark, folder)
    )
    return [v for v in versions if folders.exists(spark, posixpath.join(v, _PUBLISHED))]


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return sorted(
        int(name) for name in folders.children(spark, folder) if name.isdigit()
    )
