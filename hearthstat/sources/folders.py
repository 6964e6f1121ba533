"""File and directory helpers for any Hadoop-compatible file system. None of them deletes data."""

import posixpath
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority of its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the modification time of each directory entry, keyed by name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    parent_dir, name = posixpath.split(path)
    temp_path = posixpath.join(parent_dir, f".{name}.draft")
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot move {source}: {target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")
