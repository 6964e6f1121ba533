"""A merge-on-read Parquet table that supports upserts without full rewrites."""

import json
import posixpath
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.sources import folders
from hearthstat.sources.tables import TableError, write_table

BUCKETS_SETTING = "spark.hearthstat.upsertBuckets"
MIN_BUCKETS = 1024

_COMMITS_DIR = "commits"
# Each batch has two layers: its changes, and a snapshot of the buckets that it compacted.
_LAYER_KINDS = ("changes", "snapshot")

# Maps each data file to the buckets that are still live in it.
LiveFiles = dict[str, list[int]]


class UpsertTable:
    """A table in which each batch replaces all existing rows for the keys it contains.

    Rows are hash-bucketed on the key columns in ``bucket_by`` and sorted by bucket: a large batch
    writes separate files per bucket, while a small one writes a single file. A batch writes only
    its own rows, to ``<batch_id>-changes``. A key lookup scans only the files of the matching
    buckets and filters out rows superseded by a later batch. Only buckets that have accumulated
    more than ``compact_every`` batches are compacted, into ``<batch_id>-snapshot``.

    A batch is committed once ``commits/<batch_id>.json`` lists the live files, and replaying the
    last batch writes nothing. Files not referenced by the last commit can be removed by a retention
    policy. The first batch fixes the bucket count: ``spark.hearthstat.upsertBuckets`` if set,
    otherwise the greater of the shuffle partition count and ``MIN_BUCKETS``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        bucket_by: Sequence[str] | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.fields = StructType.fromDDL(schema)
        self.bucket_by = list(bucket_by or keys)
        self.compact_every = compact_every

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there are no commits."""
        names = folders.children(self.spark, posixpath.join(self.path, _COMMITS_DIR))
        return max(
            (int(name[:12]) + 1 for name in names if name[:12].isdigit()), default=0
        )

    def upsert(
        self, batch_id: int, df: DataFrame, remove: Column | None = None
    ) -> DataFrame:
        """Upsert ``df`` and return its keys. Rows matching ``remove`` are written as tombstones."""
        last_batch_id = self.next_batch() - 1
        changes_layer = batch_id * len(_LAYER_KINDS)
        if batch_id < last_batch_id:
            raise TableError(
                f"{self.path} is already past batch {batch_id}; start in a new folder"
            )
        if batch_id == last_batch_id:
            # A streaming query commits its state only if the batch is evaluated, even on replay.
            df.write.format("noop").mode("overwrite").save()
        else:
            num_buckets, live_files = self._last_commit()
            live_files |= self._write(changes_layer, num_buckets, df, remove)
            layer_counts = Counter(bucket for bucket, _ in _get_live_layers(live_files))
            to_compact = {
                bucket
                for bucket, count in layer_counts.items()
                if count > self.compact_every
            }
            if to_compact:
                snapshot = self._write(
                    changes_layer + 1,
                    num_buckets,
                    self._current(_filter_by_buckets(live_files, to_compact)),
                )
                live_files = (
                    _filter_by_buckets(live_files, layer_counts.keys() - to_compact)
                    | snapshot
                )
            commit = json.dumps({"buckets": num_buckets, "live": live_files})
            folders.write_text(self.spark, self._commit_path(batch_id), commit)
        return self._scan([_folder_name(changes_layer)]).select(*self.keys)

    def replace(self, batch_id: int, keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows for ``keys`` with ``df``. Keys with no rows in ``df`` are deleted."""
        tombstones = keys.select(*self.keys, F.lit(True).alias("_cleared"))
        changes = df.unionByName(tombstones, allowMissingColumns=True)
        self.upsert(batch_id, changes, remove=F.col("_cleared").isNotNull())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to the key columns in ``matching``.

        ``matching`` must include the ``bucket_by`` columns and is evaluated eagerly to prune buckets.
        """
        num_buckets, live_files = self._last_commit()
        if matching is not None and live_files:
            bucket_rows = (
                matching.select(self._bucket_of(num_buckets)).distinct().collect()
            )
            live_files = _filter_by_buckets(
                live_files, {bucket for (bucket,) in bucket_rows}
            )
        return self._current(live_files, matching)

    def _current(
        self, live_files: LiveFiles, matching: DataFrame | None = None
    ) -> DataFrame:
        if not live_files:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.fields
            ]
            return self.spark.range(0).select(*null_cols)
        base_layers = dict(sorted(_get_live_layers(live_files), reverse=True))
        base_layers_csv = ",".join(
            str(base_layers.get(bucket, 0)) for bucket in range(max(base_layers) + 1)
        )
        base_layer_col = F.get(
            F.split(F.lit(base_layers_csv), ",").cast("array<long>"), "_bucket"
        )
        bucket_filter = f"_bucket IN ({', '.join(map(str, base_layers))})"

        is_live = (F.col("_layer") >= base_layer_col) & ~F.col("_removed")
        df = self._scan(live_files).where(bucket_filter).where(is_live)
        if matching is not None:
            df = df.join(matching, matching.columns, "semi")
        # Skip each bucket's base (oldest) layer: it is usually the largest and supersedes nothing.
        newer_files = [
            file
            for file in live_files
            if any(base_layers[b] < _parse_layer(file) for b in live_files[file])
        ]
        if newer_files:
            newer_keys = (
                self._scan(newer_files)
                .where(bucket_filter)
                .select(*self.keys, "_layer")
                .distinct()
            )
            join_conditions = [
                F.col(f"row.{key}") == F.col(f"later.{key}") for key in self.keys
            ]
            join_conditions.append(F.col("row._layer") < F.col("later._layer"))
            df = df.alias("row").join(
                newer_keys.alias("later"), join_conditions, "anti"
            )
        return df.select(*self.fields.names)

    def _write(
        self, layer: int, num_buckets: int, df: DataFrame, remove: Column | None = None
    ) -> LiveFiles:
        """Write one layer. Rebalancing coalesces small buckets and splits skewed ones."""
        with_metadata = df.select(
            *self.fields.names,
            F.lit(layer).cast("long").alias("_layer"),
            (F.lit(False) if remove is None else remove).alias("_removed"),
            self._bucket_of(num_buckets).alias("_bucket"),
        )
        clustered = with_metadata.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", *self.keys
        )
        layer_dir = _folder_name(layer)
        write_table(clustered, posixpath.join(self.path, layer_dir))
        file_buckets = (
            self._scan([layer_dir])
            .groupBy("_metadata.file_name")
            .agg(F.collect_set("_bucket"))
        )
        return {
            f"{layer_dir}/{name}": buckets for name, buckets in file_buckets.collect()
        }

    def _bucket_of(self, num_buckets: int) -> Column:
        # Cast to the schema types first: equal numbers of different types hash differently.
        bucket_cols = [
            F.col(name).cast(self.fields[name].dataType) for name in self.bucket_by
        ]
        return F.pmod(F.xxhash64(*bucket_cols), F.lit(num_buckets)).cast("int")

    def _last_commit(self) -> tuple[int, LiveFiles]:
        batch_id = self.next_batch() - 1
        if batch_id < 0:
            default_buckets = max(
                MIN_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
            return int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets))), {}
        commit = json.loads(folders.read_text(self.spark, self._commit_path(batch_id)))
        return commit["buckets"], commit["live"]

    def _commit_path(self, batch_id: int) -> str:
        return posixpath.join(self.path, _COMMITS_DIR, f"{batch_id:012d}.json")

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        metadata_schema = "_layer bigint, _removed boolean, _bucket int"
        reader = self.spark.read.schema(f"{self.schema}, {metadata_schema}")
        return reader.parquet(
            *(posixpath.join(self.path, path) for path in relative_paths)
        )


def _folder_name(layer: int) -> str:
    batch_id, kind_index = divmod(layer, len(_LAYER_KINDS))
    return f"{batch_id:012d}-{_LAYER_KINDS[kind_index]}"


def _parse_layer(file: str) -> int:
    batch_id, kind = posixpath.dirname(file).split("-")
    return int(batch_id) * len(_LAYER_KINDS) + _LAYER_KINDS.index(kind)


def _get_live_layers(live_files: LiveFiles) -> set[tuple[int, int]]:
    """Return all live (bucket, layer) pairs."""
    return {
        (bucket, _parse_layer(file))
        for file, buckets in live_files.items()
        for bucket in buckets
    }


def _filter_by_buckets(live_files: LiveFiles, target_buckets: set[int]) -> LiveFiles:
    filtered = {
        file: sorted(target_buckets.intersection(buckets))
        for file, buckets in live_files.items()
    }
    return {file: buckets for file, buckets in filtered.items() if buckets}
