"""High-cardinality aggregations that bound the size of each task's hash table.

Spark sizes tasks by compressed bytes, and a panel row compresses to about two bytes. By default a
task holds millions of groups, and more as the table grows. Here tasks are sized by row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.operators.groups import LARGE_GROUP_ROWS, LARGE_GROUP_SETTING, Transform

PART_SETTING = "spark.hearthstat.partRows"
DEFAULT_PART_ROWS = 1_000_000

# Number of hash buckets for size estimation, and expected sample count for a bucket at a threshold.
_BUCKETS = 4096
_SAMPLES_PER_PART = 200


def aggregate_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Transform,
    undealt: Transform | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``aggregate(df)``, where ``aggregate`` processes each key independently.

    Rows are repartitioned by ``keys``, which may be null, into partitions of bounded size, and all
    groupings in ``aggregate`` reuse that shuffle. Hot keys and tables that fit in one partition
    skip the repartition, so Spark partially aggregates them before shuffling. Pass ``undealt`` if
    those rows need a different transform.

    Keys are sampled eagerly; pass ``sized_by`` to sample a cheaper table with similar keys.
    The size estimates only affect a row's execution path, never the result.
    """
    undealt = undealt or aggregate
    if not keys:
        return undealt(df)
    spark = df.sparkSession
    partition_rows = int(spark.conf.get(PART_SETTING, str(DEFAULT_PART_ROWS)))
    skew_threshold = int(spark.conf.get(LARGE_GROUP_SETTING, str(LARGE_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_PART / min(partition_rows, skew_threshold))
    bucket = F.xxhash64(*keys).bitwiseAND(_BUCKETS - 1)
    sizing_df = df if sized_by is None else sized_by
    sample_counts = sizing_df.sample(fraction, seed=0).groupBy(bucket).count().collect()
    sizes = {bucket_id: count / fraction for bucket_id, count in sample_counts}
    total = sum(sizes.values())
    if total <= partition_rows:
        return undealt(df)

    cores = spark.sparkContext.defaultParallelism
    num_partitions = math.ceil(total / partition_rows / cores) * cores
    hot_buckets = [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > skew_threshold + 2 * total / _BUCKETS
    ]
    if not hot_buckets:
        return aggregate(df.repartition(num_partitions, *keys))
    partitioned = df.where(~bucket.isin(hot_buckets)).repartition(num_partitions, *keys)
    return aggregate(partitioned).unionByName(
        undealt(df.where(bucket.isin(hot_buckets)))
    )
