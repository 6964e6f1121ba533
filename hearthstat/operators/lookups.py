"""Joins between a large table and a lookup table on low-cardinality keys, such as year or level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_SETTING = "spark.hearthstat.broadcastRows"
BROADCAST_ROWS = 50_000

_SALT_BUCKETS = 64


def try_broadcast(df: DataFrame, row_weight: int = 1) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or None if it exceeds the row limit.

    Each row counts as ``row_weight`` rows towards the limit, to account for large arrays.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_ROWS))) // row_weight
    collected = df.limit(limit + 1).toArrow()
    return (
        F.broadcast(spark.createDataFrame(collected))
        if collected.num_rows <= limit
        else None
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Inner- or left-join a lookup table without sending all rows of a join key to one task.

    The lookup is evaluated eagerly. If it is small, as expected, it is broadcast and ``rows`` is
    not shuffled. Otherwise the join is salted: the lookup is replicated per salt bucket, and each
    partition of ``rows`` joins to one replica.
    """
    broadcast_lookup = try_broadcast(lookup, row_weight)
    if broadcast_lookup is not None:
        return rows.join(broadcast_lookup, list(keys), how)

    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    salted = rows.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
