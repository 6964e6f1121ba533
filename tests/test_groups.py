"""Check that ``SkewAwareGroups`` matches native windows while splitting large groups across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthstat.operators.groups import (
    LARGE_GROUP_SETTING,
    SkewAwareGroups,
    sort_skew_aware,
)
from hearthstat.operators.lookups import BROADCAST_SETTING
from hearthstat.sources.scratch import checkpoint_reliably
from tests.helpers import assert_rows, settings, table

pytestmark = pytest.mark.usefixtures("as_if_large")

# Only exact duplicates tie under this ordering, so window results are deterministic.
ORDER = ["value", "key"]


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where one hot key has most rows, half of them identical."""
    rng = random.Random(3)
    values = [("hot", rng.randint(0, 40)) for _ in range(600)] + [("hot", 20)] * 600
    values += [("warm", rng.randint(0, 3)) for _ in range(100)]
    values += [(f"cold {i % 30}", rng.randint(0, 3)) for i in range(90)]
    rng.shuffle(values)
    return table(spark, "key string, value int", values).repartition(8)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("shift", ["lag", "lead"])
def test_lag_and_lead_cross_slice_boundaries(spark, rows, keys, shift):
    rows = rows.union(
        table(spark, "key string, value int", [("hot", None)] * 400).repartition(4)
    )
    result = getattr(SkewAwareGroups.of(rows, keys), shift)(
        "value", ORDER, "neighbour"
    ).rows()
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    assert_rows(
        result, rows.withColumn("neighbour", getattr(F, shift)("value").over(window))
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_chained_operations_match_native_windows(rows, keys):
    result = (
        SkewAwareGroups.of(rows, keys)
        .totals(size=F.count("*"))
        .where(F.col("value") > 1)
        .rank("value", "below", "ties")
        .row_number(ORDER, "number")
        .rows()
    )
    window = Window.partitionBy(*keys).orderBy("value")
    expected = (
        rows.withColumn("size", F.count("*").over(Window.partitionBy(*keys)))
        .where("value > 1")
        .withColumn("below", F.rank().over(window) - 1)
        .withColumn("ties", F.count("*").over(Window.partitionBy(*keys, "value")))
        .withColumn("number", F.row_number().over(window.orderBy(*ORDER)))
    )
    assert_rows(result.select(*expected.columns), expected)


@pytest.mark.parametrize("broadcast_rows", [1, 2])
def test_splits_all_large_groups_regardless_of_broadcast_threshold(
    spark, rows, broadcast_rows
):
    with settings(spark, {BROADCAST_SETTING: str(broadcast_rows)}):
        groups = SkewAwareGroups.of(rows, ["key"])
    assert groups.few_large == (broadcast_rows == 2)
    assert_rows(groups.large.select("key").distinct(), [("hot",), ("warm",)])
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    assert_rows(
        groups.row_number(["value"], "number").rows(),
        rows.withColumn("number", row_number),
    )


def test_size_estimates_distinguish_large_and_small_groups(spark):
    ids = spark.range(90_000)
    skewed_df = ids.select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 30).alias("key")
    )
    with settings(spark, {LARGE_GROUP_SETTING: "10000"}):
        assert_rows(SkewAwareGroups.of(skewed_df, ["key"]).large.distinct(), [(-1,)])
        assert SkewAwareGroups.of(skewed_df.where("key >= 0"), ["key"]).large is None


def test_large_group_is_balanced_across_tasks_from_single_input_partition(rows):
    groups = SkewAwareGroups.of(rows.coalesce(1), ["key"])
    for result in (
        groups.lag("value", ORDER, "before"),
        groups.rank("value", "below", "ties"),
    ):
        partition_ids = (
            result.rows().withColumn("task", F.spark_partition_id()).toPandas()["task"]
        )
        assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_sort_splits_duplicates_across_partitions_and_preserves_order(rows):
    sorted_df = sort_skew_aware(checkpoint_reliably(rows.coalesce(1)), "key", "value")
    assert sorted_df.collect() == sorted(rows.collect())
    assert largest_partition_share(sorted_df) < 0.25
