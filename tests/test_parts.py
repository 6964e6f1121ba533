"""Test that high-cardinality aggregations use bounded partitions without changing results."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F
from hearthstat.operators.groups import LARGE_GROUP_SETTING
from hearthstat.operators.parts import PART_SETTING, aggregate_in_parts
from hearthstat.plans.catalog import JOBS
from hearthstat.plans.panels import dedupe_panel
from hearthstat.plans.sql import load_sql
from hearthstat.sources.tables import write_table
from tests import messy_tables
from tests.helpers import assert_matches_sql, assert_rows, settings, table

PART_ROWS = 200


@pytest.fixture(autouse=True)
def small_parts(spark):
    with settings(spark, {PART_SETTING: str(PART_ROWS), LARGE_GROUP_SETTING: "150"}):
        yield


@pytest.fixture
def many_places(tmp_path):
    """Write 1,000 synthetic places whose annual totals conflict with their only quarter."""
    periods = [("2005", "-1", "9"), ("2005", "1", "2")]
    rows = [("107", str(code), *period) for code in range(1000) for period in periods]
    return messy_tables.write(tmp_path, {"homes_finished": rows})


def max_group_size(df, column):
    return max(size for _, size in df.groupBy(column).count().collect())


def test_skewed_keys_skip_repartitioning_and_null_keys_are_preserved(spark):
    keys = ["hot"] * 900 + [None] * 900 + [str(i) for i in range(900)]
    df = table(spark, "key string", zip(keys))

    def make_agg(route):
        return (
            lambda part_df: part_df.groupBy("key")
            .count()
            .withColumn("route", F.lit(route))
        )

    expected = [(key, 900, "undealt") for key in ("hot", None)]
    # This key hashes to the same bucket as a skewed key, so it also skips repartitioning.
    expected += [("134", 1, "undealt")]
    expected += [(str(i), 1, "dealt") for i in range(900) if i != 134]
    assert_rows(
        aggregate_in_parts(df, ["key"], make_agg("dealt"), make_agg("undealt")),
        expected,
    )


def test_annual_total_conflicts_use_bounded_partitions(spark, many_places, messy_dir):
    job_name = "annual_total_conflicts"
    assert (
        max_group_size(JOBS[job_name](spark, many_places), F.spark_partition_id())
        < PART_ROWS
    )
    assert_matches_sql(JOBS[job_name](spark, messy_dir), load_sql(job_name), messy_dir)


def test_conflicting_figures_use_bounded_partitions_without_aggregate_operators(
    spark, tmp_path, capsys
):
    rows = [
        ("107", str(code), "2005", "1", value) for code in range(1000) for value in "12"
    ]
    data_dir = messy_tables.write(tmp_path, {"homes_finished": rows})
    conflicts_df = JOBS["conflicting_figures"](spark, data_dir)
    assert max_group_size(conflicts_df, F.spark_partition_id()) < PART_ROWS
    conflicts_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange ") == plan.count("Sort ") == 1 and "Aggregate" not in plan
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_conflicting_figures_are_consistent_with_and_without_skew(
    spark, tmp_path, copies
):
    tables = messy_tables.generate_tables(seed=1)
    # Synthetic rows for one key, with inconsistently formatted years and values.
    variants = [
        ("2005", "-0.0"),
        (" 2005", "-0"),
        ("2005.0", "7"),
        ("2005", None),
        (None, "9"),
    ]
    tables["rent_prices"] += [
        ("107", "x", year, "1", rent) for year, rent in variants
    ] * copies
    data_dir = messy_tables.write(tmp_path, tables)
    conflicts_df = JOBS["conflicting_figures"](spark, data_dir)
    assert_matches_sql(conflicts_df, load_sql("conflicting_figures"), data_dir)
    (row,) = conflicts_df.where("sub_area = 'x'").collect()
    assert (row.row_count, row.figures, str(row.low), row.high) == (
        3 * copies,
        2,
        "0.0",
        7.0,
    )


def test_panel_deduplication_uses_bounded_partitions(spark, tmp_path):
    rows = [
        ("107", "0", "2005", None, quantity)
        for quantity in (None, "", *map(str, range(1000)))
    ]
    path = str(tmp_path / "homes")
    write_table(table(spark, "homes_finished", rows * 2 + rows[:1] * 500), path)
    deduped_df = dedupe_panel(spark, path)
    assert max_group_size(deduped_df, F.input_file_name()) < PART_ROWS
    assert_rows(deduped_df, rows)


@pytest.mark.parametrize("name", ["homes_timeline", "annual_homes_prefer_reported"])
def test_annual_homes_aggregation_uses_bounded_partitions(
    spark, many_places, messy_dir, name
):
    assert (
        max_group_size(JOBS[name](spark, many_places), F.spark_partition_id())
        < 2 * PART_ROWS
    )
    assert_matches_sql(JOBS[name](spark, messy_dir), load_sql(name), messy_dir)
