"""Test table reads, overwrites, replacements and upserts, including crash recovery."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthstat.plans import panels, silver
from hearthstat.sources import folders
from hearthstat.sources.lake import Lake
from hearthstat.sources.scratch import SHARED_FOLDER_SETTING, new_folder, shared_folder
from hearthstat.sources.tables import TableError, read_table, replace_table, write_table
from hearthstat.sources.upserts import BUCKETS_SETTING, UpsertTable
from tests import messy_tables
from tests.helpers import assert_rows, settings, table

SCHEMA = "key string, value int"
OLD_ROWS = [("a", 1), ("a", 1), ("b", None)]
NEW_ROWS = [("a", 1), ("b", None)]


@pytest.fixture
def path(spark, tmp_path):
    location = str(tmp_path / "table")
    write_table(table(spark, SCHEMA, OLD_ROWS), location)
    return location


def distinct(rows):
    return rows.distinct()


def test_read_error_names_missing_table_or_column(spark, path):
    with pytest.raises(TableError, match="no table at .*elsewhere"):
        read_table(spark, f"{path}-elsewhere", SCHEMA)
    with pytest.raises(TableError, match="lacks the column.* year"):
        read_table(spark, path, "key string, year int")


def test_write_preserves_column_names_that_need_quoting(spark, path):
    stored_df = write_table(
        table(spark, SCHEMA, OLD_ROWS).toDF("meta.url", "a `b`"), path
    )
    assert stored_df.columns == ["meta.url", "a `b`"]
    assert_rows(stored_df, OLD_ROWS)


def test_overwrite_removes_stale_partitions_and_keeps_keys_as_strings(spark, path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_table(table(spark, SCHEMA, [("7", 1)]), path, ["key"])
        write_table(table(spark, SCHEMA, [("0105", 2), ("105", 3)]), path, ["key"])
    assert_rows(read_table(spark, path, SCHEMA, ["key"]), [("0105", 2), ("105", 3)])


def test_write_does_not_overwrite_non_table_path(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for location in (tmp_path, notes):
        with pytest.raises(TableError, match="notes.txt is no part of a table"):
            write_table(table(spark, SCHEMA, OLD_ROWS), str(location))
    assert notes.read_text() == "keep me"


def test_replace_rejects_schema_that_drops_column(spark, path):
    with pytest.raises(TableError, match="would lose the column.* value"):
        replace_table(spark, path, "key string", distinct)
    assert_rows(spark.read.parquet(path), OLD_ROWS)


def test_replace_backs_up_old_table_and_is_idempotent(spark, path):
    assert_rows(replace_table(spark, path, SCHEMA, distinct), NEW_ROWS)
    assert_rows(spark.read.parquet(f"{path}.previous/*"), OLD_ROWS)
    replace_table(spark, path, SCHEMA, distinct)
    assert_rows(spark.read.parquet(path), NEW_ROWS)


def test_failed_write_preserves_old_table(spark, path):
    def failing_transform(rows):
        return rows.withColumn("value", F.raise_error(F.col("key")).cast("int"))

    with pytest.raises(PySparkException):
        replace_table(spark, path, SCHEMA, failing_transform)
    assert_rows(read_table(spark, path, SCHEMA), OLD_ROWS)
    assert_rows(replace_table(spark, path, SCHEMA, distinct), NEW_ROWS)


@pytest.mark.parametrize(("renames_done", "visible"), [(0, OLD_ROWS), (1, NEW_ROWS)])
def test_restart_completes_interrupted_swap(
    spark, path, monkeypatch, renames_done, visible
):
    original_rename = folders.rename
    remaining_renames = [True] * renames_done

    def rename_or_fail(*args):
        if not remaining_renames:
            raise InterruptedError
        remaining_renames.pop()
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", rename_or_fail)
        replace_table(spark, path, SCHEMA, distinct)

    assert_rows(read_table(spark, path, SCHEMA), visible)
    assert_rows(Lake(spark, str(Path(path).parent)).read("table", SCHEMA), visible)
    replace_table(spark, path, SCHEMA, lambda rows: rows)
    assert_rows(spark.read.parquet(path), NEW_ROWS)


def interrupt_before_swap(monkeypatch, job):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", raise_interrupted)
        job()


def overwrite_with_spark_alone(rows, location):
    rows.write.mode("overwrite").parquet(location)


@pytest.mark.parametrize("reload", [write_table, overwrite_with_spark_alone])
@pytest.mark.parametrize(
    ("job", "name", "row"),
    [
        (
            panels.dedupe_panel,
            "homes_finished",
            lambda n: ("105", "1", "2005", "1", str(n)),
        ),
        (silver.type_index_in_place, "consumer_index", lambda n: (2005, n, 1.0)),
    ],
)
def test_interrupted_replacement_does_not_overwrite_reloaded_table(
    spark, tmp_path, monkeypatch, job, name, row, reload
):
    location = str(tmp_path / name)
    write_table(table(spark, name, [row(1)] * 2), location)
    interrupt_before_swap(monkeypatch, lambda: job(spark, location))
    reload(table(spark, name, [row(2), row(3)]), location)
    assert_rows(job(spark, location), [row(2), row(3)])


def test_interrupted_merge_does_not_affect_next_run(
    spark, messy_dir, tmp_path, monkeypatch
):
    root = str(tmp_path / "lake")
    rent = ("105", "1", "2005", "-1", "500")
    interrupt_before_swap(
        monkeypatch, lambda: panels.upsert_panels(spark, messy_dir, root)
    )
    reloaded_dir = messy_tables.write(tmp_path, {"rent_prices": [rent]})
    assert_rows(panels.upsert_panels(spark, reloaded_dir, root), [("rent", *rent)])


def test_read_rejects_partial_table_even_with_staged_replacement(
    spark, path, monkeypatch
):
    interrupt_before_swap(
        monkeypatch, lambda: replace_table(spark, path, SCHEMA, distinct)
    )
    Path(path, "_SUCCESS").unlink()
    with pytest.raises(TableError, match="half-written"):
        Lake(spark, str(Path(path).parent)).read("table", SCHEMA)


def test_index_is_rewritten_in_place_in_numeric_order(spark, tmp_path):
    rows = [
        (2006, 10, 1.0),
        (2006, 2, 2.0),
        (2**40, 1, 3.0),
        (2005, None, None),
        (2005, 12, 4.0),
    ]
    location = str(tmp_path / "index")
    write_table(table(spark, "consumer_index", rows), location)
    for _ in range(2):
        periods = [
            tuple(row)[:2]
            for row in silver.type_index_in_place(spark, location).collect()
        ]
        assert periods == [(None, 1), (2005, None), (2005, 12), (2006, 2), (2006, 10)]


def test_deduplication_compares_exact_strings(spark, tmp_path):
    rows = [("105", "1", "2005", "1", quantity) for quantity in (None, "", "7", " 7")]
    write_table(table(spark, "homes_finished", rows * 3), str(tmp_path / "homes"))
    assert_rows(panels.dedupe_panel(spark, str(tmp_path / "homes")), rows)


def test_merge_is_idempotent(spark, messy_dir, tmp_path):
    expected = panels.upsert_panels(spark, messy_dir, str(tmp_path)).collect()
    assert_rows(
        panels.merge_into_panels(spark, messy_dir, str(tmp_path / "merged")), expected
    )


def test_upsert_replaces_all_rows_per_key_across_replays_and_compaction(
    spark, tmp_path
):
    target = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    assert_rows(target.read(), [])
    batches = [
        (
            [("a", 1), ("a", 2), ("b", 3), ("c", 4)],
            [("a", 1), ("a", 2), ("b", 3), ("c", 4)],
        ),
        ([("a", 5), ("b", None)], [("a", 5), ("c", 4)]),
        ([("c", None), ("d", 6)], [("a", 5), ("d", 6)]),
        ([("b", 7), ("d", 8), ("d", 8)], [("a", 5), ("b", 7), ("d", 8), ("d", 8)]),
    ]
    for batch_id, (changes, expected) in enumerate(batches):
        assert target.next_batch() == batch_id
        for _ in range(2):
            target.upsert(
                batch_id, table(spark, SCHEMA, changes), remove=F.col("value").isNull()
            )
            assert_rows(target.read(), expected)
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert_rows(target.read(matching=table(spark, "key string", zip("bc"))), [("b", 7)])


@pytest.mark.usefixtures("as_if_large")
def test_reads_and_compaction_prune_buckets_by_key(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA, compact_every=2)
    other_rows = [(str(n), n) for n in range(400)]
    with settings(spark, {BUCKETS_SETTING: "40"}):
        target.upsert(0, table(spark, SCHEMA, [*other_rows, ("a", 0)]))
    assert len(target.read().inputFiles()) == 8
    for batch_id, value, file_count in [(1, 1, 2), (2, None, 1), (3, 3, 2)]:
        target.upsert(
            batch_id, table(spark, SCHEMA, [("a", value)]), F.col("value").isNull()
        )
        assert (
            len(target.read(table(spark, "key string", ["a"])).inputFiles())
            == file_count
        )
        assert_rows(target.read(), other_rows + [("a", value)] * (value is not None))
    snapshots_df = spark.read.parquet(str(tmp_path / "*-snapshot"))
    assert snapshots_df.select("_bucket").distinct().count() == 1


def test_upsert_rejects_stale_batch_id_after_checkpoint_loss(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA)
    target.upsert(1, table(spark, SCHEMA, NEW_ROWS))
    with pytest.raises(TableError, match="already past batch 0"):
        target.upsert(0, table(spark, SCHEMA, OLD_ROWS))


def test_read_ignores_partially_written_batch(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), ["key"], SCHEMA)
    target.upsert(0, table(spark, SCHEMA, NEW_ROWS))
    failing_predicate = F.raise_error(F.col("key")).isNull()
    with pytest.raises(PySparkException):
        target.upsert(
            1, table(spark, SCHEMA, OLD_ROWS).repartition(2), remove=failing_predicate
        )
    assert_rows(target.read(), NEW_ROWS)
    assert target.next_batch() == 1


def test_scratch_folders_are_under_shared_folder(spark):
    assert Path(new_folder(spark, "x")).is_relative_to(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_default_shared_folder_requires_shared_file_system_on_cluster(monkeypatch):
    def resolve_shared_folder(master, file_system):
        monkeypatch.setattr(folders, "qualify", lambda _, path: file_system + path)
        context = SimpleNamespace(
            master=master, applicationId="7", getCheckpointDir=lambda: None
        )
        return shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    assert (
        resolve_shared_folder("yarn", "hdfs://store") == "hdfs://store/tmp/hearthstat-7"
    )
    assert resolve_shared_folder("local[2]", "file:") == "file:/tmp/hearthstat-7"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        resolve_shared_folder("yarn", "file:")
