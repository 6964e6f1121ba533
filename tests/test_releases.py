"""Tests for gold layer releases: diffs between releases and atomic publishing."""

from datetime import datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthstat.domain import DATASETS, FINISHED, PLACE_KEYS
from hearthstat.plans import gold, releases, silver
from hearthstat.plans.sql import load_sql
from hearthstat.sources import versions
from tests import messy_tables
from tests.helpers import assert_rows, run_sql

CITY = ("105", "1")
NOW = datetime(2025, 1, 1)


def expected_metrics(data_dir):
    columns, rows = run_sql(load_sql("gold_report"), data_dir)
    metrics = (
        (row[:2], *metric) for row in rows for metric in zip(columns[2:], row[2:])
    )
    return {
        (*place, name): float(value)
        for place, name, value in metrics
        if value is not None
    }


def test_publish_is_atomic_and_preserves_earlier_releases(spark, tmp_path, monkeypatch):
    tables = {
        "rent_prices": [(*CITY, "2020", "-1", "500"), (*CITY, "2021", "-1", "520")],
        "consumer_index": [(2020, 12, 1.0), (2021, 12, 2.0)],
        "figure_updates": [(1, "finished", *CITY, "2010", "-1", "30", False, NOW, NOW)],
        "index_updates": [(1, "general", 2021, 12, 5.0, False, NOW, NOW)],
    }
    data_dir = messy_tables.write(tmp_path, tables)
    root = str(tmp_path / "lake")
    releases.publish_release(spark, data_dir, root)

    def interrupt_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "publish", interrupt_publish)
        releases.publish_release(spark, data_dir, root, revised=True)
    assert len(releases.list_releases(spark, root)) == 1

    releases.publish_release(spark, data_dir, root, revised=True)
    expected_changes = [(*CITY, "mean_after", None, 30.0), (*CITY, "above", 1.0, 0.0)]
    assert_rows(releases.release_changes(spark, root), expected_changes)
    for release, price in zip(
        releases.list_releases(spark, root), (510.0, 525.0), strict=True
    ):
        adjusted_df = gold.read(release, "inflation_adjusted_rent").select(
            "adjusted_price"
        )
        assert_rows(adjusted_df, [(None,), (price,)])


@pytest.mark.parametrize(("updated_places", "builds_from_raw"), [(1, 1), (30, 2)])
def test_rebuild_is_incremental_when_few_places_change(
    spark, tmp_path, monkeypatch, updated_places, builds_from_raw
):
    keys = [("105", str(code), "2010", "-1") for code in range(30)]
    updated_keys = keys[:updated_places]
    updates = [
        (i, "finished", *key, "9", False, NOW, NOW)
        for i, key in enumerate(updated_keys)
    ]
    tables = {
        "homes_finished": [(*key, "5") for key in keys],
        "figure_updates": updates,
    }
    captured_panels, original_build = [], silver.build

    def spy_build(lake, raw_tables):
        captured_panels.extend(
            df for name, df in raw_tables.items() if name == FINISHED
        )
        original_build(lake, raw_tables)

    monkeypatch.setattr(silver, "build", spy_build)
    changes_df = releases.gold_release_changes(
        spark, messy_tables.write(tmp_path, tables)
    )
    assert_rows(
        changes_df, [(*key[:2], "mean_after", 5.0, 9.0) for key in updated_keys]
    )
    assert [df.count() for df in captured_panels] == [30, updated_places]
    input_files = [
        Path(file).name for df in captured_panels for file in df.inputFiles()
    ]
    assert input_files.count("homes_finished.parquet") == builds_from_raw


@pytest.mark.usefixtures("as_if_large")
def test_incremental_release_matches_full_rebuild(spark, tmp_path):
    tables = messy_tables.generate_tables(seed=1)
    codes = ("8019", "1", None)
    tables["figure_updates"] = [
        row for row in tables["figure_updates"] if row[3] in codes
    ] * 2
    tables["rent_prices"].append(("105", "gone", "2010", "-1", "500"))
    tables["figure_updates"] += [
        (-1, "rent", "105", "gone", "2010", "-1", None, True, NOW, NOW),
        (-2, "finished", "105", "new", "2010", "-1", "30", False, NOW, NOW),
    ]
    data_dir = messy_tables.write(tmp_path, tables)
    root = str(tmp_path / "lake")
    releases.gold_release_changes(spark, data_dir, root)
    releases.publish_release(spark, data_dir, root, revised=True)
    baseline, incremental, rebuilt = releases.list_releases(spark, root)
    assert releases._build_updated_places_filter(baseline, data_dir) is not None

    names = [f"silver/{name}" for name in silver.TABLES] + [
        f"gold/{name}" for name in gold.TABLES
    ]
    for name in [*names, "summary"]:
        actual, expected = (
            spark.read.parquet(lake.path(name)) for lake in (incremental, rebuilt)
        )
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, expected)
    for dataset in DATASETS:
        files = sorted(Path(incremental.path(f"silver/{dataset}")).glob("part-*"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        groups = [
            (place, list(group))
            for place, group in groupby(rows, itemgetter(*PLACE_KEYS))
        ]
        assert len(groups) == len(dict(groups))
        for _, group in groups:
            sort_keys = [(row["year"] is not None, row["year"]) for row in group]
            assert sort_keys == sorted(sort_keys)


def test_empty_tables_produce_no_changes(spark, empty_dir):
    assert_rows(releases.gold_release_changes(spark, empty_dir), [])
