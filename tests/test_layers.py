"""Tests for the bronze, silver and gold jobs: stored tables, reruns and restarts."""

from datetime import datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthstat.domain import DATASETS, PLACE_KEYS
from hearthstat.operators.revisions import received_before
from hearthstat.plans import bronze, city, gold, quality, refresh, silver
from hearthstat.plans.revisions import AdjustedRents
from hearthstat.plans.sql import load_sql
from hearthstat.sources.inputs import read_input, read_panels
from hearthstat.sources.lake import RunJournal, Lake
from hearthstat.sources.tables import TableError
from tests import messy_tables
from tests.helpers import assert_matches_sql, assert_rows, run_sql, table

LAYERS = {"bronze": bronze, "silver": silver, "gold": gold}


def data_files(directory: Path) -> list[Path]:
    return sorted(directory.rglob("part-*.parquet"))


def assert_same_tables(spark, root: Path, other_root: Path):
    for layer in LAYERS.values():
        for name in layer.TABLES:
            assert_rows(
                *(
                    layer.read(Lake(spark, str(path)), name)
                    for path in (root, other_root)
                )
            )


@pytest.fixture(scope="module")
def refreshed(spark, messy_dir, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("refreshed")
    refresh.full_refresh(spark, messy_dir, str(root))
    return root


def test_each_layer_has_its_own_tables(refreshed):
    for layer_name, layer in LAYERS.items():
        assert {path.name for path in (refreshed / layer_name).iterdir()} == set(
            layer.TABLES
        )


def test_reports_can_read_bronze_layer(spark, messy_dir, refreshed):
    adjusted_df = gold.inflation_adjusted_rent(spark, str(refreshed / "bronze"))
    assert_matches_sql(adjusted_df, load_sql("full_refresh"), messy_dir)


def test_invalid_downloads_and_elements_are_quarantined(spark, messy_dir, refreshed):
    _, valid_downloads = run_sql(
        f"SELECT download_id, age, json_array_length(body, '$.valors')"
        f" FROM ({load_sql('good_indicator_downloads')}) WHERE dataset IN {DATASETS}",
        messy_dir,
    )
    log_df = read_input(spark, messy_dir, "indicator_downloads").where(
        f"dataset in {DATASETS}"
    )
    rejected_df = spark.read.parquet(str(refreshed / "rejects/indicator_downloads"))
    accepted_df = log_df.join(rejected_df, "download_id", "anti")
    assert_rows(accepted_df.select("download_id"), [row[:1] for row in valid_downloads])

    outputs = [
        "rejects/indicator_elements",
        *(f"bronze/{dataset}" for dataset in DATASETS),
    ]
    output_count = sum(
        spark.read.parquet(str(refreshed / name)).count() for name in outputs
    )
    assert output_count == sum(
        n_elements for _, age, n_elements in valid_downloads if age == 1
    )


def test_rerun_overwrites_previous_output(
    spark, sample_dir, messy_dir, refreshed, tmp_path
):
    refresh.full_refresh(spark, sample_dir, str(tmp_path))
    refresh.full_refresh(spark, messy_dir, str(tmp_path))
    assert_same_tables(spark, tmp_path, refreshed)


def test_resume_skips_completed_tables_and_rebuilds_the_rest(
    spark, sample_dir, messy_dir, refreshed, tmp_path, monkeypatch
):
    # Complete tables left by an earlier run on different data must not be reused.
    refresh.full_refresh(spark, sample_dir, str(tmp_path))
    original_record = RunJournal.record

    def record_or_interrupt(journal, name):
        if name == "silver/finished":
            raise InterruptedError
        original_record(journal, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunJournal, "record", record_or_interrupt)
        refresh.full_refresh(spark, messy_dir, str(tmp_path))
    # Simulate a partially written file.
    (tmp_path / "silver/finished/part-99999.parquet").write_text("half a file")
    completed_files = [
        data_files(tmp_path / name) for name in ("bronze", "silver/rent")
    ]

    refresh.full_refresh(spark, messy_dir, str(tmp_path), resume=True)
    assert completed_files == [
        data_files(tmp_path / name) for name in ("bronze", "silver/rent")
    ]
    assert_same_tables(spark, tmp_path, refreshed)


def test_layers_can_run_separately(spark, messy_dir, refreshed, tmp_path):
    bronze.bronze_load(spark, messy_dir, str(tmp_path))
    with pytest.raises(TableError, match="silver/rent .* missing or half-written"):
        gold.gold_from_silver(spark, str(tmp_path))
    silver.silver_from_bronze(spark, str(tmp_path))
    gold.gold_from_silver(spark, str(tmp_path))
    assert_same_tables(spark, tmp_path, refreshed)


@pytest.mark.usefixtures("as_if_large")
def test_silver_files_are_clustered_by_place_and_sorted_by_year(
    spark, messy_dir, tmp_path
):
    silver.silver_load(spark, messy_dir, str(tmp_path))
    for dataset in DATASETS:
        files = data_files(tmp_path / "silver" / dataset)
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        groups = [
            (place, list(group))
            for place, group in groupby(rows, itemgetter(*PLACE_KEYS))
        ]
        assert len(files) > 1 and len(groups) == len(dict(groups))
        for _, group in groups:
            sort_keys = [(row["year"] is not None, row["year"]) for row in group]
            assert sort_keys == sorted(sort_keys)


def test_silver_validates_all_inputs_before_writing(spark, tmp_path):
    data_dir = messy_tables.write(tmp_path, {})
    index_path = tmp_path / "consumer_index.parquet"
    pq.write_table(pq.read_table(index_path).drop_columns(["month"]), index_path)
    with pytest.raises(
        TableError, match="consumer_index.parquet lacks the column.* month"
    ):
        silver.silver_load(spark, data_dir, str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


def test_single_city_study_supports_any_place(spark, messy_dir, tmp_path):
    study_df = city.single_city_study(
        spark, messy_dir, str(tmp_path), area="107", code="0"
    )
    all_places_df = gold.inflation_adjusted_rent(spark, messy_dir)
    assert_rows(
        study_df.where("measure = 'adjusted_price'").drop("measure"),
        all_places_df.where("area = '107' and sub_area = '0'").select(
            "year", "adjusted_price"
        ),
    )
    for name in silver.TABLES:
        stored_df = spark.read.parquet(str(tmp_path / "places/107-0/silver" / name))
        assert not set(stored_df.columns) & set(PLACE_KEYS)


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, messy_dir, tmp_path):
    quarantine_df = quality.validate_panels(spark, messy_dir, str(tmp_path))
    for dataset, panel_df in read_panels(spark, messy_dir).items():
        accepted_df = spark.read.parquet(str(tmp_path / "validated" / dataset))
        rejected_df = quarantine_df.where(quarantine_df.dataset == dataset)
        assert accepted_df.dropna().count() + rejected_df.count() == panel_df.count()
        assert [
            name for name, dtype in accepted_df.dtypes if dtype == "string"
        ] == list(PLACE_KEYS)


@pytest.fixture
def adjusted(spark, messy_dir, tmp_path):
    inputs = (
        read_input(spark, messy_dir, name) for name in ("rent_prices", "consumer_index")
    )
    return AdjustedRents.start(Lake(spark, str(tmp_path)), *inputs)


def test_update_batch_reads_and_writes_only_affected_place(
    spark, adjusted, buckets_read
):
    timestamp = datetime(2025, 1, 1)
    update = (1, "rent", "105", "1", "2010", "-1", "600", False, timestamp, timestamp)
    old_files = data_files(Path(adjusted.table.path))
    adjusted.apply(table(spark, "figure_updates", [update]))
    added = set(data_files(Path(adjusted.table.path))) - set(old_files)
    assert all(file.exists() for file in old_files)
    assert_rows(
        spark.read.parquet(*map(str, added)).select(*PLACE_KEYS).distinct(),
        [("105", "1")],
    )
    assert len(buckets_read) == 1
