"""Tests for the command-line interface."""

import pytest

from hearthstat.cli import main
from hearthstat.plans.catalog import JOBS
from hearthstat.plans.sql import load_sql
from tests.helpers import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(JOBS) <= set(help_tokens)


def test_writes_result_to_output_path(spark, messy_dir, tmp_path):
    output = str(tmp_path / "result")
    main(
        [
            "figures_as_of",
            "--data-dir",
            messy_dir,
            "--cut-off",
            "2025-03-01",
            "--output",
            output,
        ]
    )
    assert_matches_sql(spark.read.parquet(output), load_sql("figures_as_of"), messy_dir)


def test_prints_result_when_no_output_path_is_given(messy_dir, capsys):
    main(["year_end_inflation", "--data-dir", messy_dir, "--show", "100"])
    assert "pandemic" in capsys.readouterr().out


def test_missing_table_exits_with_clear_error(tmp_path):
    with pytest.raises(SystemExit, match="There is no table at .*rent_prices.parquet"):
        main(["silver_load", "--data-dir", str(tmp_path)])
