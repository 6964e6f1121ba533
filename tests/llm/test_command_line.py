import runpy
import sys

from tests.helpers import assert_rows
from tests.llm.corpus import write_texts


def test_cli_writes_report_to_parquet(spark, tmp_path, monkeypatch):
    data_dir = write_texts(tmp_path, [(1, "All rights reserved.")])
    output_path = str(tmp_path / "out")
    cli_args = ["license_notices", "--data-dir", data_dir, "--output", output_path]
    monkeypatch.setattr(sys, "argv", ["hearthstat.llm", *cli_args])
    runpy.run_module("hearthstat.llm", run_name="__main__")
    assert_rows(
        spark.read.parquet(output_path).select("labels"), [("all-rights-reserved",)]
    )
