"""Check that merging a large batch of updates shuffles only potentially matching target rows."""

import re

import pytest

from hearthstat.domain import RENT
from hearthstat.operators import exclusion
from hearthstat.operators.revisions import merge_updates
from tests.helpers import assert_rows, table

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_merge_does_not_shuffle_unmatched_rows(spark, capsys):
    key_exprs = ["'107' area", "string(id) sub_area", "'2022' year", "'-1' quarter"]
    panel = spark.range(20_000).selectExpr(*key_exprs, "'500' amount")
    updates = spark.range(0, 20_000, 100).selectExpr(
        *key_exprs,
        "id update_id",
        "'rent' dataset",
        "'600' figure",
        "id % 200 = 0 withdrawn",
        "timestamp_ntz'2025-01-01' published_at",
    )
    merged = merge_updates(panel, updates, RENT)
    amounts = [row.amount for row in merged.collect()]
    assert sorted(amounts) == ["500"] * 19_800 + ["600"] * 100
    merged.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2_000


@pytest.mark.parametrize(("words", "reread"), [(1, False), (64, True)])
def test_anti_join_loses_no_rows_with_saturated_filter_or_null_keys(
    spark, monkeypatch, words, reread
):
    monkeypatch.setattr(exclusion, "_MOST_WORDS", words)
    df = table(spark, "key string", [(None,), *zip(map(str, range(900)))] * 2)
    excluded_keys = table(
        spark, "key string", [(None,), *zip(map(str, range(0, 900, 3)))] * 2
    )
    result = exclusion.anti_join_keys(df, excluded_keys, ["key"], reread)
    assert_rows(result, df.join(excluded_keys, "key", "anti"))
