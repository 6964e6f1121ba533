"""Check that each report with a SQL equivalent matches DuckDB's result for that query."""

import math

import pytest

from hearthstat.llm.reports import REPORTS
from hearthstat.llm.sql import SQL_DIR
from hearthstat.plans.sql import load_sql
from tests.helpers import assert_matches_sql
from tests.llm.corpus import generate_distinct_words, write, write_texts

REPORTS_WITH_SQL = [
    report for report in REPORTS if (SQL_DIR / f"{report.__name__}.sql").exists()
]


@pytest.fixture
def odd_corpus(tmp_path):
    long_text = generate_distinct_words("w", 60)
    texts = [
        None,
        "",
        " \n",
        "É a",
        "É\tA",
        "é a",
        long_text,
        long_text.upper(),
        f"{long_text} x",
        "ha " * 50,
    ]
    vectors = [
        [0.5, -0.1],
        [0.5, -0.1],
        [1.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-2.0, 3.0],
    ]
    write(tmp_path, "embeddings", zip(range(0, 200, 25), vectors, strict=True))
    return write_texts(tmp_path, enumerate(texts))


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
@pytest.mark.parametrize("corpus", ["sample_dir", "odd_corpus"])
def test_report_matches_sql(spark, request, corpus, report):
    data_dir = request.getfixturevalue(corpus)
    sql = load_sql(report.__name__, SQL_DIR)
    assert_matches_sql(
        report(spark, data_dir), sql, data_dir, ["documents", "embeddings"]
    )
