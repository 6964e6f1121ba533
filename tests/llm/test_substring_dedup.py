import hashlib
import random

import pytest

from hearthstat.llm import reports
from hearthstat.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from tests.helpers import assert_rows, settings
from tests.llm.corpus import (
    make_df,
    generate_distinct_words,
    read_texts,
    with_columns_named,
)


def brute_force_dedup(texts, window_size):
    """Yield (doc_id, n_words, n_removed, remaining text) after removing previously seen n-grams."""
    seen = set()
    for doc_id, text in sorted(texts):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed.update(range(start, start + window_size))
            seen.add(ngram)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(read_texts(sample_dir), 20)
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3]).hexdigest()) for row in expected
    ]
    assert sum(row[2] for row in expected_hashed) > 0
    assert_rows(reports.repeated_passages(spark, sample_dir), expected_hashed)


@pytest.mark.parametrize("window", [1, 6])
def test_edge_case_texts_across_small_buckets_and_batches(spark, window):
    rng = random.Random(window)
    words = ["a", "A", "é", "b\u00a0c", "😀"]
    separators = [" ", "  ", "\t", "\n", "\x0b", "\x0c", "\r\n"]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**12), 10**12), 150)]
    texts = [
        (
            doc_id,
            "".join(
                rng.choice(separators) + rng.choice(words)
                for _ in range(rng.randrange(200))
            ),
        )
        for doc_id in ids
    ] + [(1, None), (2, ""), (3, " \n ")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        deduped = remove_repeated_passages(
            make_df(spark, texts), window, 8000
        ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.text or "").encode().split()),
        )
        for row in deduped
    ]
    assert sorted(actual) == list(brute_force_dedup(texts, window))


def test_merges_adjacent_windows_and_preserves_other_whitespace(spark):
    docs = make_df(spark, [(1, "a b - c d - e f"), (2, "x\n\na b c d y\tz e f")])
    assert_rows(
        find_repeated_intervals(docs, 2).selectExpr("inline(intervals)"),
        [(1, 5), (7, 9)],
    )
    deduped = remove_repeated_passages(docs, 2).select("doc_id", "text")
    assert_rows(deduped, [(1, "a b - c d - e f"), (2, "x\n\ny\tz ")])


def test_very_long_texts(spark):
    text_with_repeat = (
        f"{generate_distinct_words('w', 300_000)} {generate_distinct_words('w', 50)}"
    )
    docs = make_df(spark, [(1, "ha " * 400_000), (2, text_with_repeat)])
    deduped = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed")
    assert_rows(deduped, [(1, 400_000, 399_999), (2, 300_050, 50)])


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c d"), (3, None)]
    docs = with_columns_named(make_df(spark, rows), "intervals n_words bucket starts")
    deduped = remove_repeated_passages(docs, 3).select(
        "doc_id", "text", "n_removed", "bucket"
    )
    expected = [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (None, "a b c", 0),
        (2, "d", 3),
        (3, None, 0),
    ]
    assert_rows(deduped, [(*row, "extra") for row in expected])


def test_distinct_texts_sharing_an_id_have_only_their_own_repeats_removed(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d"),
        (2, "p q r s"),
        (2, "p q r s"),
        (2, "x q r s"),
        (2, None),
    ]
    deduped = remove_repeated_passages(
        with_columns_named(make_df(spark, rows), "version text_hash"), 3
    )
    expected = [
        (1, "a b c"),
        (2, "d"),
        (2, "p q r s"),
        (2, "p q r s"),
        (2, "x "),
        (2, None),
    ]
    assert_rows(
        deduped.select("doc_id", "text", "version"),
        [(*row, "extra") for row in expected],
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_doc_id_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        (n if n % 3 else 100, " ".join(rng.choices("abcd", k=30))) for n in range(300)
    ]
    deduped = remove_repeated_passages(make_df(spark, texts), 7, 2000).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.strip().encode())
        for row in deduped
    ]
    assert sorted(actual) == sorted(brute_force_dedup(texts, 7))


def test_intervals_are_not_broadcast_even_for_small_inputs(spark):
    deduped = remove_repeated_passages(make_df(spark, [(1, "a b"), (2, "a b")]), 2)
    assert "Broadcast" not in deduped._jdf.queryExecution().executedPlan().toString()


def test_empty_table(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0
