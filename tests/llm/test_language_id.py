import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthstat.llm import reports
from hearthstat.llm.language_id import identify_languages, train_language_model
from hearthstat.llm.tables import read_corpus_table
from tests.helpers import assert_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    generate_text,
    with_columns_named,
    write,
)

LABELLED_SCHEMA = "text string, lang string"


def generate_examples(seed, n_per_language, n_words):
    rng = random.Random(seed)
    return [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, generate_examples(0, 40, 30), LABELLED_SCHEMA), 30
    )


def test_held_out_accuracy(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    rows = reports.languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_pairwise_classifiers_only_compare_families_and_related_languages(model):
    assert model.families == (("de", "en", "nl"), ("es", "fr"))
    assert len(model.duels) == 1 + 3 + 1
    assert (
        np.mean(
            [
                model.predict(text)[0] == lang
                for text, lang in generate_examples(1, 50, 6)
            ]
        )
        > 0.97
    )


def test_training_ignores_row_order_duplicates_and_invalid_rows(spark, model):
    rows = generate_examples(0, 40, 30)[::-1] * 2 + [
        (None, "en"),
        ("123", "xx"),
        ("the", None),
    ]
    retrained_model = train_language_model(
        with_columns_named(make_df(spark, rows, LABELLED_SCHEMA), "lot draw"), 30
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(40)]
    rows = [
        (n, "same words", "xx" if is_held_out else "en", None, None)
        for n, is_held_out in enumerate(held_out_mask)
    ]
    report_df = reports.languages(spark, write(tmp_path, "documents", rows))
    assert_rows(report_df.select("lang_pred", "score").distinct(), [("en", 1.0)])


def test_handles_long_texts_edge_cases_and_column_collisions(spark, model):
    rng = random.Random(2)
    mostly_french = (
        generate_text(rng, 20_000, "de") + " " + generate_text(rng, 200_000, "fr")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ? ½"),
        (None, mostly_french),
        *[(4, "CIÓN ÑOS")] * 2,
    ]
    docs_df = with_columns_named(make_df(spark, rows), "score lang_pred lang")
    result_df = identify_languages(docs_df, model).select(
        "doc_id", "lang_pred", F.col("score") > 0
    )
    undetermined_rows = [(n, "und", False) for n in (1, 2, 3)]
    assert_rows(
        result_df,
        [*undetermined_rows, (None, "fr", True), (4, "es", True), (4, "es", True)],
    )


def test_empty_tables(spark, model):
    assert identify_languages(make_df(spark, []), model).count() == 0
    assert train_language_model(make_df(spark, [], LABELLED_SCHEMA)).predict(
        "words"
    ) == ("und", 0.0)
