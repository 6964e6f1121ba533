import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hearthstat.llm.bpe import tokenizer_path
from hearthstat.llm.recipe import TOKENIZER
from hearthstat.llm.tables import SCHEMAS
from hearthstat.sources.scratch import stage
from tests.helpers import assert_rows
from tests.llm.corpus import make_df, generate_text, with_columns_named, write


def test_every_stage_handles_edge_cases_and_column_collisions(spark):
    rng = random.Random(0)
    langs = ["en", "fr", "de"]
    clean_rows = [
        (n, generate_text(rng, 120, langs[n % 3]), langs[n % 3], f"s{n % 4}", None)
        for n in range(60)
    ]
    rows = clean_rows + [
        clean_rows[5],
        (100, clean_rows[0][1], "en", "s0", None),
        (101, clean_rows[1][1] + " encore", "fr", "s1", None),
        (102, None, None, None, None),
        (103, "", "en", "s0", 0),
        (104, "123 456", "en", "s0", 7),
        # The email address is synthetic.
        (105, generate_text(rng, 50) + " nobody@mail.example", "en", "s0", None),
        (106, generate_text(rng, 9000, "de"), None, None, None),
    ]
    docs_df = make_df(spark, rows, SCHEMAS["documents"])
    rows_by_stage = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        input_df = with_columns_named(docs_df, "score kept spans copies size token_ids")
        docs_df = stage(apply_stage(spark, input_df, ""))
        rows_by_stage[name] = docs_df.collect()
        assert (
            name == "bpe" or tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 5, 100, 101, 105, 106])
    assert (
        id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(60), 105, 106])
    )
    sanitised = {row.doc_id: row for row in rows_by_stage["pii"]}
    assert sanitised[105].text.endswith(" [EMAIL]") and sanitised[105].n_chars == len(
        sanitised[105].text
    )
    assert sanitised[106].lang == "de" and all(
        sanitised[row[0]] == row for row in clean_rows
    )
    assert id_counts["mix_sources"] == id_counts["bpe"] and set(
        id_counts["bpe"].values()
    ) == {1, 2}

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for row in rows_by_stage["bpe"]:
        expected = tokenizer.encode(
            sanitised[row.doc_id].text, add_special_tokens=False
        ).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected


def test_language_filter_on_unlabelled_corpus_only_drops_texts_without_letters(spark):
    rows = [(1, "some words", None, None, None), (2, "42", None, None, None)]
    docs_df = make_df(spark, rows, SCHEMAS["documents"])
    assert_rows(corpus_pipeline.keep_known_languages(spark, docs_df, ""), rows[:1])


def test_empty_table(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write(tmp_path, "documents", []))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"]
        and result_df.count() == 0
    )
