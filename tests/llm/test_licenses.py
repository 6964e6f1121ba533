import random
import re
from fractions import Fraction

import pytest

from hearthstat.llm import reports
from hearthstat.llm.licenses import PHRASES, LicenseTemplate, scan_licenses
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_df,
    generate_distinct_words,
    read_texts,
    uses_python_worker,
    with_columns_named,
    write_texts,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_summary(doc_id, text):
    words = split_words(text)
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, labels


def test_phrase_detection_matches_brute_force(spark, sample_dir, tmp_path):
    edge_cases = [
        None,
        "",
        "--",
        "cc by nc",
        "CC-BY-NC cc_by\x00nc",
        "cc by ncé",
        "é cc\u00a0by nc 😀",
    ]
    edge_cases += [
        "Under the\nMIT license, APACHE LICENSE, VERSION 2.0; apache license version 20"
    ]
    texts = read_texts(sample_dir) + [
        (-1 - n, text) for n, text in enumerate(edge_cases)
    ]
    report_df = reports.license_notices(spark, write_texts(tmp_path, texts))
    assert_rows(
        report_df.drop("labels", "score"),
        [reference_phrase_summary(*pair) for pair in texts],
    )
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_template_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    vocabulary = generate_distinct_words("w", 25).split()
    word_lists = [rng.sample(vocabulary, size) for size in (2, 3, 5, 5, 8, 10)]
    templates = [
        LicenseTemplate(f"t{n}", f"f{n}", " ".join(words))
        for n, words in enumerate(word_lists)
    ]
    weights = [1 / rank for rank in range(3, 28)]
    texts = [(n, " ".join(rng.choices(vocabulary, weights, k=n))) for n in range(90)]
    expected = [
        (doc_id, start, template.label, overlap)
        for doc_id, text in texts
        for start in range(0, doc_id, 10)
        for template, template_words in zip(templates, word_lists, strict=True)
        if (overlap := len(set(template_words) & set(text.split()[start : start + 20])))
        >= Fraction(str(threshold)) * len(template_words)
    ]
    scanned_df = scan_licenses(make_df(spark, texts), templates, threshold)
    matches_df = scanned_df.selectExpr("doc_id", "inline(matches)").drop(
        "family", "containment"
    )
    assert expected and not uses_python_worker(scanned_df)
    assert_rows(matches_df, expected)


def test_assigns_best_matching_label_to_line_wrapped_and_reworded_notices(spark):
    reworded_notice = (
        "Redistribution and use in source and binary forms, with or without\nchanges, are"
        " permitted provided that the following conditions are met"
    )
    footer = " (c) all rights reserved. GNU General Public License version 2"
    rows = [
        (1, "# the GNU Lesser General\n# Public License, either version 3"),
        (2, reworded_notice),
        (3, generate_distinct_words("w", 200_000) + footer),
        (4, "a general note to the public on the new version of the driving license"),
    ]
    scanned_df = scan_licenses(make_df(spark, rows))
    result_df = scanned_df.selectExpr("doc_id", "array_join(labels, ' ')", "score")
    expected_matches = [
        (1, "lgpl-3", 1.0),
        (2, "bsd", 18 / 19),
        (3, "all-rights-reserved gpl-2", 1.0),
    ]
    assert_rows(result_df, [*expected_matches, (4, "", 0.0)])


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, "under the MIT license")] * 2 + [
        (1, "other"),
        (None, "All rights reserved"),
    ]
    docs_df = with_columns_named(
        make_df(spark, rows), "labels score blocks row_no n_words"
    )
    result_df = scan_licenses(docs_df).selectExpr(
        "doc_id", "size(matches)", "array_join(labels, ' ')"
    )
    assert_rows(
        result_df, [(1, 1, "mit")] * 2 + [(1, 0, ""), (None, 1, "all-rights-reserved")]
    )


def test_empty_table(spark):
    assert scan_licenses(make_df(spark, [])).count() == 0
