"""PII detection and redaction tests. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest

from hearthstat.llm import reports
from hearthstat.llm.pii import sanitise
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_df,
    read_texts,
    uses_python_worker,
    with_columns_named,
    write_texts,
)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def assert_report_has_every_entity(spark, data_dir):
    report = {
        row.doc_id: row for row in reports.personal_data(spark, data_dir).collect()
    }
    texts = read_texts(data_dir)
    assert len(report) == len(texts)
    for doc_id, text in texts:
        spans = sorted(
            (match.start(), rule_index, f"{entity_type}:{match.start()}:{match.end()}")
            for rule_index, (entity_type, (pattern, is_valid)) in enumerate(
                PII_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match.group())
        )
        expected_spans, row = [span for *_, span in spans], report[doc_id]
        assert row[1:5] == tuple(
            sum(span[1] == rule_index for span in spans) for rule_index in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == expected_spans
        assert expected_spans or not row.spans
    assert all(any(row[column] for row in report.values()) for column in range(1, 5))


def test_report_matches_reference_regexes(spark, sample_dir):
    assert_report_has_every_entity(spark, sample_dir)


def test_handles_adjacent_overlapping_and_near_miss_entities(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) 010-0199",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "30569309025904",
        "é",
        "😀",
        "\ufeff",
        "\n",
        "9",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    assert_report_has_every_entity(
        spark, write_texts(tmp_path, enumerate([None, *texts]))
    )


def test_identifying_terms_are_generalised_or_removed(spark):
    rows = [(n, f"write to the market and stall{n}") for n in range(10, 110)]
    rows += [
        (1, "write to Marwenna Quillfeather: mq@mail.example"),
        (2, "😀 QUILLFEATHER (MQ@mail.example) and marwenna, the market"),
    ]
    sanitised_df = sanitise(make_df(spark, rows))
    assert not uses_python_worker(sanitised_df)
    texts = {row.doc_id: row.text for row in sanitised_df.collect()}
    assert texts == dict(rows) | {
        1: "write to mar* [REMOVED]: [EMAIL]",
        2: "😀 [REMOVED] ([EMAIL]) and mar*, the market",
    }
    spans_df = sanitised_df.where("doc_id = 2").selectExpr("inline(spans)")
    assert_rows(spans_df, [("term", 2, 14), ("email", 16, 31), ("term", 37, 45)])


@pytest.mark.parametrize("threshold", [0.47, 0.83, 1.0])
def test_redacted_terms_match_brute_force_mutual_information(spark, threshold):
    rng = random.Random(1)

    def sample_tokens(prefix, vocab_size, size_limit):
        weights = [1 / rank for rank in range(1, vocab_size + 1)]
        indices = rng.choices(range(vocab_size), weights, k=rng.randrange(size_limit))
        return {f"{prefix}{n}" for n in indices}

    docs = [
        (sample_tokens("x@y.e", 40, 5), sample_tokens("t", 300, 25)) for _ in range(150)
    ]
    docs += rng.choices(docs, k=30)

    def compute_disclosure_risk(entity, term):
        entity_doc_count = sum(entity in entities for entities, _ in docs)
        cooccurs = [entity in entities for entities, terms in docs if term in terms]
        return 1 + math.log(sum(cooccurs) / len(cooccurs)) / math.log(
            len(docs) / entity_doc_count
        )

    expected = [
        (doc_id, term)
        for doc_id, (entities, terms) in enumerate(docs)
        for term in terms
        if any(compute_disclosure_risk(entity, term) > threshold for entity in entities)
    ]
    texts = [" ".join(sorted(entities | terms)) for entities, terms in docs]
    sanitised_df = sanitise(make_df(spark, enumerate(texts)), threshold)
    spans = (
        sanitised_df.selectExpr("doc_id", "inline(spans)")
        .where("kind = 'term'")
        .collect()
    )
    assert sorted(
        (s.doc_id, texts[s.doc_id][s.start : s.end]) for s in spans
    ) == sorted(expected)
    assert bool(expected) == (threshold < 1)


def test_handles_long_character_runs_and_document_with_many_shared_entities(spark):
    entries = [f"name{n} user{n}@mail.example" for n in range(3000)]
    rows = [(-1, "a" * 300_000 + "@ " + "1 " * 200_000 + "x@y" + ".z" * 100_000)]
    rows += [
        (-2, " ".join(entries)),
        *((n, f"1 {entry}") for n, entry in enumerate(entries)),
    ]
    span_counts_df = (
        sanitise(make_df(spark, rows))
        .where("doc_id < 1")
        .selectExpr("doc_id", "size(spans)")
    )
    assert_rows(span_counts_df, [(-1, 2), (-2, 6000), (0, 2)])


def test_handles_edge_cases_and_column_collisions(spark):
    phone_and_card_text = "\ufeffcall +30569309025904 now"
    rows = [
        (1, phone_and_card_text),
        (1, phone_and_card_text),
        (None, "x@y.z"),
        (2, None),
        (3, ""),
        (4, "call now"),
    ]
    docs_df = with_columns_named(
        make_df(spark, rows), "found text_key term_edits spans copies term"
    )
    sanitised_df = sanitise(docs_df)
    assert sanitised_df.columns == docs_df.columns
    redacted_phone_row = (1, "\ufeffcall [PHONE] now", 2, "extra")
    other_rows = [
        (None, "[EMAIL]", 1, "extra"),
        (2, None, 0, "extra"),
        (3, "", 0, "extra"),
    ]
    other_rows += [(4, "call now", 0, "extra")]
    assert_rows(
        sanitised_df.selectExpr("doc_id", "text", "size(spans)", "found"),
        [redacted_phone_row] * 2 + other_rows,
    )


def test_empty_table(spark):
    assert sanitise(make_df(spark, [])).count() == 0
