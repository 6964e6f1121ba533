import random
from collections import Counter

import pytest

from hearthstat.llm import quality, reports
from hearthstat.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, score_quality
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_df,
    generate_distinct_words,
    generate_text,
    read_texts,
    uses_python_worker,
    with_columns_named,
    write_texts,
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    sizes = len(words), sum(map(len, words))
    return (
        doc_id,
        *sizes,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_metrics_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "\r\n", "é😀\x0b", "<#>", "\u00a0"]
    edge_cases = [
        None,
        "",
        generate_distinct_words("w", 150_000) + " " + generate_distinct_words("w", 7),
        "ha " * 50_000,
    ]
    edge_cases += [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)
    ]
    texts = read_texts(sample_dir) + [
        (-1 - n, text) for n, text in enumerate(edge_cases)
    ]
    report = reports.text_quality(spark, write_texts(tmp_path, texts))
    assert_rows(
        report.drop("kept", "p_good"),
        [reference_quality_metrics(*pair) for pair in texts],
    )
    assert report.where("base_failed AND kept").count() == 0


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored = (
        reports.text_quality(spark, sample_dir)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in scored.collect())
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_expectation_maximisation_recovers_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes():
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)

    model = fit_label_model(
        Counter(sample_votes() for _ in range(40_000)), len(accuracies)
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_fit_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(quality, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_label_model({(GOOD, BAD): 5, (GOOD, GOOD): 50}, 2)


def test_keeps_documents_with_one_bad_vote_but_not_several(spark):
    rng = random.Random(1)
    # The corrupted texts are synthetic.
    corrupted = [generate_text(rng, 60).upper().replace(" ", "$$$ ") for _ in range(40)]
    clean = [f"{generate_text(rng, 60)} the of and to the in it" for _ in range(200)]
    tagged = [text + " #tag" * 4 + " & more" * 2 + " <b> <i>" for text in clean[:10]]
    texts = [*corrupted, *clean, *tagged]
    scored = score_quality(make_df(spark, enumerate(texts)))
    assert not uses_python_worker(
        quality.compute_text_signals(make_df(spark, enumerate(texts)))
    )
    rows = scored.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False] * 40 + [True] * 210
    assert all(row.votes.count(BAD) == 1 for row in rows[-10:])


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = "It was a quiet morning in the harbour, and the boats were waiting for the tide."
    rows = [(1, text), (1, text), (None, text), (2, None)]
    scored = score_quality(
        with_columns_named(make_df(spark, rows), "votes kept n_words p_good")
    )
    assert_rows(
        scored.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False)],
    )


def test_empty_table(spark):
    assert score_quality(make_df(spark, [])).count() == 0
