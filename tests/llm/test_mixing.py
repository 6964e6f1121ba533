import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hearthstat.llm import reports
from hearthstat.llm.mixing import (
    mix_sources,
    plan_mix,
    repeating_weights,
    weights_from_table,
)
from tests.helpers import assert_rows
from tests.llm.corpus import make_df, uses_python_worker, with_columns_named, write

DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def generate_corpus(n_docs=900):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["b", "B", "é", "z10", "z9", "", None]
    return [(n, "w\t" * rng.randrange(40), rng.choice(sources)) for n in range(n_docs)]


def reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.usefixtures("as_if_large")
def test_report_matches_reference_targets(spark, tmp_path):
    rows = generate_corpus() + [(-1, None, "b"), (-2, None, "empty")]
    data_dir = write(
        tmp_path, "documents", [(n, text, None, s, None) for n, text, s in rows]
    )
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )

    report = reports.source_mix(spark, data_dir).collect()
    assert len(report) == len(rows)
    for row in report:
        assert row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == source) - target) <= 20
        )


def test_threshold_samples_match_hash_order_and_are_nested(spark):
    docs_df = make_df(
        spark, [(n, text, "one") for n, text, _ in generate_corpus(6000)], DOCS_SCHEMA
    )
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 4)
    previous_ids = set()
    for budget in (0.21, 0.67):
        plan_df = plan_mix(docs_df, repeating_weights([1]), budget)
        assert not uses_python_worker(plan_df)
        rows = plan_df.where("size > 0").orderBy(sampling_hash).collect()
        cumulative_sizes = list(accumulate((row.size for row in rows), initial=0))
        cutoff = min(
            range(len(cumulative_sizes)),
            key=lambda n: abs(cumulative_sizes[n] - rows[0].target),
        )
        sampled_ids = {row.doc_id for row in rows if row.copies}
        assert (
            sampled_ids == {row.doc_id for row in rows[:cutoff]}
            and sampled_ids > previous_ids
        )
        previous_ids = sampled_ids


def test_partitioning_does_not_change_the_mix(spark):
    docs_df = make_df(spark, generate_corpus(), DOCS_SCHEMA)
    weight_fn = repeating_weights([3, 1])
    assert_rows(
        mix_sources(docs_df, weight_fn, 0.8, 3),
        mix_sources(docs_df.repartition(7), weight_fn, 0.8, 3),
    )


def test_handles_edge_cases_missing_weights_and_column_collisions(spark):
    rows = [(1, "w " * 200_000, "a"), (2, "w", "a"), (2, "w", "a"), (None, "w", None)]
    rows += [(3, "w", "unlisted"), (4, "w", "negative"), (5, None, "a")]
    docs_df = with_columns_named(
        make_df(spark, rows, DOCS_SCHEMA), "size target copies quota row lot"
    )
    weight_fn = weights_from_table(
        make_df(spark, [("a", 1.0), (None, 1.0), ("negative", -1.0)], WEIGHTS_SCHEMA)
    )
    mixed_df = mix_sources(docs_df, weight_fn, budget=10, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.select("doc_id", "size"),
        [(n, "extra") for n in (1, 2, 2, None, 5)] * 2,
    )
    plan_df = plan_mix(docs_df, weight_fn, 10, 2).where("doc_id = 3")
    assert_rows(
        plan_df.select("size", "target", "copies", "quota"), [(1, 0.0, 0, "extra")]
    )


def test_empty_table(spark):
    assert (
        mix_sources(make_df(spark, [], DOCS_SCHEMA), repeating_weights([1])).count()
        == 0
    )
