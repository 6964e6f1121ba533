import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthstat.llm import near_dedup, reports
from hearthstat.llm.components import connected_components
from hearthstat.llm.minhash import MinHash
from hearthstat.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import assert_rows
from tests.llm.corpus import (
    make_df,
    generate_distinct_words,
    read_texts,
    with_columns_named,
)


def brute_force_components(texts, shingle_size):
    """Compute connected components using exact Jaccard similarity on pairs sharing a shingle."""
    sizes, roots, inverted_index = {}, {}, defaultdict(list)
    for doc_id, text in sorted(texts):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles = {tuple(words[pos : pos + shingle_size]) for pos in starts}
        sizes[doc_id], roots[doc_id] = len(shingles), doc_id
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= 80 * (sizes[doc_id] + sizes[other_id] - overlap):
                min_root, max_root = sorted((roots[doc_id], roots[other_id]))
                roots = {
                    node: min_root if label == max_root else label
                    for node, label in roots.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, sizes[doc_id], roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in roots
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_report_matches_brute_force(spark, sample_dir):
    expected = brute_force_components(read_texts(sample_dir), 4)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_rows(reports.near_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("block_documents", [4, 512])
def test_clusters_and_chains_near_threshold_match_brute_force(spark, block_documents):
    rng = random.Random(block_documents)
    texts = [
        apply_random_edits(rng, generate_distinct_words("big", 90), rng.randint(1, 3))
        for _ in range(70)
    ]
    chain_words = generate_distinct_words("chain", 400).split()
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 9)]
    texts += [
        generate_distinct_words("shared", 60)
        + " "
        + generate_distinct_words(f"own{n}_", 2 + n)
        for n in range(20)
    ]
    texts += [None, "", " \n", " ", "One two", "one\tTWO", "two one", "É b", "é b"]
    texts += ["x " * 9, "x " * 5]
    texts = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    result_df = find_near_duplicates(make_df(spark, texts), MinHash(4), block_documents)
    assert_rows(result_df, brute_force_components(texts, 4))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    prefix = generate_distinct_words("w", 100_000)
    texts = [
        (1, generate_distinct_words("a", 100)),
        (2, generate_distinct_words("a", 80)),
        (3, generate_distinct_words("b", 100)),
    ]
    texts += [
        (4, generate_distinct_words("b", 79)),
        (5, f"{prefix} {generate_distinct_words('x', 50_000)}"),
        (6, prefix),
    ]
    texts += [(7, f"{prefix} end")]
    result_df = find_near_duplicates(make_df(spark, texts), MinHash(1)).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 6)])


def test_avoids_all_pairs_comparison_for_templated_pages_and_similar_clusters(
    spark, monkeypatch
):
    template = generate_distinct_words("shared", 100)
    tiled_row_counts = []
    texts = [
        f"{template} {generate_distinct_words(f'own{n}_', 15)}" for n in range(200)
    ]
    texts += [
        f"{template} {generate_distinct_words(f'group{n % 2}_', 15)} own{n}"
        for n in range(200)
    ]
    original_link = near_dedup._link

    def spy_link(tiled_df, *args):
        tiled_row_counts.append(tiled_df.count())
        return original_link(tiled_df, *args)

    monkeypatch.setattr(near_dedup, "_link", spy_link)
    result_df = find_near_duplicates(
        make_df(spark, enumerate(texts)), MinHash(4), block_documents=40
    )
    assert_rows(result_df, brute_force_components(enumerate(texts), 4))
    assert sum(tiled_row_counts) <= 2 * len(texts)


def test_minhash_collisions_follow_binomial_distribution():
    minhash = MinHash(1)
    texts = [
        generate_distinct_words(f"t{n}_", size)
        for n in range(400)
        for size in (100, 80)
    ]
    signatures = np.array(
        [minhash.signature(s) for s in minhash.shingle_sets(pa.array(texts))]
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=1)
    assert collisions.std() == pytest.approx((128 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert collisions.min() > minhash.min_collisions


def test_dedup_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = with_columns_named(
        make_df(spark, rows), "kept copy component_id prefix root"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "copy"),
        [(n, "extra") for n in (1, None, None, 3, 4)],
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_df(spark, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, n) for n in range(100, 120)),
        (7, 7),
        (300, 300),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 120), 200)
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )


def test_row_and_tile_sizes_stay_bounded_with_skewed_doc_id(spark, monkeypatch):
    tile_stats, original_link = [], near_dedup._link

    def spy_link(tiled_df, tile_key, minhash):
        tile_stats.extend(
            tiled_df.groupBy(tile_key)
            .agg(F.count("*"), F.max(F.size("prefix")))
            .collect()
        )
        return original_link(tiled_df, tile_key, minhash)

    monkeypatch.setattr(near_dedup, "_link", spy_link)
    common_text = generate_distinct_words("w", 60)
    rare_text = generate_distinct_words("r", 60)
    texts = [(7, f"{common_text} end{n}") for n in range(200)] + [
        (7, rare_text),
        (7, None),
    ]
    texts += [
        (3, f"{rare_text} end"),
        (9, common_text),
        *((n, generate_distinct_words(f"{n}x", 9)) for n in range(10, 400)),
    ]
    result_df = find_near_duplicates(make_df(spark, texts), block_documents=16)
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(n, n if n > 9 else 3) for n, _ in texts],
    )
    assert tile_stats and all(
        n_rows <= 64 and max_prefix_size <= 128
        for _, n_rows, max_prefix_size in tile_stats
    )
