import math
import random
from operator import mul

import pyarrow.parquet as pq

from hearthstat.llm import reports
from hearthstat.llm.top_k import top_k_inner_products
from tests.helpers import assert_rows
from tests.llm.corpus import make_df, with_columns_named, write

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [(-sum(map(mul, query, v)), n) for n, v in candidates if n != query_id]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def test_report_matches_brute_force(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (r["vec_id"], [math.floor(256 * x) for x in r["embedding"]]) for r in records
    ]
    queries = [vector for vector in vectors if vector[0] % 50 == 0]
    assert_rows(
        reports.nearest_vectors(spark, sample_dir),
        brute_force_top_k(queries, vectors, 5),
    )


def test_ties_and_mixed_dimensions_across_many_tiles_and_merge_levels(spark):
    rng = random.Random(0)
    vectors = [(n, rng.choices([-1, 0, 1], k=rng.randrange(4))) for n in range(-40, 50)]
    queries = make_df(spark, vectors[::7], INTEGER_VECTORS_SCHEMA)
    candidates = make_df(spark, vectors, INTEGER_VECTORS_SCHEMA)
    actual = top_k_inner_products(
        queries, candidates, 6, block_rows=4, shard_rows=7, fan_in=2
    )
    assert_rows(actual, brute_force_top_k(vectors[::7], vectors, 6))


def test_excludes_invalid_vectors(spark, tmp_path):
    vectors = [(0, [1.0, -0.001]), (1, [0.5, 0.5]), (50, None), (100, [1.0, None])]
    vectors += [(2, [math.nan, 1.0]), (3, [-math.inf, 1.0]), (None, [1.0, 1.0])]
    report = reports.nearest_vectors(spark, write(tmp_path, "embeddings", vectors))
    assert_rows(report, [(0, 1, 1, 256 * 128 - 128)])


def test_accepts_finite_components_of_any_magnitude(spark, tmp_path):
    vectors = [(0, [1.0]), (1, [3e38]), (2, [-3e38]), (3, [])]
    report = reports.nearest_vectors(spark, write(tmp_path, "embeddings", vectors))
    assert_rows(report, [(0, 1, 1, 2**63 - 1), (0, 2, 3, 0), (0, 3, 2, -(2**63))])


def test_scores_beyond_double_precision_are_exact(spark):
    queries = make_df(spark, [(0, [2**30, 1])], INTEGER_VECTORS_SCHEMA)
    candidates = make_df(
        spark,
        [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])],
        INTEGER_VECTORS_SCHEMA,
    )
    expected = [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1), (0, 3, 1, 2**60)]
    assert_rows(top_k_inner_products(queries, candidates), expected)


def test_double_embeddings_duplicate_rows_and_column_name_collisions(spark):
    rows = [(1, [0.5]), (1, [0.5]), (2, [0.25]), (2, [0.125])]
    vectors = make_df(spark, rows, "vec_id bigint, embedding array<double>")
    vectors = with_columns_named(vectors, "block shard score rank query_id")
    actual = top_k_inner_products(
        vectors.where("vec_id = 1"), vectors, exclude_own_id=False
    )
    assert_rows(actual, [(1, 1, 1, 0.25), (1, 2, 2, 0.125)])


def test_empty_queries_or_candidates(spark):
    empty_df = make_df(spark, [], INTEGER_VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1])], INTEGER_VECTORS_SCHEMA)
    for queries, candidates in [
        (empty_df, single_df),
        (single_df, empty_df),
        (empty_df, empty_df),
        (single_df, single_df),
    ]:
        assert top_k_inner_products(queries, candidates).count() == 0
