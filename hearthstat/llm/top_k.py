"""Exact top-k inner product search using tiled matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthstat.llm.batches import positions_in_runs
from hearthstat.sources.scratch import stage

_QUERIES_PER_MATMUL = 128
_INT64_INFO = np.iinfo(np.int64)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are not read. Each pair of query
    block and candidate shard forms a tile, which computes a local top ``k`` per query. These
    results are then merged ``fan_in`` at a time, so task size does not grow with either input.

    Ties go to the smaller ``vec_id``. If both inputs hold integers, scores are exact longs that
    saturate on overflow; otherwise they are doubles. Shorter vectors are treated as zero-padded.
    Rows with a null id, a null vector, or a null or non-finite component are ignored. Rows that
    share an id are deduplicated by keeping the greatest vector. If either input is empty, the
    result is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = stage(_clean_vectors(queries, score_type)), stage(
        _clean_vectors(candidates, score_type)
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def search(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = _search_tile(block, shard.sort_by("vec_id"), k, exclude_own_id)
        return top_k.append_column("shard", pa.repeat(tile_key[1], len(top_k)))

    query_tiles = _assign_tiles(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "block", "shard"
    )
    candidate_tiles = _assign_tiles(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, f"query_id bigint, vec_id bigint, score {score_type}, shard bigint"
    )
    rank_window = Window.partitionBy("query_id", "shard").orderBy(
        F.desc("score"), "vec_id"
    )
    while True:
        n_shards = math.ceil(n_shards / fan_in)
        top_k = (
            top_k.withColumn("shard", F.floor(F.col("shard") / fan_in))
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= k)
        )
        if n_shards == 1:
            return top_k.select("query_id", "rank", "vec_id", "score")


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to floor(scale * x); return null unless all components are finite."""
    quantised = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(_is_finite(vector), quantised)


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _clean_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    valid_vectors = vectors.where(
        F.col("vec_id").isNotNull() & _is_finite(F.col("embedding"))
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.col("embedding").cast(f"array<{element_type}>")).alias("embedding")
    )


def _assign_tiles(
    vectors: DataFrame, part_col: str, n_parts: int, other_col: str, n_other_parts: int
) -> DataFrame:
    """Hash-partition vectors by id and replicate each to every partition of the other input."""
    return vectors.select(
        "*",
        F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).alias(part_col),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other_parts - 1))).alias(
            other_col
        ),
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top candidates in a shard, which must be sorted by id."""
    left = _to_padded_matrix(block["embedding"])
    right = _to_padded_matrix(shard["embedding"])
    n_dims = min(left.shape[1], right.shape[1])
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    score_type = left.dtype
    left, right = _cast_for_exact_matmul(left[:, :n_dims], right[:, :n_dims])
    # Select one extra candidate when a self-match may be filtered out below.
    limit = min(k + exclude_own_id, len(vec_ids))

    results = [(query_ids[:0], vec_ids[:0], np.empty(0, score_type))]
    for offset in range(0, len(query_ids) if limit else 0, _QUERIES_PER_MATMUL):
        scores = left[offset : offset + _QUERIES_PER_MATMUL] @ right.T
        if scores.dtype == object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        rows, columns = _top_k_per_row(scores, limit)
        top_scores = scores[rows, columns].astype(score_type)
        results.append((query_ids[offset + rows], vec_ids[columns], top_scores))

    query_id, vec_id, score = map(np.concatenate, zip(*results, strict=True))
    table = pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return table.filter(pa.array(query_id != vec_id)) if exclude_own_id else table


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores without sorting, leftmost on ties."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to doubles for speed, or to Python ints if an integer sum could lose precision."""
    floats = left.astype(np.float64), right.astype(np.float64)
    score_bound = left.shape[1] * math.prod(
        np.abs(matrix).max(initial=0) for matrix in floats
    )
    if left.dtype == np.float64 or score_bound < 2**53:
        return floats
    return left.astype(object), right.astype(object)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a zero-padded matrix with one row per vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.repeat(np.arange(len(lengths)), lengths), positions_in_runs(lengths)] = (
        values
    )
    return matrix
