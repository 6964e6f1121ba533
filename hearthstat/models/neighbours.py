"""Find places with similar rent paths using approximate nearest neighbour search.

The places in each geographic level are sorted along several randomly rotated Z-order curves, which
tend to preserve locality (Zhang, Li and Jestes, 2012). Each ordering is split into fixed-size
blocks, and an exact search runs within each block. The cost is linear in the number of places,
even if many of them have identical paths.

The blocks of one curve are then reused as an index. A neighbour's neighbour is likely to be a
neighbour (Dong, Charikar and Li, 2011), so each place probes the unsearched blocks that contain its
one- and two-hop neighbours. Places with no candidate blocks are skipped. The search stops when
recall, measured by brute force on a sample of places, reaches the target.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.domain import PLACE_KEYS
from hearthstat.functions.numbers import integer_divide
from hearthstat.models.paths import as_matrix, sum_over_batches
from hearthstat.operators.groups import SkewAwareGroups
from hearthstat.sources.scratch import checkpoint_reliably

_PAIRS_SCHEMA = "area string, sub_area string, peer string, distance double"
_CURVES_PER_PASS = 3
_REFINEMENTS_PER_LAYOUT = 2
_RECALL_SAMPLE_SIZE = 400
_QUERY_BATCH_SIZE = 1024
_MAX_PASSES = 100


def find_nearest_paths(
    paths: DataFrame, k: int = 5, block_size: int = 2048, min_recall: float = 0.96
) -> DataFrame:
    """Return each place's ``k`` approximate nearest neighbours in its level, ranked by ``position``.

    Distances are exact, and recall on the sampled places is at least ``min_recall``.
    """
    paths = checkpoint_reliably(paths)
    for neighbours in islice(_refine_neighbours(paths, k, block_size), _MAX_PASSES):
        if _estimate_recall(paths, neighbours, k) >= min_recall:
            return neighbours.select(*PLACE_KEYS, "position", "peer", "distance")
    raise ArithmeticError(
        f"The search for similar places did not settle in {_MAX_PASSES} passes"
    )


def _refine_neighbours(
    paths: DataFrame, k: int, block_size: int
) -> Iterator[DataFrame]:
    """Yield the top ``k`` neighbours after each pass, adding new curves as candidates soon run out."""
    centre, scale = _centre_and_scale(paths)
    neighbours = None
    for seed in count():
        blocks = checkpoint_reliably(
            _assign_blocks(
                checkpoint_reliably(_project_onto_z_curves(paths, centre, scale, seed)),
                block_size,
            )
        )
        new_pairs = blocks.groupBy("area", "curve", "block").applyInArrow(
            lambda block: _search_block(block, block, k), _PAIRS_SCHEMA
        )
        yield (neighbours := _keep_nearest(new_pairs, neighbours, k))

        block_index = blocks.where(F.col("curve") == 0).drop("curve")
        visited = block_index.select(*PLACE_KEYS, "block")
        for _ in range(_REFINEMENTS_PER_LAYOUT):
            probes = checkpoint_reliably(
                _find_candidate_blocks(neighbours, block_index).subtract(visited)
            )
            yield (
                neighbours := _keep_nearest(
                    _probe_blocks(probes, block_index, neighbours, k), neighbours, k
                )
            )
            visited = visited.union(probes)


def _keep_nearest(
    new_pairs: DataFrame, neighbours: DataFrame | None, k: int
) -> DataFrame:
    candidates = (
        new_pairs
        if neighbours is None
        else new_pairs.unionByName(neighbours.drop("position"))
    )
    distance_window = Window.partitionBy(*PLACE_KEYS).orderBy("distance", "peer")
    return checkpoint_reliably(
        candidates.repartition(*PLACE_KEYS)
        .groupBy(*PLACE_KEYS, "peer")
        .agg(F.min("distance").alias("distance"))
        .withColumn("position", F.row_number().over(distance_window))
        .where(F.col("position") <= k)
    )


def _find_candidate_blocks(neighbours: DataFrame, block_index: DataFrame) -> DataFrame:
    """Return (area, sub_area, block) for the blocks of each place's one- and two-hop neighbours."""

    def get_neighbour_blocks(blocks: DataFrame) -> DataFrame:
        joined = neighbours.join(
            blocks.withColumnRenamed("sub_area", "peer"), ["area", "peer"]
        )
        return joined.select(*PLACE_KEYS, "block")

    one_hop_blocks = checkpoint_reliably(
        get_neighbour_blocks(block_index.drop("path")).distinct()
    )
    return one_hop_blocks.union(get_neighbour_blocks(one_hop_blocks))


def _probe_blocks(
    probes: DataFrame, block_index: DataFrame, neighbours: DataFrame, k: int
) -> DataFrame:
    """Search the probed blocks for places closer than each query's farthest current neighbour.

    Heavily probed blocks are salted to spread their queries across several tasks.
    """
    search_radii = neighbours.groupBy(*PLACE_KEYS).agg(F.max("distance").alias("reach"))
    # Skip queries with a zero radius: nothing can be closer than an identical path.
    queries = block_index.drop("block").join(
        search_radii.where(F.col("reach") > 0), list(PLACE_KEYS)
    )
    num_salts = F.ceil(F.count("*") / (16 * _QUERY_BATCH_SIZE)).alias("parties")
    salt_counts = checkpoint_reliably(probes.groupBy("area", "block").agg(num_salts))
    salted_queries = (
        probes.join(salt_counts, ["area", "block"])
        .join(queries, list(PLACE_KEYS))
        .withColumn("party", F.pmod(F.xxhash64("sub_area"), F.col("parties")))
    )
    replicated_blocks = block_index.join(salt_counts, ["area", "block"]).withColumn(
        "party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1))
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguous references.
    query_groups, block_groups = (
        side.toDF(*side.columns).groupBy("area", "block", "party")
        for side in (salted_queries, replicated_blocks)
    )
    return query_groups.cogroup(block_groups).applyInArrow(
        lambda a, b: _search_block(a, b, k), _PAIRS_SCHEMA
    )


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each query's nearest neighbours in a block, within the ``reach`` radius if present."""
    block = block.sort_by("sub_area")
    query_points, points = (
        as_matrix(side["path"].combine_chunks()) for side in (queries, block)
    )
    query_points = query_points.reshape(-1, points.shape[1])
    # Take one extra candidate because a query may match itself.
    num_candidates = min(k + 1, len(points))
    centroid = points.mean(axis=0)
    centred = points - centroid
    nearest = np.empty((len(query_points), num_candidates), int)
    for start in range(0, len(query_points), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        # Squared distances, omitting the query's squared norm, which is constant within each row.
        distance_scores = (centred**2).sum(axis=1) - 2 * (
            query_points[batch_slice] - centroid
        ) @ centred.T
        nearest[batch_slice] = distance_scores.argpartition(num_candidates - 1, axis=1)[
            :, :num_candidates
        ]

    query_idx, peer_idx = (
        np.repeat(np.arange(len(query_points)), num_candidates),
        nearest.ravel(),
    )
    distances = np.linalg.norm(query_points[query_idx] - points[peer_idx], axis=1)
    if "reach" in queries.column_names:
        in_radius = distances < queries["reach"].to_numpy()[query_idx]
        query_idx, peer_idx, distances = (
            query_idx[in_radius],
            peer_idx[in_radius],
            distances[in_radius],
        )
    query_keys = {name: queries[name].take(query_idx) for name in PLACE_KEYS}
    pairs = pa.table(
        {**query_keys, "peer": block["sub_area"].take(peer_idx), "distance": distances}
    )
    return pairs.filter(pc.not_equal(pairs["sub_area"], pairs["peer"]))


def _estimate_recall(paths: DataFrame, neighbours: DataFrame, k: int) -> float:
    """Estimate recall with a brute-force search on a fixed-size sample of places."""
    sample = paths.orderBy(F.xxhash64(*PLACE_KEYS), *PLACE_KEYS).limit(
        _RECALL_SAMPLE_SIZE
    )
    sample_rows = (
        neighbours.join(F.broadcast(sample), list(PLACE_KEYS))
        .groupBy(*PLACE_KEYS, "path")
        .agg(F.collect_list("distance").alias("distances"))
        .collect()
    )

    def count_closer_points(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["path"])
        counts = np.zeros((len(sample_rows), k))
        indices_by_area = batch.select(["area"]).to_pandas().groupby("area").indices
        for i, (area, _, path, distances) in enumerate(sample_rows):
            all_distances = np.linalg.norm(
                points[indices_by_area.get(area, [])] - path, axis=1
            )
            counts[i, : len(distances)] = (
                all_distances[:, None] * (1 + 1e-12) < distances
            ).sum(axis=0)
        return counts

    if not sample_rows:
        return 1.0
    closer_counts = sum_over_batches(paths, count_closer_points, (len(sample_rows), k))
    # The count of closer points includes the query place itself.
    return 1 - (closer_counts > k).sum() / sum(
        len(row["distances"]) for row in sample_rows
    )


def _centre_and_scale(paths: DataFrame) -> tuple[np.ndarray, float]:
    """Return the mean path and the largest per-step standard deviation (1.0 if that is zero)."""
    step_stats = (
        paths.select(F.posexplode("path").alias("step", "change"))
        .groupBy("step")
        .agg(F.avg("change").alias("mean"), F.stddev_pop("change").alias("deviation"))
        .collect()
    )
    # Round so the result does not depend on the order in which partitions are summed.
    centre = np.round([step["mean"] for step in sorted(step_stats)], 6)
    scale = round(max((step["deviation"] for step in step_stats), default=0.0), 6)
    return centre, scale or 1.0


def _project_onto_z_curves(
    paths: DataFrame, centre: np.ndarray, scale: float, seed: int
) -> DataFrame:
    """Return one row per place and randomly rotated ``curve``, with its ``z_value`` sort key."""
    rng = np.random.default_rng(seed)
    num_dims = len(centre)
    rotations = [
        np.linalg.qr(rng.normal(size=(num_dims, num_dims))).Q
        for _ in range(_CURVES_PER_PASS)
    ]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (as_matrix(batch["path"]) - centre) / scale
            for curve, rotation in enumerate(rotations):
                curve_batch = batch.append_column(
                    "curve", pa.repeat(curve, batch.num_rows)
                )
                yield curve_batch.append_column("z_value", _z_values(points @ rotation))

    return paths.mapInArrow(
        project_batches, f"{paths.schema.toDDL()}, curve bigint, z_value binary"
    )


def _z_values(points: np.ndarray) -> pa.Array:
    """Quantise each coordinate to 16 bits and interleave the bits, most significant first."""
    quantised = ((np.arctan(points) / np.pi + 0.5) * 0xFFFF).astype(">u2")
    bits = np.unpackbits(quantised[:, :, None].view(np.uint8), axis=2)
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
    return pa.array(map(bytes, interleaved), pa.binary())


def _assign_blocks(projected: DataFrame, size: int) -> DataFrame:
    """Split each curve into blocks of ``size`` places, merging a small remainder into the last."""
    ordered = (
        SkewAwareGroups.of(projected, ["area", "curve"])
        .totals(places=F.count("*"))
        .row_number(["z_value", "sub_area"], "number")
        .rows()
    )
    block = integer_divide(
        F.least(F.col("number") - 1, F.col("places") - size // 2), F.lit(size)
    )
    return ordered.select(*PLACE_KEYS, "path", "curve", block.alias("block"))
