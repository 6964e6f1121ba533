"""Cluster near-duplicate documents using an inverted-index join on MinHash coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) of its signature, and measure the posting
   lists. A pair that collides in T coordinates must share a key outside the T - 1 longest lists of
   either document, so only those rarer keys, the document's *prefix*, generate candidates.
3. Compare documents within their *family*: those whose prefix posting lists have the same minimum
   document id. This connects even a very large group of duplicates with linear work.
4. Exhaustively compare the prefix posting lists that still span several components, so no link
   between components is missed. Lists within one component are skipped, as are documents that
   provably overlap too little with other components, such as pages from one template.

All comparisons run in tiles of bounded size, which return component merges instead of pairs.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import limit_batch_bytes, slice_batches
from hearthstat.llm.columns import unique_column_name
from hearthstat.llm.components import connected_components
from hearthstat.llm.minhash import LINK_SCHEMA, SKETCH_SCHEMA, MinHash
from hearthstat.llm.versions import with_version
from hearthstat.sources.scratch import checkpoint_reliably, stage

BLOCK_DOCUMENTS = 512

# Texts longer than this count as multiple documents when sizing blocks.
_DOCUMENT_BYTES = 4096
_TEXT_KEYS = ["version", "doc_id"]


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest connected id) and kept for each row.

    Documents are linked if their shingle sets are similar according to ``minhash``; the threshold
    is inclusive. Null texts and texts without words are never linked. Neither are rows with a null
    id, which are kept and have a null component. Rows that share an id form one node of the graph.
    Texts are never truncated, and empty input produces empty output. Only ``doc_id`` and ``text``
    are read.
    """
    minhash = minhash or MinHash()
    limit_batch_bytes(docs.sparkSession)
    texts = with_version(docs.select(F.col("doc_id").cast("long"), "text"))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield minhash.sketch(batch).append_column("version", batch["version"])

    sketches = stage(
        texts.mapInArrow(sketch_batches, f"{SKETCH_SCHEMA}, version bigint")
    )
    linkable = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    representatives = linkable.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("version", F.struct("doc_id", "version")).alias("version"),
        F.max("doc_id").alias("last_copy"),
        F.first("signature").alias("signature"),
    )
    doc_equivalents = F.greatest(F.octet_length("text") / _DOCUMENT_BYTES, F.lit(1))
    members = stage(
        _compute_prefixes(representatives, minhash.min_collisions)
        .join(texts, _TEXT_KEYS)
        .dropDuplicates([*_TEXT_KEYS, "text"])
        .withColumn("weight", doc_equivalents / block_documents)
        .withColumn("member", F.monotonically_increasing_id())
    )
    family_components = connected_components(_link_within_families(members, minhash))
    candidates = _filter_linkable_members(
        stage(_with_root(members, family_components, "component")), minhash
    )
    cross_component_links = _link_across_components(candidates, minhash)

    duplicate_sets = representatives.where(F.col("doc_id") != F.col("last_copy"))
    duplicate_sets = checkpoint_reliably(
        duplicate_sets.select("set_key", F.col("doc_id").alias("leader"))
    )
    duplicate_links = linkable.join(duplicate_sets, "set_key").select(
        "doc_id", "leader"
    )
    roots = connected_components(
        family_components.union(cross_component_links).union(duplicate_links)
    )
    labelled = _with_root(
        sketches.select("doc_id", "n_shingles"), roots, "component_id"
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns.

    If several rows share a kept id, only the one whose text sorts last is retained.
    """
    duplicate_ids = (
        find_near_duplicates(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    has_id = F.col("doc_id").isNotNull()
    row_number_col = unique_column_name(docs, "copy")
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    return (
        docs.where(has_id)
        .join(stage(duplicate_ids), "doc_id", "left_anti")
        .withColumn(row_number_col, F.row_number().over(id_window))
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
        .unionByName(docs.where(~has_id))
    )


def _compute_prefixes(representatives: DataFrame, min_collisions: int) -> DataFrame:
    """Return (version, doc_id, prefix, family) for texts that share enough keys to have a match."""
    postings = representatives.select(*_TEXT_KEYS, F.explode("signature").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("head")
    )
    shared_keys = stage(key_stats.where(F.col("size") > 1))
    rarest_first = F.sort_array(F.collect_list(F.struct("size", "key", "head")))
    prefix = F.slice("lists", 1, F.size("lists") - min_collisions + 1)
    return stage(
        postings.join(shared_keys, "key")
        .groupBy(*_TEXT_KEYS)
        .agg(rarest_first.alias("lists"))
        .where(F.size("lists") >= min_collisions)
        .withColumns({"prefix": prefix["key"], "family": F.array_min(prefix["head"])})
        .drop("lists")
    )


def _link_within_families(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare documents block by block within each family.

    A family too large for one block is hash-partitioned twice with different salts, so that the
    second partitioning connects the blocks of the first.
    """
    block_counts = checkpoint_reliably(
        members.groupBy("family").agg(_blocks_needed().alias("blocks"))
    )
    salts = F.sequence(F.lit(1), F.least(F.col("blocks"), F.lit(2)))
    salted = members.join(block_counts, "family").withColumn("deal", F.explode(salts))
    block = F.pmod(F.xxhash64(*_TEXT_KEYS, "deal"), F.col("blocks"))
    tile = F.xxhash64("family", "deal", block)
    return _link(salted.withColumn("component", F.col("doc_id")), tile, minhash)


def _filter_linkable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members that could still be linked to another component.

    ``reach`` is the number of a member's shingles that occur in any other component, an upper bound
    on its overlap with any document there. ``is_core`` is true if that overlap would be enough to
    match a document of the same size. In any similar pair, at least one document is core.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_arrays = [
                shingles.view("int64")
                for shingles in minhash.shingle_sets(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_arrays)
            )

    prefix_candidates = members.join(
        _count_cross_component_items(members, "prefix"), "member", "semi"
    )
    shingle_sets = stage(
        prefix_candidates.select("member", "component", "text").mapInArrow(
            extract_shingles, "member bigint, component bigint, shingles array<bigint>"
        )
    )
    max_overlap, size = F.col("reach"), F.col("size")
    candidates = _count_cross_component_items(shingle_sets, "shingles").where(
        minhash.is_enough(max_overlap, size, max_overlap)
    )
    core_flags = candidates.select(
        "member", minhash.is_enough(max_overlap, size, size).alias("is_core")
    )
    return stage(members.join(core_flags, "member"))


def _count_cross_component_items(members: DataFrame, items_col: str) -> DataFrame:
    """Count each member's items (``size``) and those also found in other components (``reach``).

    Members with no shared items are omitted.
    """
    exploded = members.select(
        "member",
        "component",
        F.size(items_col).alias("size"),
        F.explode(items_col).alias("item"),
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_items = stage(exploded.groupBy("item").agg(is_shared).where("is_shared"))
    counts = (
        exploded.join(shared_items, "item", "semi").groupBy("member", "size").count()
    )
    return counts.withColumnRenamed("count", "reach")


def _link_across_components(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare every pair of documents that share a prefix key and are not yet connected.

    Documents are compared in groups (the ``party`` column): either a large component of a family
    or the remainder of that family, with core documents grouped separately. Two groups are compared
    if one is core and they share a key across different components. Each contributes only the
    documents with such a key. Every block of one side then forms a tile with every block of the
    other.
    """
    component_weights = members.groupBy("family", "component").agg(
        F.sum("weight").alias("load")
    )
    large_components = checkpoint_reliably(
        component_weights.where(F.col("load") >= 0.25)
    )
    group_key = F.xxhash64(
        "family", "is_core", F.when(F.col("load").isNotNull(), F.col("component"))
    )
    members = stage(
        members.join(large_components, ["family", "component"], "left").withColumn(
            "party", group_key
        )
    )

    postings = members.select("*", F.explode("prefix").alias("key"))
    assignments = checkpoint_reliably(
        postings.join(_plan_group_comparisons(postings), ["key", "party"])
        .groupBy("member", "weight", "party")
        .agg(F.array_distinct(F.flatten(F.collect_set("hosts"))).alias("hosts"))
        .select("member", "weight", "party", F.explode("hosts").alias("host"))
    )
    block_counts = checkpoint_reliably(
        assignments.groupBy("party", "host").agg(_blocks_needed().alias("blocks"))
    )
    other_block_counts = block_counts.toDF("host", "party", "host_blocks")
    replicated = (
        assignments.join(
            checkpoint_reliably(
                block_counts.join(other_block_counts, ["party", "host"])
            ),
            ["party", "host"],
        )
        .join(members.drop("party"), "member")
        .withColumn(
            "host_block", F.explode(F.sequence(F.lit(0), F.col("host_blocks") - 1))
        )
    )
    own_block = F.xxhash64("party", F.pmod(F.xxhash64(*_TEXT_KEYS), F.col("blocks")))
    other_block = F.xxhash64("host", "host_block")
    return _link(
        replicated,
        F.xxhash64(F.least(own_block, other_block), F.greatest(own_block, other_block)),
        minhash,
    )


def _plan_group_comparisons(postings: DataFrame) -> DataFrame:
    """For each key and group, list the groups to compare it with (``hosts``), possibly itself."""
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    groups = checkpoint_reliably(
        postings.groupBy("key", "party", "is_core").agg(sole_component.alias("sole"))
    )
    core_groups = (
        groups.where("is_core").drop("is_core").toDF("key", "core", "core_sole")
    )
    is_connected = F.coalesce(F.col("sole") == F.col("core_sole"), F.lit(False))
    both_directions = F.stack(F.lit(2), "party", "core", "core", "party").alias(
        "party", "host"
    )
    group_pairs = (
        groups.join(core_groups, "key")
        .where(~is_connected)
        .select("key", both_directions)
    )
    return checkpoint_reliably(
        group_pairs.groupBy("key", "party").agg(
            F.sort_array(F.collect_set("host")).alias("hosts")
        )
    )


def _link(dealt: DataFrame, tile: Column, minhash: MinHash) -> DataFrame:
    tiles = dealt.select(tile.alias("tile"), "component", "prefix", "text").groupBy(
        "tile"
    )
    return tiles.applyInArrow(lambda table: minhash.link_tile(table), LINK_SCHEMA)


def _blocks_needed() -> Column:
    return F.ceil(F.sum("weight"))


def _with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add each ``doc_id``'s root as ``output_col``, defaulting to the id if not in ``roots``."""
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn(output_col, F.coalesce("root", "doc_id")).drop("root")
