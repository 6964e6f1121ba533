"""Version numbers that disambiguate distinct texts with the same document id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    broadcast_if_small,
    find_large_keys,
    unique_column_name,
)
from hearthstat.operators.groups import SkewAwareGroups
from hearthstat.sources.scratch import stage


def with_version(docs: DataFrame, version_col: str = "version") -> DataFrame:
    """Add a version column: the zero-based dense rank of each text within its ``doc_id``.

    Id and version together identify one text, so grouping by both keeps the work bounded even if
    the ids are heavily skewed. Duplicate rows share a version; a null id or text gets version 0.
    If all ids are unique, the text column is not scanned.
    """
    duplicate_ids = find_large_keys(
        docs.where(F.col("doc_id").isNotNull()), "doc_id", 1
    ).table
    if duplicate_ids is None:
        return docs.withColumn(version_col, F.lit(0).cast("long"))
    texts = docs.select("doc_id", "text").dropna()
    variants = stage(
        texts.join(broadcast_if_small(duplicate_ids), "doc_id", "semi").distinct()
    )
    ranked = (
        SkewAwareGroups.of(variants, ["doc_id"]).row_number(["text"], "number").rows()
    )
    hash_col = unique_column_name(docs, "text_hash")
    nonzero_versions = ranked.where(F.col("number") > 1).select(
        "doc_id",
        F.xxhash64("text").alias(hash_col),
        (F.col("number") - 1).alias(version_col),
    )
    return (
        docs.withColumn(hash_col, F.xxhash64("text"))
        .join(broadcast_if_small(stage(nonzero_versions)), ["doc_id", hash_col], "left")
        .fillna({version_col: 0})
        .drop(hash_col)
    )
