"""Mix sources to target weights using hash-based sampling. Uses only DataFrame functions.

Each document gets a deterministic sampling hash (the ``lot`` column). To upsample a source to 1.4
times its size, every document is included once, and those with a hash below a threshold once more.
The threshold is found from histograms of size by hash, refining only the boundary bucket, so the
documents are neither sorted nor shuffled. Samples are nested: a smaller budget selects a subset
of what a larger one selects.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    WORD,
    broadcast_if_small,
    count_matches,
    text_or_empty,
    unique_column_name,
)
from hearthstat.sources.scratch import checkpoint_reliably, stage

WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add size, source_size, target and copies to ``docs``, replacing any columns of those names.

    ``weight_fn`` adds a ``weight`` column to a DataFrame with one row per ``source``. A total of
    ``budget`` times the corpus size is allocated to the sources by weight. Each ``target`` is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other
    sources. ``copies`` is the number of times a document appears in the mix. It brings each source
    as close to its target as is possible when sampling whole documents in hash order.

    Sizes are word counts, 0 for null or empty text; texts are never truncated. A null source is
    treated like any other, and a null or negative weight counts as 0. The hash depends only on
    ``seed``, ``doc_id`` and ``text``, so results are reproducible, and duplicate rows or rows with
    equal hashes are sampled together. Empty input produces empty output.
    """
    size = count_matches(text_or_empty("text"), WORD)
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )
    hashed_docs = stage(
        docs.select("source", sample_hash.alias("lot"), size.alias("size"))
    )
    sources = checkpoint_reliably(
        hashed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = _allocate_budget(
        checkpoint_reliably(weight_fn(sources)), budget, max_epochs
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    quotas = _find_thresholds(
        hashed_docs, targets.withColumns({"epochs": epochs, "rest": remainder})
    )

    quota_col = unique_column_name(docs, "quota")
    quota = F.col(quota_col)
    quotas = broadcast_if_small(quotas).select(F.struct("*").alias(quota_col))
    planned = docs.join(quotas, F.col("source").eqNullSafe(quota["source"]))
    return planned.withColumns(
        {
            "size": size,
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": quota["epochs"] + (sample_hash < quota["threshold"]).cast("long"),
        }
    ).drop(quota_col)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies."""
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = plan_mix(packed, weight_fn, budget, max_epochs, seed)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("row", repeats).select("row.*")


def weights_from_table(table: DataFrame) -> WeightFunction:
    """Build a weight function from a (source, weight) table. Unlisted sources are not sampled."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights = table.groupBy(F.col("source").alias("listed")).agg(
            F.max("weight").alias("weight")
        )
        return sources.join(
            weights, F.col("source").eqNullSafe(F.col("listed")), "left"
        )

    return add_weights


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Build a weight function cycling ``pattern`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        # Number sources within range partitions, so only the partition counts need a global window.
        sort_order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(sort_order)
        partitioned = checkpoint_reliably(
            partitioned.withColumn("range", F.spark_partition_id())
        )
        preceding_count = F.sum("count").over(Window.orderBy("range")) - F.col("count")
        offsets = (
            partitioned.groupBy("range")
            .count()
            .select("range", preceding_count.alias("offset"))
        )
        partition_window = Window.partitionBy("range").orderBy(sort_order)
        row_number = F.col("offset") + F.row_number().over(partition_window)
        weights = F.lit([float(weight) for weight in pattern])
        weight = weights[((row_number - 1) % len(pattern)).cast("int")]
        return partitioned.join(offsets, "range").withColumn("weight", weight)

    return add_weights


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Return (source, source_size, target), reallocating until no more sources reach their cap."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            F.count_if(is_capped).alias("n_full"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("given"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            target = F.least(cap, weight * size_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        size_per_weight = (budget * totals.size - totals.given) / totals.open_weight
        n_capped = totals.n_full


def _find_thresholds(hashed_docs: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add to ``quotas`` the hash ``threshold`` whose sample size is closest to ``rest``.

    While a source is unresolved (``open``), its threshold is the start of the boundary bucket, and
    ``rest`` is the size still to be sampled from that bucket.
    """
    initial_state = {"threshold": F.lit(0).cast("long"), "open": F.col("rest") > 0}
    quotas = checkpoint_reliably(quotas.withColumns(initial_state))
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        unresolved = quotas.where("open").select(
            F.col("source").alias("owner"), "threshold", "rest"
        )
        if unresolved.isEmpty():
            break
        boundaries = _refine_boundary_buckets(
            hashed_docs, broadcast_if_small(unresolved), shift
        )
        refined = {
            name: F.coalesce(F.col("boundary")[name], name)
            for name in ("threshold", "rest", "open")
        }
        joined = quotas.join(boundaries, _source_join_condition(), "left")
        quotas = checkpoint_reliably(
            joined.withColumns(refined).drop("owner", "boundary")
        )
    return quotas


def _refine_boundary_buckets(
    hashed_docs: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket into buckets of 2**shift hash values and find the new boundary."""
    sample_hash = F.col("lot")
    size = F.col("size")
    remainder = F.col("rest")
    in_bucket = (sample_hash - F.col("threshold")).between(
        0, (1 << shift + _BITS_PER_LEVEL) - 1
    )
    histogram = (
        hashed_docs.where(size > 0)
        .join(unresolved, _source_join_condition() & in_bucket)
        .groupBy(
            "owner",
            "rest",
            F.shiftleft(F.shiftright(sample_hash, shift), shift).alias("start"),
        )
        .agg(
            F.sum(size).alias("size"),
            (F.min(sample_hash) < F.max(sample_hash)).alias("divisible"),
        )
    )
    preceding_size = (
        F.sum(size).over(Window.partitionBy("owner").orderBy("start")) - size
    )
    boundary = histogram.withColumn("rest", remainder - preceding_size).where(
        (remainder >= 0) & (remainder < size)
    )
    include_bucket = ~F.col("divisible") & (2 * remainder > size)
    threshold = F.col("start") + F.when(include_bucket, 1 << shift).otherwise(0)
    refined = F.struct(
        threshold.alias("threshold"), "rest", F.col("divisible").alias("open")
    )
    return boundary.select("owner", refined.alias("boundary"))


def _source_join_condition() -> Column:
    return F.col("source").eqNullSafe(F.col("owner"))
