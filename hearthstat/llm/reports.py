"""Reports that run each operator on a full stored table and reduce large outputs to digests.

The reports are small enough to store, and can be used to compare two runs or two corpus releases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.bpe import encode_documents, tokenizer_path
from hearthstat.llm.chat import ChatTemplate, format_conversations, extract_loss_texts
from hearthstat.llm.columns import SPACE, text_or_empty
from hearthstat.llm.language_id import identify_languages, train_language_model
from hearthstat.llm.licenses import scan_licenses
from hearthstat.llm.minhash import MinHash
from hearthstat.llm.mixing import plan_mix, repeating_weights
from hearthstat.llm.near_dedup import find_near_duplicates
from hearthstat.llm.pii import ENTITY_KINDS, TERM_KIND, sanitise
from hearthstat.llm.quality import score_quality
from hearthstat.llm.recipe import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOKENIZER,
    is_held_out,
)
from hearthstat.llm.substring_dedup import remove_repeated_passages
from hearthstat.llm.tables import read_corpus_table
from hearthstat.llm.top_k import quantise, top_k_inner_products


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts and text digest after 20-word substring deduplication."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace(text_or_empty("text"), f"[{SPACE}]+", " ")
    )
    return remove_repeated_passages(docs, window=20).select(
        "doc_id", "n_words", "n_removed", _digest(normalised_text).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, and every span changed by sanitisation."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    kinds = [kind.name for kind in ENTITY_KINDS]
    return sanitise(read_corpus_table(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *map(count_spans, kinds),
        _digest(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five neighbours of every fiftieth vector by quantised inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantise(F.col("embedding")))
    return top_k_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, from a model trained without the 20% holdout."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.where(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document explicitly names a license, and which notices it resembles."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").cast("long").alias("first_word"),
        F.array_max("places.word").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each conversation's turns and loss text, parsed back from its formatted text."""
    return conversation_digests(read_corpus_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Build the ``formatted_conversations`` report for any table of turns.

    Parts are parsed within their partitions. A digest cannot be computed from separate parts, so
    the rare multi-part conversation is reassembled, but only for hashing.
    """
    parsed = _round_trip_conversations(turns)
    is_split = F.col("is_split")
    unsplit = parsed.where(~is_split)
    parts = parsed.where(is_split)
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
    reassembled = parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("lines", "loss")
        ),
    )
    return reassembled.unionByName(unsplit.drop("part", "is_split")).select(
        "conv_id",
        "n_turns",
        _digest(F.col("lines")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    encoded = encode_documents(
        docs, tokenizer_path(TOKENIZER, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        _digest(F.col("token_ids")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the training mix, with its source's target."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, repeating_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)
    n_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_words.alias("taken"), "source"
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and whether it passes the quality filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored = score_quality(read_corpus_table(spark, data_dir))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, at 80% similarity over four-word shingles."""
    minhash = MinHash(shingle_words=4, similarity=0.8)
    return find_near_duplicates(read_corpus_table(spark, data_dir), minhash)


def _round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format the turns, and recover each part's ``lines`` and ``loss`` text from the result."""
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(formatted)
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        "part",
        "is_split",
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            extract_loss_texts(formatted, F.col("loss_spans"), template), ""
        ).alias("loss"),
    )


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


REPORTS = (
    languages,
    text_quality,
    license_notices,
    near_duplicates,
    repeated_passages,
    personal_data,
    source_mix,
    token_counts,
    formatted_conversations,
    nearest_vectors,
)
