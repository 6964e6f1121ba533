"""Pipeline that turns raw documents into a tokenised training corpus.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
cluster's shared directory, so losing an executor never recomputes more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.cli import main
from hearthstat.llm import recipe
from hearthstat.llm.bpe import encode_documents, tokenizer_path
from hearthstat.llm.language_id import identify_languages, train_language_model
from hearthstat.llm.minhash import MinHash
from hearthstat.llm.mixing import mix_sources, repeating_weights
from hearthstat.llm.near_dedup import drop_near_duplicates
from hearthstat.llm.pii import sanitise
from hearthstat.llm.tables import read_corpus_table
from hearthstat.sources.scratch import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified and fill in missing ``lang`` labels.

    The model is trained on the labels in ``docs``. Texts that are null or contain no letters are
    always dropped. If there are no training labels, all other texts are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs.where(~recipe.is_held_out()))
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model).where(
        F.col("score") >= recipe.MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Texts without words never match other documents, but duplicate rows are still reduced to one.
    """
    minhash = MinHash(shingle_words=5, similarity=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), minhash)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, recomputing ``n_chars`` for redacted rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    redacted_df = sanitise(docs.select(*DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    A document sampled twice appears as two identical rows.
    """
    weight_fn = repeating_weights(recipe.SOURCE_WEIGHTS)
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), weight_fn, recipe.MIX_BUDGET, recipe.MAX_EPOCHS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as doc_id, n_tokens and packed token_ids. Null text yields no tokens."""
    return encode_documents(docs, tokenizer_path(recipe.TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", remove_personal_data),
    ("mix_sources", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Further columns are left behind."""
    docs = read_corpus_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
