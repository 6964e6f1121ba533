"""Corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources.inputs import input_path
from hearthstat.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return read_table(spark, input_path(data_dir, name), SCHEMAS[name])
