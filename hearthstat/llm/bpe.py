"""Byte-pair encoding and decoding for documents of any length.

Long texts are recursively halved into chunks (leaves) regardless of word boundaries, so text
without spaces needs no special handling. Spark distributes the chunks and encodes them in
parallel. Their token ids are then merged as a tree, with each chunk boundary corrected so that
the result is exact (see ``Codec.join``).

Token ids use the usual training shard format: packed little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthstat.llm.batches import limit_batch_bytes, slice_batches
from hearthstat.llm.codec import TOKEN_ID_DTYPE, Codec, split_into_chunks
from hearthstat.llm.columns import text_or_empty

MAX_CHUNK_CHARS = 32_768
MAX_TOKENIZER_BYTES = 64 << 20

_CHUNK_SCHEMA = "doc_id bigint, text_hash bigint, leaf bigint, text string"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    with_decoded: bool = False,
    leaf_characters: int = MAX_CHUNK_CHARS,
) -> DataFrame:
    """Encode each row as doc_id, n_tokens and token_ids, optionally with the ``decoded`` text.

    ``tokenizer_file`` is a BPE tokenizer in the JSON format of the tokenizers library, and the ids
    match that library's output. The file is read on the driver and broadcast to the executors.
    Null text is treated as empty and yields no tokens. Each input row produces one output row,
    even if its id is null or duplicated, so empty input yields no rows. Other columns are ignored.
    """
    if leaf_characters < 1:
        raise ValueError("A leaf must hold at least one character")
    limit_batch_bytes(docs.sparkSession)
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    schema = (
        "doc_id bigint, n_tokens bigint, token_ids binary"
        + ", decoded string" * with_decoded
    )

    def build_output_batch(
        codec: Codec, doc_ids: pa.Array, token_ids: pa.Array
    ) -> pa.RecordBatch:
        n_tokens = pc.divide(
            pc.binary_length(token_ids).cast(pa.int64()), TOKEN_ID_DTYPE.itemsize
        )
        batch = pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": n_tokens, "token_ids": token_ids}
        )
        return (
            batch.append_column("decoded", codec.decode(token_ids))
            if with_decoded
            else batch
        )

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for codec, batch in _with_codec(slice_batches(batches), tokenizer_bc):
            yield build_output_batch(
                codec, batch["doc_id"], codec.encode(batch["text"])
            )

    def split_long_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for row_index, text in enumerate(batch["text"].to_pylist()):
                chunks = split_into_chunks(text, leaf_characters)
                doc_keys = batch.select(["doc_id", "text_hash"]).take(
                    [row_index] * len(chunks)
                )
                chunk_keys = doc_keys.append_column(
                    "leaf", pa.array(range(len(chunks)))
                )
                yield chunk_keys.append_column("text", pa.array(chunks))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, batch in _with_codec(slice_batches(batches), tokenizer_bc):
            yield batch.append_column("token_ids", codec.encode(batch["text"]))

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, (doc_id, n_copies, chunks) in _with_codec(
            _group_chunks_by_document(batches), tokenizer_bc
        ):
            chunk_tokens = [
                np.frombuffer(chunk["token_ids"], TOKEN_ID_DTYPE) for chunk in chunks
            ]
            token_ids = codec.join(
                [chunk["text"] for chunk in chunks], chunk_tokens
            ).tobytes()
            doc_batch = build_output_batch(
                codec, pa.array([doc_id], pa.int64()), pa.array([token_ids])
            )
            yield from [doc_batch] * n_copies

    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    is_long = (F.octet_length("text") > leaf_characters) & (
        F.length("text") > leaf_characters
    )
    encoded_long_df = (
        texts_df.where(is_long)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(split_long_docs, _CHUNK_SCHEMA)
        # Grouping deduplicates the chunks of repeated rows, and its shuffle distributes the chunks.
        .groupBy("doc_id", "text_hash", "leaf", "text")
        .count()
        .mapInArrow(encode_chunks, f"{_CHUNK_SCHEMA}, count bigint, token_ids binary")
        .repartition("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash", "leaf")
        .mapInArrow(merge_chunks, schema)
    )
    return (
        texts_df.where(~is_long)
        .mapInArrow(encode_short_docs, schema)
        .unionByName(encoded_long_df)
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``token_ids``, returning doc_id and the ``decoded`` text.

    Null ``token_ids`` decode to an empty string. Special tokens are kept. Other columns are ignored.
    """
    limit_batch_bytes(encoded_df.sparkSession)
    tokenizer_bc = _broadcast_tokenizer(encoded_df.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codec, batch in _with_codec(
            slice_batches(batches, "token_ids"), tokenizer_bc
        ):
            decoded = codec.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    tokenizer_json = path.read_text(encoding="utf-8")
    Codec.check(tokenizer_json)
    return spark.sparkContext.broadcast(tokenizer_json)


def _with_codec(items: Iterator, tokenizer_bc: Broadcast) -> Iterator[tuple]:
    """Yield (codec, item) pairs, initialising the codec lazily so empty tasks never load it."""
    codec = None
    for item in items:
        codec = codec or Codec(tokenizer_bc.value)
        yield codec, item


def _group_chunks_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, int, list[dict]]]:
    """Yield (doc_id, number of copies, chunks) for each document. The input must be sorted."""
    rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
    for (doc_id, _), chunks in groupby(
        rows, lambda row: (row["doc_id"], row["text_hash"])
    ):
        chunks = list(chunks)
        yield doc_id, chunks[0]["count"], chunks
