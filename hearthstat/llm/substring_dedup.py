"""Substring deduplication: remove every passage that occurs earlier in the corpus.

Each window of consecutive words gets two independent Rabin-Karp hashes. One selects the window's
shuffle bucket, and the other is its fingerprint within that bucket. Buckets are limited to about
a million windows, so the collision probability per window is about 2**-44, regardless of corpus
size.

Within a task, windows are the columns of a matrix whose rows are fingerprint, document id and
start position. They are packed by bucket for the shuffle, at roughly eleven bytes each. When one
id has several texts, the high bits of the start position hold the text's *version*.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm import batches
from hearthstat.llm.columns import let, unique_column_name
from hearthstat.llm.hashing import hash_runs, hash_words, mix_bits
from hearthstat.llm.versions import with_version
from hearthstat.sources.scratch import stage

BUCKET_TEXT_BYTES = 4 << 20

_START_BITS = 32
_PACKED_SCHEMA = (
    "bucket bigint, known boolean, first_doc bigint, fingerprints binary, places binary"
)
_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Remove the intervals found by ``find_repeated_intervals`` from each document's ``text``.

    Adds ``intervals``, ``n_words`` (before removal) and ``n_removed``, replacing any columns with
    those names. Words are removed with their trailing whitespace; everything else is unchanged.
    Returns one row per input row, so empty input gives empty output. Long texts are never
    truncated; a null or empty text has no words and is returned as is.
    """
    version_col = unique_column_name(docs, "version")
    versioned = with_version(docs.drop("intervals"), version_col)
    intervals = stage(
        _compute_intervals(versioned, version_col, window, bucket_text_bytes)
    )
    empty_intervals = F.array().cast(intervals.schema["intervals"].dataType)
    # Never broadcast the intervals: they grow with the corpus and far exceed their size on disk.
    joined = (
        versioned.join(intervals.hint("merge"), ["doc_id", version_col], "left")
        .withColumn("intervals", F.coalesce("intervals", empty_intervals))
        .drop(version_col)
    )
    return batches.add_columns(
        joined,
        _remove_intervals_from_batch,
        "text string, n_words bigint, n_removed bigint",
    )


def find_repeated_intervals(
    docs: DataFrame, window: int = 20, bucket_text_bytes: int = BUCKET_TEXT_BYTES
) -> DataFrame:
    """Find maximal repeated word ``intervals`` per affected ``doc_id`` and ``version``.

    Intervals are half-open: [start, end). A window is repeated if the same words also start in a
    document with a smaller id, or earlier in the same document. Texts shorter than a window and
    rows with a null id are ignored. Identical rows do not count as repeats of each other. Distinct
    texts that share an id are treated as separate documents, versioned from 0 in code point order.
    """
    versioned = with_version(docs.select("doc_id", "text"))
    return _compute_intervals(versioned, "version", window, bucket_text_bytes)


def _compute_intervals(
    docs: DataFrame, version_col: str, window: int, bucket_text_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window must hold at least one word")
    batches.limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col(version_col).alias("version"), "text"
    )
    texts = texts.dropna()
    n_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // bucket_text_bytes + 1

    def bucket_batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.slice_batches(source):
            yield _bucket_windows(batch.sort_by("doc_id"), window, n_buckets)

    duplicates = (
        texts.mapInArrow(bucket_batches, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            _find_duplicates_in_bucket, "doc_id bigint, version bigint, start int"
        )
    )
    starts = F.sort_array(F.collect_list("start"))
    by_text = duplicates.groupBy("doc_id", F.col("version").alias(version_col))
    return by_text.agg(_merge_windows(starts, window).alias("intervals"))


def _bucket_windows(
    batch: pa.RecordBatch, window: int, n_buckets: int
) -> pa.RecordBatch:
    """Hash the windows of a batch and pack them by bucket.

    Duplicates within the batch are flagged as ``known`` and bucketed by document instead. This
    limits skew: even the most common passage is sent to its bucket only once per batch.
    """
    word_hashes, offsets = hash_words(batch["text"])
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    starts = batches.positions_in_runs(counts)
    flat_starts = np.repeat(offsets[:-1], counts) + starts
    fingerprints, bucket_keys = (
        hash_runs(hashes, flat_starts, flat_starts + window) for hashes in word_hashes
    )
    doc_ids, versions = (
        np.repeat(batch[key].to_numpy(), counts) for key in ("doc_id", "version")
    )

    windows = np.stack(
        [fingerprints.view(np.int64), doc_ids, versions << _START_BITS | starts]
    )
    is_known_dup = _is_duplicate(windows)
    windows[0, is_known_dup] = 0
    bucket_keys[is_known_dup] = (doc_ids[is_known_dup] + versions[is_known_dup]).view(
        np.uint64
    )
    group_keys = (mix_bits(bucket_keys) % n_buckets).astype(np.int64) * 2 + is_known_dup
    # Packing the index into each key's low bits is much faster than a regular stable sort.
    order = np.sort(group_keys << 32 | np.arange(len(group_keys))) & 0xFFFFFFFF
    return _pack_windows(np.take(windows, order, axis=1), group_keys[order])


def _find_duplicates_in_bucket(
    source: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate window positions, compacting the buffer to first occurrences."""
    buffered = [np.empty((3, 0), np.int64)]
    n_pending = 0
    for batch in source:
        windows, is_known_dup = _unpack_windows(batch)
        yield _to_position_batch(windows[:, is_known_dup])
        buffered.append(windows[:, ~is_known_dup])
        n_pending += buffered[-1].shape[1]
        if n_pending > buffered[0].shape[1]:
            combined = np.concatenate(buffered, axis=1)
            is_dup = _is_duplicate(combined)
            yield _to_position_batch(combined[:, is_dup])
            buffered, n_pending = [combined[:, ~is_dup]], 0
    if n_pending:
        combined = np.concatenate(buffered, axis=1)
        yield _to_position_batch(combined[:, _is_duplicate(combined)])


def _is_duplicate(windows: np.ndarray) -> np.ndarray:
    """Return a mask of windows whose fingerprint also occurs at an earlier (document, start)."""
    order = np.argsort(windows[0])
    counts = np.diff(batches.find_run_offsets(windows[0, order]))
    candidates = order[np.repeat(counts > 1, counts)]
    candidates = candidates[np.lexsort(windows[::-1, candidates])]
    counts = counts[counts > 1]
    earliest = np.repeat(candidates[batches.counts_to_offsets(counts)[:-1]], counts)
    is_dup = np.zeros(windows.shape[1], bool)
    is_dup[candidates] = (windows[1:, candidates] != windows[1:, earliest]).any(axis=0)
    return is_dup


def _to_position_batch(windows: np.ndarray) -> pa.RecordBatch:
    versions = windows[2] >> _START_BITS
    starts = windows[2].astype(np.int32)
    return pa.record_batch({"doc_id": windows[1], "version": versions, "start": starts})


def _pack_windows(windows: np.ndarray, group_keys: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one row per group key, with positions as (doc id delta, start) varints."""
    fingerprints, doc_ids, starts = windows
    offsets = batches.find_run_offsets(group_keys)
    group_starts = offsets[:-1]
    deltas = np.diff(doc_ids, prepend=0)
    deltas[group_starts] = 0
    positions, byte_offsets = _to_varints(
        np.column_stack([deltas, starts]).ravel().view(np.uint64)
    )
    return pa.record_batch(
        {
            "bucket": group_keys[group_starts] // 2,
            "known": group_keys[group_starts] % 2 == 1,
            "first_doc": doc_ids[group_starts],
            "fingerprints": batches.to_binary(fingerprints, offsets),
            "places": batches.to_binary(positions, byte_offsets[2 * offsets]),
        }
    )


def _unpack_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into a window matrix and a mask of known duplicates."""
    fingerprints, offsets = batches.from_binary(batch["fingerprints"], np.int64)
    positions, _ = batches.from_binary(batch["places"], np.uint8)
    deltas, starts = _from_varints(positions).view(np.int64).reshape(-1, 2).T
    counts = np.diff(offsets)
    delta_sums = np.cumsum(deltas)
    doc_ids = delta_sums + np.repeat(
        batch["first_doc"].to_numpy() - delta_sums[offsets[:-1]], counts
    )
    is_known_dup = np.repeat(batch["known"].to_numpy(zero_copy_only=False), counts)
    return np.stack([fingerprints, doc_ids, starts]), is_known_dup


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as unsigned LEB128 varints, returning the bytes and their offsets."""
    sizes = np.searchsorted(_VARINT_LIMITS, values, side="right") + 1
    shifts = (7 * batches.positions_in_runs(sizes)).view(np.uint64)
    data = (np.repeat(values, sizes) >> shifts).astype(np.uint8) | 0x80
    offsets = batches.counts_to_offsets(sizes)
    data[offsets[1:] - 1] &= 0x7F
    return data, offsets


def _from_varints(data: np.ndarray) -> np.ndarray:
    offsets = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    shifts = (7 * batches.positions_in_runs(np.diff(offsets))).view(np.uint64)
    return np.add.reduceat((data & 0x7F).astype(np.uint64) << shifts, offsets[:-1])


def _merge_windows(sorted_starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals."""

    def build_intervals(starts: Column) -> Column:
        def has_gap(offset: int):
            return lambda start, index: F.coalesce(
                F.abs(F.get(starts, index + offset) - start) > window, F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, has_gap(-1)),
            F.filter(starts, has_gap(1)),
            lambda first, last: F.struct(
                first.alias("start"), (last + window).alias("end")
            ),
        )

    return let(sorted_starts, build_intervals)


def _remove_intervals_from_batch(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    intervals = batch["intervals"].to_pylist()
    deduped, n_words, n_removed = zip(
        *map(_remove_intervals, texts, intervals), strict=True
    )
    deduped = pa.array(deduped, pa.large_binary()).cast(batch["text"].type, safe=False)
    return [deduped, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]


def _remove_intervals(
    text: bytes | None, intervals: list[dict]
) -> tuple[bytes | None, int, int]:
    """Return the remaining text, the original word count and the number of words removed."""
    if not text or not intervals:
        return text, len((text or b"").split()), 0
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(word_starts) - 1
    spans = np.minimum(
        [(interval["start"], interval["end"]) for interval in intervals], n_words
    )
    bounds = [0, *word_starts[spans.ravel()], len(text)]
    deduped = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return deduped, n_words, int(np.diff(spans).sum())
