"""Vectorised word hashing and Rabin-Karp hashing of word sequences for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthstat.llm.batches import counts_to_offsets

# The fractional part of the golden ratio. The base must be odd to be invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (2, n_words) array of independent 64-bit hashes and each text's word offsets.

    Words are separated by ASCII whitespace. A null text has no words.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = counts_to_offsets(is_word)[
        counts_to_offsets(token_lists.value_lengths().to_numpy())
    ]

    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return np.take(hashes, encoded.indices.to_numpy()[is_word], axis=1), offsets


def hash_runs(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the polynomial hash modulo 2**64 of each slice ``word_hashes[start:end]``.

    Each hash comes from the difference of two prefix sums, so it costs O(1) for any run length.
    """
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * _powers(_BASE, len(word_hashes)), out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
        _INVERSE_BASE, len(word_hashes)
    )[starts]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values to break arithmetic relations between them."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
