"""Shingling, MinHash signatures, and set-similarity search within a single tile."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthstat.llm import batches
from hearthstat.llm.hashing import hash_runs, hash_words, mix_bits

SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>"
)
LINK_SCHEMA = "component bigint, joins bigint"

_SHINGLES_PER_STEP = 256


class MinHash:
    """MinHash parameters and operations for finding similar shingle sets.

    Two sets are similar if their Jaccard similarity is at least ``similarity``. Their signatures
    then match in at least ``min_collisions`` of ``n_permutations`` positions, with a miss
    probability below ``false_negative_rate`` at the threshold and far lower above it.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        similarity: float = 0.8,
        n_permutations: int = 128,
        false_negative_rate: float = 1e-7,
    ):
        if shingle_words < 1 or n_permutations < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "Need a word per shingle, a coordinate and a similarity in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.similarity = Fraction(similarity).limit_denominator()
        self.min_collisions = _binomial_quantile(
            n_permutations, similarity, false_negative_rate
        )
        if not self.min_collisions:
            raise ValueError(
                f"{n_permutations} coordinates are too few for so low a similarity"
            )
        self._salts = mix_bits(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1

    def is_enough(self, overlap, size, other_size):
        """Check if ``overlap`` meets the Jaccard threshold. Accepts scalars, arrays or Columns."""
        union_size = size + other_size - overlap
        return (
            overlap * self.similarity.denominator
            >= union_size * self.similarity.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, after lowercasing ASCII letters.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        (word_hashes, _), offsets = hash_words(pc.ascii_lower(texts))
        n_words = np.diff(offsets)
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = np.repeat(offsets[:-1], counts) + batches.positions_in_runs(counts)
        shingles = mix_bits(
            hash_runs(word_hashes, starts, starts + np.repeat(widths, counts))
        )
        sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(counts)[:-1]))
        return [
            values[batches.find_run_offsets(values)[:-1]] for values in sorted_shingles
        ]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per permutation, encoding the permutation and its minimum hash."""
        if not len(shingles):
            return np.empty(0, np.int64)
        min_hashes = np.full(len(self._salts), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = shingles[start : start + _SHINGLES_PER_STEP, None] * self._salts
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return (min_hashes ^ self._salts).view(np.int64)

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the size, 128-bit digest and signature of each document's shingle set."""
        sets = self.shingle_sets(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "signature": pa.array(map(self.signature, sets), pa.list_(pa.int64())),
            }
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges between the components that are connected by similar documents in a tile.

        Each document generates candidates by merging only the posting lists of its ``prefix``.
        Its other, longer lists are only probed for those candidates. Candidates with enough
        collisions are verified against their full shingle sets, unless they are already in the
        same component or have too many shingles that are unique within the tile.
        """
        sets = self.shingle_sets(tile["text"].combine_chunks())
        nonempty_rows = np.flatnonzero([len(shingles) for shingles in sets])
        tile, sets = tile.take(nonempty_rows), [sets[row] for row in nonempty_rows]
        signatures = np.array([self.signature(shingles) for shingles in sets])
        sizes, overlaps = _count_sizes_and_overlaps(sets)
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        postings: dict[int, int] = defaultdict(int)

        for probe, prefix in enumerate(tile["prefix"].to_pylist()):
            candidate_bitmap = 0
            for key in prefix:
                candidate_bitmap |= postings[key]
                postings[key] |= 1 << probe
            candidates = _get_set_bit_indices(candidate_bitmap)
            candidates = candidates[labels[candidates] != labels[probe]]
            max_overlaps = np.minimum(overlaps[candidates], overlaps[probe])
            candidates = candidates[
                self.is_enough(max_overlaps, sizes[candidates], sizes[probe])
            ]
            collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
            n_to_verify = np.count_nonzero(collisions >= self.min_collisions)
            for candidate in candidates[np.argsort(-collisions)[:n_to_verify]].tolist():
                if labels[candidate] != labels[probe] and self._are_similar(
                    sets[candidate], sets[probe]
                ):
                    low, high = sorted((labels[candidate], labels[probe]))
                    labels[labels == high] = low

        edges = np.unique(
            np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
        )
        return pa.table({"component": edges[:, 0], "joins": edges[:, 1]})

    def _are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        return self.is_enough(overlap, len(left), len(right))


def _count_sizes_and_overlaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and the number of its elements that appear in any other set."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    return sizes, np.diff(
        batches.counts_to_offsets(counts[inverse] > 1)[batches.counts_to_offsets(sizes)]
    )


def _binomial_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest k such that P(fewer than k successes) is at most ``tail_prob``."""
    pmf = (math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cumulative_prob <= tail_prob for cumulative_prob in accumulate(pmf))


def _get_set_bit_indices(bitmap: int) -> np.ndarray:
    bitmap_bytes = np.frombuffer(
        bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(bitmap_bytes, bitorder="little"))
