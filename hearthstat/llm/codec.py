"""BPE tokenizer wrapper for batch-encoding short texts and merging encoded chunks of long ones."""

import json
import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hearthstat.llm.batches import from_binary, counts_to_offsets, to_binary
from hearthstat.llm.pieces import (
    pretokenize_plain_words,
    is_plain,
    build_piece_tokenizer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 2000

# Number of tokens a re-encoded window must leave unchanged on each side of a chunk boundary.
_MIN_MATCHING_TOKENS = 4


class Codec:
    """Encoder and decoder that exactly matches the tokenizer in the JSON string ``definition``.

    Truncation and padding are disabled, and no special tokens are added.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._first_reach = 32 + 2 * max(map(len, added_tokens), default=0)
        self._by_word = self._ignores_white_space() and all(
            len(t.split()) == 1 for t in added_tokens
        )
        self._of_pieces = (
            build_piece_tokenizer(self._tokenizer) if self._by_word else None
        )
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self._tokens: pa.Array | None = None

    @staticmethod
    def check(definition: str) -> None:
        """Raise ValueError if chunks encoded by this tokenizer cannot be merged exactly."""
        model = json.loads(definition)["model"]
        if model.get("type") != "BPE" or model.get("dropout"):
            raise ValueError(
                "The tokenizer must use byte-pair encoding without dropout"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, packed as ``TOKEN_ID_DTYPE``.

        If whitespace only separates words, each distinct word is encoded once. If the
        pre-tokenization rules are also known, "Rent", "rent" and "rent," share that work.
        """
        if not self._by_word:
            return pa.array(
                [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        return _encode_by_word(
            texts, self._encode_pieces if self._of_pieces else self._encode_words
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token IDs, keeping special tokens and skipping unknown IDs."""
        ids, offsets = from_binary(packed_ids, TOKEN_ID_DTYPE)
        if self._tokenizer.decoder is not None:
            rows = (row.tolist() for row in np.split(ids, offsets[1:-1]))
            texts = [
                self._tokenizer.decode(row, skip_special_tokens=False) for row in rows
            ]
            return pa.array(texts, pa.string())
        # A tokenizer without a decoder joins its tokens with spaces.
        if self._tokens is None:
            vocab_size = max(self._tokenizer.get_vocab().values()) + 1
            self._tokens = pa.array(
                [*map(self._tokenizer.id_to_token, range(vocab_size)), None]
            )
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), " "
        )

    def join(self, texts: Sequence[str], chunk_ids: Sequence[np.ndarray]) -> np.ndarray:
        """Return the token IDs of the concatenated ``texts`` by tree-merging each chunk's IDs."""
        if len(chunk_ids) == 1:
            return chunk_ids[0]
        mid = len(chunk_ids) // 2
        left_ids = self.join(texts[:mid], chunk_ids[:mid])
        right_ids = self.join(texts[mid:], chunk_ids[mid:])
        return self._mend(
            "".join(texts[:mid]), left_ids, "".join(texts[mid:]), right_ids
        )

    def _mend(
        self,
        left_text: str,
        left_ids: np.ndarray,
        right_text: str,
        right_ids: np.ndarray,
    ) -> np.ndarray:
        """Re-encode a window across the chunk boundary, doubling it until it matches both sides.

        A sequence is the BPE encoding of its text if and only if every pair of adjacent tokens is,
        so the splice is exact once the window shares a run of tokens with each side. Tokens are
        aligned by encoding the window's two halves separately, since they stop at the boundary
        just as the chunks do.
        """
        radius = self._first_reach
        while True:
            tail = left_text[-radius:]
            head = right_text[:radius]
            window_ids = self._ids(tail + head)
            left_splice = _find_splice_point(
                left_ids, self._ids(tail), window_ids, tail == left_text
            )
            right_splice = _find_splice_point(
                right_ids[::-1],
                self._ids(head)[::-1],
                window_ids[::-1],
                head == right_text,
            )
            if (
                left_splice
                and right_splice
                and left_splice[1] + right_splice[1] <= len(window_ids)
            ):
                (keep_left, skip_left), (keep_right, skip_right) = (
                    left_splice,
                    right_splice,
                )
                middle_ids = window_ids[skip_left : len(window_ids) - skip_right]
                return np.concatenate(
                    [
                        left_ids[:keep_left],
                        middle_ids,
                        right_ids[len(right_ids) - keep_right :],
                    ]
                )
            radius *= 2

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _ignores_white_space(self) -> bool:
        """Return whether the tokenizer marks word ends and drops all whitespace between words."""
        text_ids = self._ids(" in to\t\n\x0b\x0c\r! ? 1 2 ")
        per_word_ids = np.concatenate(
            [self._ids(word) for word in "in to ! ? 1 2".split()]
        )
        return bool(self._tokenizer.model.end_of_word_suffix) and np.array_equal(
            text_ids, per_word_ids
        )

    def _encode_pieces(self, distinct_words: pa.Array) -> pa.Array:
        """Encode distinct words by concatenating the token IDs of their distinct pieces."""
        return _encode_by_word(
            pretokenize_plain_words(distinct_words), self._encode_words
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        """Encode distinct words or pieces, using a size-limited cache."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        distinct_words = distinct_words.cast(pa.string())
        # index_in rehashes its second argument on every call, so pass the growing cache first.
        positions = (
            pc.index_in(self._known["word"], distinct_words).fill_null(-1).to_numpy()
        )
        cache_rows = np.full(len(distinct_words), -1)
        cache_rows[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        is_piece = is_plain(distinct_words) & (self._of_pieces is not None)
        tables = [self._known]
        cache_size = len(self._known)
        for as_pieces in (True, False):
            misses = np.flatnonzero((cache_rows < 0) & (is_piece == as_pieces))
            cache_rows[misses] = cache_size + np.arange(len(misses))
            cache_size += len(misses)
            batches = (
                misses[i : i + _WORDS_PER_CALL]
                for i in range(0, len(misses), _WORDS_PER_CALL)
            )
            tables += [
                self._look_up(distinct_words.take(batch), as_pieces)
                for batch in batches
            ]
        self._known = pa.concat_tables(tables)
        return self._known["ids"].take(cache_rows).combine_chunks()

    def _look_up(self, words: pa.Array, as_pieces: bool) -> pa.Table:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        if as_pieces:
            encoding = self._of_pieces.encode(
                " ".join(word_list), add_special_tokens=False
            )
        else:
            encoding = self._tokenizer.encode(
                word_list, is_pretokenized=True, add_special_tokens=False
            )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.table(
            [words, to_binary(np.array(encoding.ids, TOKEN_ID_DTYPE), offsets)],
            schema=_WORD_CACHE_SCHEMA,
        )


def split_into_chunks(text: str, max_chars: int) -> list[str]:
    """Recursively split a text in half until each chunk has at most ``max_chars`` characters.

    A split may fall inside a word but never before a combining mark, which Unicode normalisation
    could attach to a letter arbitrarily far away.
    """
    if len(text) <= max_chars:
        return [text]
    mid = len(text) // 2
    while mid < len(text) and unicodedata.category(text[mid]).startswith("M"):
        mid += 1
    return (
        [text]
        if mid == len(text)
        else split_into_chunks(text[:mid], max_chars)
        + split_into_chunks(text[mid:], max_chars)
    )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return each text's packed token IDs, calling ``encode`` on the batch's distinct words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids, offsets = from_binary(
        encode(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
    )
    return to_binary(
        ids, offsets[counts_to_offsets(word_lists.value_lengths().to_numpy())]
    )


def _find_splice_point(
    chunk_ids: np.ndarray,
    boundary_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_chunk: bool,
) -> tuple[int, int] | None:
    """Return how many chunk tokens to keep and window tokens to skip, or None on a mismatch."""
    if covers_chunk:
        return 0, 0
    length = min(len(boundary_ids), len(window_ids))
    common_prefix_len = int(
        np.argmin(np.append(boundary_ids[:length] == window_ids[:length], False))
    )
    skip = common_prefix_len - _MIN_MATCHING_TOKENS
    keep = len(chunk_ids) - (len(boundary_ids) - skip)
    if (
        skip < 0
        or keep < 0
        or not np.array_equal(chunk_ids[keep:], boundary_ids[skip:])
    ):
        return None
    return keep + _MIN_MATCHING_TOKENS, common_prefix_len
