"""Vectorised pre-tokenization: split a batch of words into the pieces that BPE merges within.

A tokenizer spends longer normalising and pre-tokenizing a word than merging it, because it tracks
character offsets. Token ids do not need offsets, so Arrow pre-tokenizes the words for which it is
guaranteed to produce the same pieces. All other words fall back to the tokenizer.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Greek, Cyrillic and punctuation that is unchanged by NFC and lowercases to one character.
# "<" is excluded so that a plain word cannot contain an added token.
_PLAIN_WORD_PATTERN = (
    "^[!-;=-~\u00a1-\u012f\u0131-\u024f\u0388-\u03ce\u0400-\u0481\u2010-\u2027]+$"
)


def build_piece_tokenizer(tokenizer: Tokenizer) -> Tokenizer | None:
    """Build a tokenizer with the same merges for pre-tokenized, space-separated input.

    Return None unless ``tokenizer`` has exactly the rules ``pretokenize_plain_words`` implements.
    """
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    reference = Tokenizer(models.BPE())
    reference.normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_PRETOKEN_PATTERN), "removed", invert=True),
            byte_level,
        ]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if _get_step_configs(tokenizer) != _get_step_configs(reference) or any(
        "<" not in token.content for token in added_tokens
    ):
        return None
    piece_tokenizer = Tokenizer(tokenizer.model)
    piece_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    return piece_tokenizer


def is_plain(words: pa.Array) -> np.ndarray:
    """Return a mask of the words whose characters Arrow and the tokenizer handle identically."""
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )


def pretokenize_plain_words(words: pa.Array) -> pa.Array:
    """Split plain words into lowercase, space-separated pieces, leaving other words unchanged."""
    plain_mask = is_plain(words)
    pretokenized = pc.replace_substring_regex(
        pc.utf8_lower(words.filter(plain_mask)), _PRETOKEN_PATTERN, r"\0 "
    )
    return pc.replace_with_mask(
        words, plain_mask, pc.ascii_rtrim_whitespace(pretokenized)
    )


def _get_step_configs(tokenizer: Tokenizer) -> list[dict | None]:
    steps = tokenizer.normalizer, tokenizer.pre_tokenizer
    return [None if step is None else json.loads(step.__getstate__()) for step in steps]
