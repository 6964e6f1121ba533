import hashlib
import random
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from hearthstat.llm import reports
from hearthstat.llm.bpe import decode_documents, encode_documents, tokenizer_path
from hearthstat.llm.codec import TOKEN_ID_DTYPE, Codec, split_into_chunks
from tests.helpers import assert_rows
from tests.llm.corpus import make_df, generate_text, read_texts, with_columns_named

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

PIECES = [*"a Z1'!é\u0301\u0323Σİ😀語각\n\x0b\x1c\x85\u00a0\u2003\x00"]
PIECES += ["the", "ing", "'s", "'re", "<|endoftext|>", "<|startoftext|>", "<|", "</w>"]
RUNS = st.tuples(st.sampled_from(PIECES), st.sampled_from([1, 1, 1, 1, 2, 3, 90]))
EDGE_CASE_TEXTS = st.lists(RUNS, max_size=60).map(
    lambda runs: "".join(p * n for p, n in runs)
)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def codec(name):
    return Codec(Path(tokenizer_path(name)).read_text())


def reference_encoding(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    decoded = library(name).decode(ids, skip_special_tokens=False)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


def assert_encodes_as(tokenizer, codec_under_test, texts):
    expected_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    expected_bytes = [np.array(ids, "<u4").tobytes() for ids in expected_ids]
    assert (
        codec_under_test.encode(pa.array(texts, pa.string())).to_pylist()
        == expected_bytes
    )


def test_report_matches_reference_tokenizer(spark, sample_dir):
    expected = []
    for doc_id, text in read_texts(sample_dir):
        n_tokens, ids, decoded = reference_encoding(WORD_BPE, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, n_tokens, *digests))
    assert_rows(reports.token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(text=EDGE_CASE_TEXTS, leaf=st.sampled_from([3, 17, 100, 10_000]))
def test_chunked_encoding_matches_full_encoding_for_any_chunk_size(name, text, leaf):
    chunks = split_into_chunks(text, leaf)
    encoded_chunks = [
        np.frombuffer(ids, TOKEN_ID_DTYPE)
        for ids in codec(name).encode(pa.array(chunks)).to_pylist()
    ]
    assert (
        codec(name).join(chunks, encoded_chunks).tobytes()
        == reference_encoding(name, text)[1]
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_handles_long_texts_edge_cases_and_column_collisions(spark, name):
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000, "fr")
    unspaced_text = generate_text(rng, 5000).replace(" ", "")
    rows = [
        (1, long_text),
        (1, long_text),
        (1, unspaced_text),
        (None, "a" * 3001),
        (2, " " * 2000),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, "Short."),
        (5, "Short."),
        (6, "".join(rng.choices(PIECES, k=3000))),
    ]
    docs_df = with_columns_named(
        make_df(spark, rows), "leaf count token_ids text_hash decoded"
    )
    encoded_df = encode_documents(
        docs_df, tokenizer_path(name), with_decoded=True, leaf_characters=500
    )
    assert_rows(
        encoded_df, [(doc_id, *reference_encoding(name, text)) for doc_id, text in rows]
    )


def test_looks_up_each_word_once_regardless_of_case_and_punctuation(monkeypatch):
    looked_up_words = []
    original_look_up = Codec._look_up

    def spy_look_up(self, words, *args):
        looked_up_words.extend(words.to_pylist())
        return original_look_up(self, words, *args)

    monkeypatch.setattr(Codec, "_look_up", spy_look_up)
    fresh_codec = Codec(Path(tokenizer_path(WORD_BPE)).read_text())
    assert_encodes_as(
        library(WORD_BPE), fresh_codec, ["Rent rent, RENT.", "Été, rent's été"]
    )
    assert_encodes_as(library(WORD_BPE), fresh_codec, ["ÉTÉ. Rent's rent.été"])
    assert sorted(looked_up_words) == ["'s", ",", ".", "rent", "été"]


def test_unicode_character_encoding_matches_reference_tokenizer():
    texts = [f"{c} A{c}b {c}{c}! 1{c}'s .{c}, '{c}" for c in map(chr, range(0x2200))]
    assert_encodes_as(library(WORD_BPE), codec(WORD_BPE), texts)


def test_contractions_and_added_tokens_match_reference_tokenizer():
    parts = [*"'sTΣİ7½!’<\u0301", "'LL", "re", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = list(map("".join, product(parts, repeat=3)))
    assert_encodes_as(library(WORD_BPE), codec(WORD_BPE), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["[MASK]"]),
    ],
    ids=["keeps case", "cuts elsewhere", "plain added token"],
)
def test_respects_custom_tokenizer_config(change):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    change(tokenizer)
    assert_encodes_as(
        tokenizer, Codec(tokenizer.to_str()), ["Rent's [MASK] in 2024, Été."]
    )


def test_token_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("hearthstat.llm.codec._REMEMBERED_BYTES", 2000)
    rng = random.Random(0)
    fresh_codec = Codec(Path(tokenizer_path(WORD_BPE)).read_text())
    batches = [
        [generate_text(rng, 60, "fr"), "".join(rng.choices(PIECES, k=60))]
        for _ in range(20)
    ]
    for texts in [[], [""], ["語"], *batches, []]:
        assert_encodes_as(library(WORD_BPE), fresh_codec, texts)


def test_byte_level_encoding_round_trips(spark):
    rows = [(1, "".join(PIECES) * 40), (2, "")]
    path = tokenizer_path(BYTE_BPE)
    encoded_df = encode_documents(make_df(spark, rows), path, leaf_characters=100)
    assert_rows(decode_documents(encoded_df, path), rows)


def test_decoding_null_and_unknown_ids_matches_reference_tokenizer(spark):
    ids = [320, 99_999, 49_407]
    rows = [(1, None), (2, np.array(ids, "<u4").tobytes())]
    encoded_df = make_df(spark, rows, "doc_id bigint, token_ids binary")
    expected_text = library(WORD_BPE).decode(ids, skip_special_tokens=False)
    assert_rows(
        decode_documents(encoded_df, tokenizer_path(WORD_BPE)),
        [(1, ""), (2, expected_text)],
    )


def test_empty_table(spark):
    assert encode_documents(make_df(spark, []), tokenizer_path(WORD_BPE)).count() == 0
