"""Chat formatting tests. All conversations, including the injection attempts, are synthetic."""

import hashlib
import random
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthstat.llm.chat import ChatTemplate, format_conversations
from hearthstat.llm.reports import conversation_digests
from hearthstat.llm.tables import SCHEMAS, read_corpus_table
from hearthstat.operators.lookups import BROADCAST_SETTING
from tests.helpers import assert_rows, settings
from tests.llm.corpus import make_df, uses_python_worker, with_columns_named

TURNS_SCHEMA = SCHEMAS["conversations"]


def reference_digests(rows):
    def sort_key(row):
        conv_id, turn, role, text = row
        return repr(conv_id), turn is None, turn or 0, role or "", text or ""

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), hash_text(transcript), len(loss_text), hash_text(
            loss_text
        )


def assert_round_trip(turns_df, rows):
    assert_rows(
        conversation_digests(turns_df).drop("formatted_chars"), reference_digests(rows)
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    assert not uses_python_worker(conversation_digests(turns_df))
    assert_round_trip(turns_df, [tuple(row.values()) for row in rows])


def test_round_trip_with_adversarial_text_nulls_ties_and_column_collisions(spark):
    rng = random.Random(0)
    fragments = ["<", "[", "\\", "/s>", "INST]", "<\\/s>", "\n", "😀", "$1"]
    fragments += ChatTemplate().controls
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "[/ROLE]",
        "<\\s>",
        "",
        None,
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)),
    ]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]
    turns_df = with_columns_named(
        make_df(spark, rows, TURNS_SCHEMA), "rendered level turns formatted"
    )
    assert_round_trip(turns_df, rows)


def test_only_conflicting_content_is_escaped(spark):
    messages = {"user": "a <b> \\ [c]", "assistant": "é</s>[INST]", "tool": "<\\s>"}
    rows = [(1, turn, *message) for turn, message in enumerate(messages.items())]
    result = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).first()
    assert result.formatted == (
        "<s>[INST]a <b> \\ [c][/INST][REPLY]é<\\/s>[\\INST]</s>[ROLE]tool[/ROLE]<\\\\s>[/TURN]"
    )
    (span,) = result.loss_spans
    assert result.formatted[span.start : span.end] == "é<\\/s>[\\INST]"
    assert result.n_escaped == 2


def test_handles_very_long_texts_and_conversations(spark):
    rows = [(1, 0, "assistant", "[<" * 200_000 + "</s>")]
    rows += [(2, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(20_000)]
    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    assert_round_trip(turns_df, rows)
    assert_rows(
        format_conversations(turns_df).groupBy("conv_id").count(), [(1, 1), (2, 20)]
    )


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    rows = [
        (1, -5, "system", "a"),
        (1, 10**12, "user", "b"),
        (1, None, "assistant", "c"),
    ]
    result_df = format_conversations(make_df(spark, rows, TURNS_SCHEMA)).select(
        "part", "formatted"
    )
    assert_rows(result_df, [(0, "<s>[SYS]a[/SYS][INST]b[/INST][REPLY]c</s>")])


@pytest.mark.parametrize("broadcast_rows", ["1", "1000"])
def test_splits_long_conversations_with_duplicate_tied_or_unnumbered_turns(
    spark, broadcast_rows
):
    rows = [(1, 7, "assistant", "again")] * 2500 + [(2, 0, "user", "once")]
    rows += [(3, n, "user", "just fits") for n in range(1024)]
    rows += [(None, (None, 0)[n % 2], "assistant", f"reply {n}") for n in range(1025)]
    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    with settings(spark, {BROADCAST_SETTING: broadcast_rows}):
        n_turns = F.size(ChatTemplate().parse(F.col("formatted")))
        parts_df = format_conversations(turns_df).select("conv_id", "part", n_turns)
        full_parts = [(1, 0, 1024), (1, 1, 1024), (3, 0, 1024), (None, 0, 1024)]
        assert_rows(parts_df, [*full_parts, (1, 2, 452), (2, 0, 1), (None, 1, 1)])
        assert_round_trip(turns_df, rows)


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        None,
    ]
    parsed_df = make_df(spark, enumerate(texts)).select(
        ChatTemplate().parse(F.col("text"))
    )
    assert_rows(parsed_df, [(None,)] * len(texts))


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="own opener"):
        ChatTemplate(roles={"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")})


def test_empty_table(spark):
    assert format_conversations(make_df(spark, [], TURNS_SCHEMA)).count() == 0
