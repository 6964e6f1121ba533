"""License detection by exact phrase matching and a set-similarity join. DataFrame functions only.

Each text is split into overlapping blocks of words, so every template-length span falls entirely
within one block regardless of line wrapping. *Containment* is the fraction of a template's
distinct words that appear in a block. The join is exact: it finds every block that meets the
threshold, and the filters of Xiao et al. (2008) only prune pairs that cannot match.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    ascii_lower,
    indices,
    let,
    extract_matches,
    text_or_empty,
)
from hearthstat.sources.scratch import stage

# Limit the broadcast size: each template is replicated once per word in its prefix.
MAX_TEMPLATES = 100
MAX_TEMPLATE_WORDS = 200

_SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_TEMPLATE_INDEX_SCHEMA = "label string, family string, template array<long>, rank long, needed int, template_at int"


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Labels in the same ``family`` are variants of one license."""

    label: str
    family: str
    text: str


PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names and opening words of widely used license notices.
TEMPLATES = (
    LicenseTemplate("agpl-3", "gnu", "GNU Affero General Public License version 3"),
    LicenseTemplate("all-rights-reserved", "proprietary", "All rights reserved"),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "cc", "Creative Commons Attribution License"),
    LicenseTemplate(
        "cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial License"
    ),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC"),
    LicenseTemplate(
        "cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike License"
    ),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA"),
    LicenseTemplate("cc0", "cc0", "CC0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl-2", "gnu", "GNU General Public License version 2"),
    LicenseTemplate("gpl-3", "gnu", "GNU General Public License version 3"),
    LicenseTemplate("lgpl-2", "gnu", "GNU Lesser General Public License version 2"),
    LicenseTemplate("lgpl-3", "gnu", "GNU Lesser General Public License version 3"),
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2", "mozilla", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.9,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect licenses, returning doc_id, n_words, places, matches, labels and score for each row.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    ``places`` (word, label) lists the start positions of ``phrases``. ``matches`` (first_word,
    label, family, containment, overlap) lists every block and template pair that meets
    ``min_containment``. Blocks are twice the length of the longest template and overlap by half.
    ``labels`` combines the phrase labels with the label of each family's best match, ranked by
    containment, overlap and label, all descending. ``score`` is the highest containment, or 0.

    Texts are scanned in full regardless of length. A null text is treated as empty and has no
    words, places or matches. Rows are scanned independently, so IDs may be null or duplicated.
    Empty input produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    template_words = [_split_words(template.text) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or not all(map(_split_words, phrases))
    ):
        raise ValueError(
            "There must be a template, and every template and phrase needs a word"
        )
    stride = max(map(len, template_words))
    if len(template_words) > MAX_TEMPLATES or stride > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"One scan takes {MAX_TEMPLATES} templates of {MAX_TEMPLATE_WORDS} words"
        )
    if not 0 < min_containment <= 1:
        raise ValueError("The containment threshold must lie in (0, 1]")
    vocabulary = sorted({word for words in template_words for word in words})

    scanned_df = stage(_scan(docs, phrases, vocabulary, stride))
    blocks_df = scanned_df.select(
        "row_no", F.posexplode("blocks").alias("block_no", "tokens")
    )
    token_order = _sort_by_block_frequency(blocks_df, vocabulary)
    matches_df = _containment_join(
        blocks_df, templates, token_order, Fraction(str(min_containment))
    )
    first_word = (F.col("block_no") * stride).alias("first_word")
    match = F.struct(first_word, "label", "family", "containment", "overlap")
    row_matches_df = (
        matches_df.groupBy("row_no", "family")
        .agg(
            F.collect_list(match).alias("matches"),
            F.max(F.struct("containment", "overlap", "label")).alias("best"),
        )
        .groupBy("row_no")
        .agg(
            F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"),
            F.collect_list("best.label").alias("labels"),
            F.max("best.containment").alias("score"),
        )
    )
    labels = F.array_union("places.label", F.coalesce("labels", F.array()))
    return scanned_df.join(row_matches_df, "row_no", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.coalesce("matches", F.array()).alias("matches"),
        F.sort_array(labels).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _scan(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: Sequence[str], stride: int
) -> DataFrame:
    """Count words, find phrases and build blocks in one pass. Blocks keep only template words."""
    block_pattern = rf"(?=((?: [^ ]++){{1,{2 * stride}}}+))(?: [^ ]++){{1,{stride}}}+"

    def extract_tokens(block: Column) -> Column:
        return F.array_distinct(
            F.filter(F.split(block, " "), lambda word: word.isin(vocabulary))
        )

    def scan_text(normalised: Column) -> Column:
        n_spaces = F.octet_length(normalised) - F.octet_length(
            F.replace(normalised, F.lit(" "))
        )
        positions = [
            _find_phrase_positions(normalised, _split_words(phrase), label)
            for phrase, label in phrases.items()
        ]
        empty_positions = F.array().cast("array<struct<word:int,label:string>>")
        return F.struct(
            (n_spaces - 1).cast("long").alias("n_words"),
            F.sort_array(F.concat(empty_positions, *positions)).alias("places"),
            F.transform(
                extract_matches(normalised, block_pattern, 1), extract_tokens
            ).alias("blocks"),
        )

    # Normalise the text to exactly one space before, between and after words.
    padded = F.concat(F.lit(" "), ascii_lower(text_or_empty("text")), F.lit(" "))
    normalised = F.regexp_replace(padded, f"[{_SEPARATOR}]+", " ")
    scanned_df = docs.select("doc_id", F.inline(F.array(let(normalised, scan_text))))
    return scanned_df.withColumn("row_no", F.monotonically_increasing_id())


def _find_phrase_positions(
    normalised: Column, phrase: Sequence[str], label: str
) -> Column:
    """Return (word, label) for each occurrence of a phrase, where ``word`` is its start index."""

    def find_starts(words: Column) -> Column:
        def matches_at(start: Column) -> Column:
            conditions = (
                words[start + offset] == word for offset, word in enumerate(phrase)
            )
            return reduce(lambda left, right: left & right, conditions)

        return F.filter(indices(F.size(words) - len(phrase) + 1), matches_at)

    has_phrase = normalised.contains(f" {' '.join(phrase)} ")
    positions = F.when(
        has_phrase, let(F.split(F.trim(normalised), " "), find_starts)
    ).otherwise(F.array())
    return F.transform(
        positions, lambda pos: F.struct(pos.alias("word"), F.lit(label).alias("label"))
    )


def _sort_by_block_frequency(
    blocks_df: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the template vocabulary by the number of blocks containing each word, rarest first."""
    counts_df = (
        blocks_df.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequency = dict(counts_df.collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _containment_join(
    blocks_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    token_order: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Join blocks to templates that meet ``threshold``, adding ``overlap`` and ``containment``."""
    rank_by_word = {word: rank for rank, word in enumerate(token_order, start=1)}
    entries = []
    for template in templates:
        ranks = sorted({rank_by_word[word] for word in _split_words(template.text)})
        required_overlap = math.ceil(threshold * len(ranks))
        template_fields = {
            "label": template.label,
            "family": template.family,
            "template": ranks,
        }
        # Prefix filter: any matching block must contain one of the template's rarest words.
        for pos, rank in enumerate(ranks[: len(ranks) - required_overlap + 1]):
            entries.append(
                {
                    **template_fields,
                    "rank": rank,
                    "needed": required_overlap,
                    "template_at": pos,
                }
            )
    entries_array = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{_TEMPLATE_INDEX_SCHEMA}>>"
    )
    index_df = F.broadcast(
        blocks_df.sparkSession.range(1, numPartitions=1).select(F.inline(entries_array))
    )
    min_overlap = min(entry["needed"] for entry in entries)
    prefix_words = sorted({token_order[entry["rank"] - 1] for entry in entries})

    ranks = F.transform(
        "tokens", lambda token: F.array_position(F.lit(list(token_order)), token)
    )
    size = F.size("ranks")
    required_overlap = F.col("needed")
    probes_df = (
        blocks_df.where(F.size("tokens") >= min_overlap)
        .where(F.exists("tokens", lambda token: token.isin(prefix_words)))
        .select("row_no", "block_no", F.sort_array(ranks).alias("ranks"))
        .select(
            "*",
            F.posexplode(F.slice("ranks", 1, size - min_overlap + 1)).alias(
                "at", "rank"
            ),
        )
    )
    length_filter = size >= required_overlap
    positional_filter = (
        F.least(size - F.col("at"), F.size("template") - F.col("template_at"))
        >= required_overlap
    )
    common_ranks = F.array_intersect("template", "ranks")
    # Keep each pair only at its rarest common word, which deduplicates without a shuffle.
    is_match = (F.size(common_ranks) >= required_overlap) & (
        F.array_min(common_ranks) == F.col("rank")
    )
    return (
        probes_df.join(index_df, "rank")
        .where(length_filter & positional_filter & is_match)
        .withColumn("overlap", F.size(common_ranks))
        .withColumn("containment", F.col("overlap") / F.size("template"))
    )


def _split_words(text: str) -> list[str]:
    """Split a template or phrase into words, using the same rules as for documents."""
    return re.findall(f"[^{_SEPARATOR}]+", text.encode().lower().decode())
