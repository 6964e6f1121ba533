"""Redact personal data (PII) and the terms that could disclose it. Uses only DataFrame functions.

Regexes detect the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Redacting those is not enough if a nearby name or street lets a reader infer what was removed.
Following Sanchez and Batet (2016), a term t *discloses* the fraction PMI(c; t) / IC(c) of the
information in an entity c, where IC(c) = -log p(c) and all probabilities are relative document
frequencies in the corpus. A term that occurs only together with the entity discloses it fully.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    indices,
    let,
    extract_matches,
    prefix_scan,
    unique_column_name,
    array_sum,
)
from hearthstat.sources.scratch import checkpoint_reliably, stage

TERM_KIND = "term"

_TERM_CHARACTER = r"\p{L}\p{M}\p{N}"
_TERM = rf"[{_TERM_CHARACTER}]+"
_EDITS_SCHEMA = (
    "array<struct<start:int,rank:int,end:int,kind:string,replacement:string>>"
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check that the match has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = array_sum(
        F.transform(extract_matches(F.reverse(match), "[0-9]"), luhn_value)
    )
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


@dataclass(frozen=True)
class EntityKind:
    """An entity type's regex, match validator and canonicalisation function (``identity``)."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The look-behinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth bounded on very long runs of letters or digits.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    EntityKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address, F.trim),
    EntityKind(
        "card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)


def sanitise(
    docs: DataFrame, max_disclosure: float = 0.95, stem_length: int = 3
) -> DataFrame:
    """Redact the ``text`` of ``docs`` and add ``spans`` (kind, start, end) locating each change.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. In documents containing an
    entity, a term that discloses more than ``max_disclosure`` of it is generalised to its first
    ``stem_length`` characters plus ``*`` if that stem is within the threshold, and otherwise
    becomes ``[REMOVED]``. A term is a case-insensitive run of letters and digits. A threshold of 1
    disables term redaction. Documents without an entity are neither changed nor shuffled.

    Spans are end-exclusive code point offsets into the original text, sorted by start and then in
    ``ENTITY_KINDS`` order. Spans of different kinds may overlap, in which case the first one's
    placeholder covers them all. Every row, including duplicates, is counted and returned, and empty
    input produces empty output. Texts are never truncated; null or empty text is unchanged and has
    no spans. An existing ``spans`` column is replaced. Only ``text`` is read.
    """
    text = F.col("text")
    edits_col, key_col, term_edits_col = (
        unique_column_name(docs, name) for name in ("found", "text_key", "term_edits")
    )
    scanned = docs.withColumn(edits_col, _find_entity_edits(text))
    pii_docs = stage(
        scanned.where(F.size(edits_col) > 0).withColumn(
            key_col, F.unhex(F.sha2(text, 256))
        )
    )
    texts = stage(
        pii_docs.groupBy(F.col(key_col).alias("text_key"))
        .agg(
            F.count("*").alias("copies"),
            F.first(text).alias("text"),
            F.first(edits_col).alias("found"),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    term_edits = _find_term_edits(docs, texts, max_disclosure, stem_length).toDF(
        key_col, term_edits_col
    )
    all_edits = F.sort_array(
        F.concat(edits_col, F.coalesce(term_edits_col, _empty_edits()))
    )
    redacted = (
        pii_docs.join(term_edits, key_col, "left")
        .withColumn(edits_col, all_edits)
        .withColumn(
            "text", _apply_edits(text, F.col(edits_col), _fill_with_placeholder)
        )
        .drop(key_col, term_edits_col)
    )
    unchanged = scanned.where(F.size(edits_col) == 0).withColumn(
        edits_col, _empty_edits()
    )
    spans = F.arrays_zip(
        *(F.col(edits_col)[name].alias(name) for name in ("kind", "start", "end"))
    )
    return unchanged.unionByName(redacted).withColumn("spans", spans).drop(edits_col)


def _find_entity_edits(text: Column) -> Column:
    """Return sorted edits for the valid matches of every entity kind."""
    edits_by_kind = [
        _find_edits_for_kind(text, kind, rank) for rank, kind in enumerate(ENTITY_KINDS)
    ]
    return F.when(
        text.rlike("[0-9@]"), F.sort_array(F.concat(*edits_by_kind))
    ).otherwise(_empty_edits())


def _find_edits_for_kind(text: Column, kind: EntityKind, rank: int) -> Column:
    valid_spans = F.filter(
        _find_match_spans(text, kind.pattern), lambda span: kind.is_valid(span["match"])
    )
    placeholder = F.lit(f"[{kind.name.upper()}]")
    return F.transform(
        valid_spans,
        lambda span: _make_edit_struct(
            span["start"], span["end"], rank, kind.name, placeholder
        ),
    )


def _find_term_edits(
    docs: DataFrame, texts: DataFrame, max_disclosure: float, stem_length: int
) -> DataFrame:
    """Return (text_key, edits) for each text with terms that disclose one of its entities."""
    corpus_size = docs.count()

    def discloses(
        entity_count_col: str, term_count_col: str, joint_count_col: str | None = None
    ) -> Column:
        """Test disclosure from document counts. Assume the worst case if no joint count is given."""
        information_content = F.log(corpus_size / F.col(entity_count_col))
        p_entity_given_term = F.least(
            F.col(joint_count_col or entity_count_col) / F.col(term_count_col),
            F.lit(1.0),
        )
        return (
            information_content + F.log(p_entity_given_term)
            > max_disclosure * information_content
        )

    vocabulary = stage(_count_repeated_terms(docs))
    entity_postings = stage(_build_entity_postings(texts))
    masked_text = _apply_edits(F.col("text"), F.col("found"), _fill_with_spaces)
    # Only terms rare enough to disclose an entity are ever joined to one.
    rare_terms = stage(
        texts.join(
            entity_postings.where("is_rarest").select("text_no", "with_commonest"),
            "text_no",
        )
        .select(
            "text_no", "copies", "with_commonest", _explode_distinct_terms(masked_text)
        )
        .join(vocabulary, "term", "left")
        .fillna({"with_term": 1})
        .where(discloses("with_commonest", "with_term"))
    )
    cooccurrences = _find_cooccurrences(entity_postings, rare_terms)
    disclosing_pairs = stage(
        cooccurrences.groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("with_both"))
        .where(discloses("with_entity", "with_term", "with_both"))
    )

    stem = F.left(F.col("term"), F.lit(stem_length)).alias("stem")
    # A stem is at least as common as its most common term, so its disclosure is never understated.
    stems = stage(vocabulary.groupBy(stem).agg(F.max("with_term").alias("with_stem")))
    stem_is_safe = F.col("with_stem").isNotNull() & ~discloses(
        "with_commonest", "with_stem"
    )
    replacement = F.when(stem_is_safe, F.concat("stem", F.lit("*"))).otherwise(
        "[REMOVED]"
    )
    term_replacements = stage(
        cooccurrences.join(disclosing_pairs, ["entity", "term"], "semi")
        .select("*", stem)
        .join(stems, "stem", "left")
        .select("text_no", "term", replacement.alias("replacement"))
        .distinct()
    )
    edit = _make_edit_struct(
        F.col("start"), F.col("end"), len(ENTITY_KINDS), TERM_KIND, F.col("replacement")
    )
    return stage(
        texts.select(
            "text_no",
            F.inline(let(masked_text, lambda text: _find_match_spans(text, _TERM))),
        )
        .withColumn("term", F.lower("match"))
        .join(term_replacements, ["text_no", "term"])
        .groupBy("text_no")
        .agg(F.collect_list(edit).alias("edits"))
        .join(texts, "text_no")
        .select("text_key", "edits")
    )


def _find_cooccurrences(entity_postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return a row for each text in which an entity co-occurs with a term that might disclose it.

    An entity's longest text, often a directory with thousands of entries, is probed only for terms
    that co-occur with the entity elsewhere. Any other term would disclose that text's rarest
    entity at least as much, and the rarest entity is joined to all terms.
    """
    entity_cols = ["entity", "with_entity", "longest"]
    needs_all_terms = F.col("is_rarest") | (F.col("text_no") != F.col("longest"))
    pairs = stage(
        entity_postings.where(needs_all_terms)
        .select("text_no", *entity_cols)
        .join(terms, "text_no")
    )
    probes = (
        pairs.groupBy(*entity_cols, "term")
        .agg(F.bool_or(F.col("text_no") == F.col("longest")).alias("is_known"))
        .where(~F.col("is_known"))
        .select(*entity_cols, "term", F.col("longest").alias("text_no"))
    )
    return pairs.unionByName(stage(probes.join(terms, ["text_no", "term"])))


def _count_repeated_terms(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide document frequency of each term found in more than one document."""
    counts = docs.select(_explode_distinct_terms(F.col("text"))).groupBy("term").count()
    return counts.where(F.col("count") > 1).withColumnRenamed("count", "with_term")


def _explode_distinct_terms(text: Column) -> Column:
    terms = F.transform(extract_matches(text, _TERM), lambda term: F.lower(term))
    return F.explode(F.array_distinct(terms)).alias("term")


def _build_entity_postings(texts: DataFrame) -> DataFrame:
    """Return one row per text and entity, comparing its frequency with the text's other entities.

    Entities that occur in exactly the same texts have the same statistics and are treated as one.
    """

    def extract_entity_keys(kind: EntityKind) -> Column:
        valid_matches = F.filter(
            extract_matches(F.col("text"), kind.pattern), lambda m: kind.is_valid(m)
        )
        return F.transform(
            valid_matches, lambda m: F.concat(F.lit(f"{kind.name}:"), kind.identity(m))
        )

    entity_keys = F.array_distinct(F.concat(*map(extract_entity_keys, ENTITY_KINDS)))
    size = F.struct(F.octet_length("text"), "text_no").alias("size")
    mentions = checkpoint_reliably(
        texts.select(
            "text_no", "copies", size, F.explode(entity_keys).alias("identity")
        )
    )
    entities = mentions.groupBy("identity").agg(
        F.bit_xor(F.xxhash64("text_no")).alias("entity"),
        F.sum("copies").alias("with_entity"),
        F.max("size")["text_no"].alias("longest"),
    )
    text_window = Window.partitionBy("text_no")
    return (
        mentions.join(checkpoint_reliably(entities), "identity")
        .select("text_no", "entity", "with_entity", "longest")
        .repartition("text_no")
        .distinct()
        .withColumn("with_commonest", F.max("with_entity").over(text_window))
        .withColumn(
            "is_rarest",
            F.rank().over(text_window.orderBy("with_entity", "entity")) == 1,
        )
    )


def _find_match_spans(text: Column, pattern: str) -> Column:
    """Return the matches of ``pattern`` as an array of (match, start, end) structs."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m))
        )
        return F.zip_with(
            matches,
            F.when(F.size(matches) > 0, ends).otherwise(F.array()),
            lambda m, end: F.struct(
                m.alias("match"), (end - F.length(m)).alias("start"), end.alias("end")
            ),
        )

    return let(extract_matches(text, pattern), to_spans)


def _apply_edits(
    text: Column, edits: Column, fill_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace the span of each sorted edit with ``fill_fn(edit, max end of the preceding edits)``.

    The text is sliced as UTF-32, whose fixed width gives a code point's offset without a scan.
    """
    byte_order_mark = F.lit(codecs.BOM_UTF32_BE)

    def splice(utf32: Column, reached: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(byte_order_mark, byte_slice), "UTF-32")

        def build_segment(i: Column) -> Column:
            return F.concat(
                slice_text(reached[i], edits[i]["start"]), fill_fn(edits[i], reached[i])
            )

        edited = F.array_join(F.transform(indices(F.size(edits)), build_segment), "")
        return F.concat(edited, slice_text(reached[F.size(edits)], F.length(text)))

    running_max_ends = prefix_scan(F.array_prepend(edits["end"], 0), F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(running_max_ends, lambda ends: splice(utf32, ends)),
    )


def _fill_with_placeholder(edit: Column, reached: Column) -> Column:
    return F.when(edit["start"] >= reached, edit["replacement"]).otherwise("")


def _fill_with_spaces(edit: Column, reached: Column) -> Column:
    return F.repeat(F.lit(" "), edit["end"] - F.greatest(edit["start"], reached))


def _make_edit_struct(
    start: Column, end: Column, rank: int, kind: str, replacement: Column
) -> Column:
    fields = [start, F.lit(rank), end, F.lit(kind), replacement]
    names = ["start", "rank", "end", "kind", "replacement"]
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _empty_edits() -> Column:
    return F.array().cast(_EDITS_SCHEMA)
