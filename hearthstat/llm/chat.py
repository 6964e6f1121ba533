"""Chat template rendering that round-trips exactly, using only DataFrame functions.

A message containing the template's control strings could close its turn and inject another.
Rather than relying on an escaping rule, each rendered turn is parsed back and compared with its
input, and the escape level is raised only until the two match.

A control string is escaped by a backslash after its first character: ``</s>`` becomes ``<\\/s>``.
The parser removes one backslash from each such sequence and leaves other backslashes unchanged.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    indices,
    find_large_keys,
    let,
    extract_matches,
    text_or_empty,
    prefix_scan,
)
from hearthstat.operators.groups import SkewAwareGroups

TURNS_PER_PART = 1024

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")

# For each escape level, the pattern allowed after a control string's first character. Level 1
# escapes exact control strings; level 2 also escapes those that already look escaped.
_ESCAPE_LEVELS = {1: "", 2: r"\\*+"}


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    ``roles`` maps each role to the markers that open and close its turn. Any other role is
    rendered with ``named``: an opener, the role, a separator, the text and a closer.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    named: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    loss_role: str = "assistant"

    def __post_init__(self):
        openers = [opener for opener, _ in self.roles.values()] + [self.named[0]]
        if len(set(openers)) < len(openers) or self.loss_role not in self.roles:
            raise ValueError(
                "Every role needs its own opener, and the loss role must be listed"
            )
        for control in self.controls:
            is_substring = any(
                control != other and control in other for other in self.controls
            )
            if len(control) < 2 or "\\" in control or is_substring:
                raise ValueError(
                    f"{control!r} is too short, has a backslash or lies in another"
                )

    @property
    def controls(self) -> list[str]:
        """All distinct control strings in the template, sorted."""
        markers = {marker for pair in self.roles.values() for marker in pair}
        return sorted({self.begin, *self.named, *markers})

    def render_turn(self, role: Column, text: Column, level: int) -> Column:
        """Render one turn between its markers at the given escape ``level``."""
        if level:
            escape_pattern = "|".join(
                f"{_escape_regex(c[0])}(?={_ESCAPE_LEVELS[level]}{_escape_regex(c[1:])})"
                for c in self.controls
            )
            role_name, text = (
                F.regexp_replace(part, escape_pattern, r"$0\\") for part in (role, text)
            )
        else:
            role_name = role
        opener, separator, closer = map(F.lit, self.named)
        turn = F.concat(opener, role_name, separator, text, closer)
        for known_role, (opener, closer) in self.roles.items():
            role_turn = F.concat(F.lit(opener), text, F.lit(closer))
            turn = F.when(role == known_role, role_turn).otherwise(turn)
        return turn

    def parse(self, formatted: Column) -> Column:
        """Parse into unescaped (role, text) turns, or null if any of the text is malformed."""
        control_pattern = "|".join(map(_escape_regex, self.controls))
        first_chars = "".join(
            sorted({_escape_regex(control[0]) for control in self.controls})
        )
        content_pattern = (
            f"(?:[^{first_chars}]++|(?!{control_pattern})[{first_chars}])*+"
        )
        turn_markers = [*self.roles.values(), self.named]
        turn_pattern = "|".join(
            content_pattern.join(map(_escape_regex, markers))
            for markers in turn_markers
        )
        body = F.substr(formatted, F.lit(len(self.begin) + 1))

        def parse_turns(turns: Column) -> Column:
            is_full_match = (
                F.concat(F.lit(self.begin), F.array_join(turns, "")) == formatted
            )
            return F.when(is_full_match, F.transform(turns, self._read_turn))

        return let(extract_matches(body, rf"\G(?:{turn_pattern})"), parse_turns)

    def unescape(self, content: Column) -> Column:
        """Restore the original text from the escaped content between two markers."""
        escape_patterns = (
            rf"(?<={_escape_regex(c[0])}\\)(?=\\*+{_escape_regex(c[1:])})"
            for c in self.controls
        )
        return F.regexp_replace(content, rf"\\(?:{'|'.join(escape_patterns)})", "")

    def _read_turn(self, turn: Column) -> Column:
        def strip_markers(opener: str, closer: str) -> Column:
            length = F.length(turn) - len(opener) - len(closer)
            return F.substring(turn, len(opener) + 1, length)

        opener, separator, closer = self.named
        parts = F.split(strip_markers(opener, closer), _escape_regex(separator), 2)
        parsed = _make_turn_struct(self.unescape(parts[0]), self.unescape(parts[1]))
        for role, markers in self.roles.items():
            role_turn = _make_turn_struct(
                F.lit(role), self.unescape(strip_markers(*markers))
            )
            parsed = F.when(turn.startswith(markers[0]), role_turn).otherwise(parsed)
        return parsed


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``formatted`` text, ``loss_spans`` and ``n_escaped`` per ``conv_id`` and ``part``.

    A conversation of up to ``turns_per_part`` turns has a single part 0. Longer ones are flagged
    ``is_split`` and divided into parts of that many turns, which are well formed on their own and
    distributed across tasks.

    Reads only ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (nulls
    last), then by role and text. Duplicate rows are kept as separate turns. A null role or text is
    treated as empty. Rows with a null ``conv_id`` form one conversation. Text is never truncated,
    and empty input yields no rows.

    A loss span locates the text of one turn of the loss role within ``formatted``:
    [start, end) in code points and [byte_start, byte_end) in UTF-8 bytes.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    template = template or ChatTemplate()
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER, "level")))

    def render(turn: Column) -> Column:
        rendered_by_level = [
            F.when(
                turn["level"] == level,
                template.render_turn(turn["role"], turn["text"], level),
            )
            for level in (0, *_ESCAPE_LEVELS)
        ]
        return turn.withField("rendered", F.coalesce(*rendered_by_level)).dropFields(
            "text"
        )

    grouped_df = (
        _assign_parts(turns_df, turns_per_part)
        .withColumn("level", _min_escape_level(F.col("role"), F.col("text"), template))
        .groupBy("conv_id", "part", "is_split")
        .agg(F.transform(sorted_turns, render).alias("turns"))
    )
    return grouped_df.select(
        "conv_id",
        "part",
        "is_split",
        F.concat(F.lit(template.begin), F.array_join("turns.rendered", "")).alias(
            "formatted"
        ),
        _compute_loss_spans(F.col("turns"), template).alias("loss_spans"),
        F.size(F.array_remove("turns.level", 0)).alias("n_escaped"),
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(utf8_bytes: Column) -> Column:
        def extract_span_text(span: Column) -> Column:
            start, end = span["byte_start"], span["byte_end"]
            return template.unescape(
                F.substring(utf8_bytes, start + 1, end - start).cast("string")
            )

        return F.transform(loss_spans, extract_span_text)

    return let(formatted.cast("binary"), extract_spans)


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn to a ``part``. Only long conversations need a distributed sort."""
    normalised_df = turns_df.select(
        "conv_id",
        # Wrap the id in a struct to get a null-safe join key.
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    large_keys = find_large_keys(normalised_df, "conversation", turns_per_part)
    groups = SkewAwareGroups.of(normalised_df, ["conversation"], large_keys)
    unsplit_df = groups.small.withColumns(
        {"part": F.lit(0).cast("long"), "is_split": F.lit(False)}
    )
    if groups.large is None:
        return unsplit_df
    numbered_df = groups.row_number(_TURN_ORDER, "number").large
    part = F.floor((F.col("number") - 1) / turns_per_part)
    split_df = numbered_df.withColumns({"part": part, "is_split": F.lit(True)})
    return unsplit_df.unionByName(split_df.drop("number"))


def _min_escape_level(role: Column, text: Column, template: ChatTemplate) -> Column:
    """Return the lowest escape level at which a turn round-trips exactly."""

    def level_if_round_trips(level: int) -> Column:
        rendered = F.concat(
            F.lit(template.begin), template.render_turn(role, text, level)
        )
        return F.when(
            let(rendered, template.parse) == F.array(_make_turn_struct(role, text)),
            level,
        )

    round_trip_error = F.raise_error(
        "This chat template cannot render a turn so that it parses back"
    )
    return F.coalesce(
        *map(level_if_round_trips, (0, *_ESCAPE_LEVELS)), round_trip_error
    )


def _compute_loss_spans(turns: Column, template: ChatTemplate) -> Column:
    opener, closer = map(F.lit, template.roles[template.loss_role])
    segments = F.array_prepend(turns["rendered"], template.begin)

    def build_spans(char_offsets: Column, byte_offsets: Column) -> Column:
        def build_span(i: Column) -> Column:
            return F.struct(
                (char_offsets[i] + F.length(opener)).alias("start"),
                (char_offsets[i + 1] - F.length(closer)).alias("end"),
                (byte_offsets[i] + F.octet_length(opener)).alias("byte_start"),
                (byte_offsets[i + 1] - F.octet_length(closer)).alias("byte_end"),
            )

        turn_indices = indices(F.size(turns))
        loss_indices = F.filter(
            turn_indices, lambda i: turns[i]["role"] == template.loss_role
        )
        return F.transform(loss_indices, build_span)

    char_cumsum = prefix_scan(F.transform(segments, lambda segment: F.length(segment)))
    byte_cumsum = prefix_scan(
        F.transform(segments, lambda segment: F.octet_length(segment))
    )
    return let(
        char_cumsum,
        lambda char_offsets: let(
            byte_cumsum, lambda byte_offsets: build_spans(char_offsets, byte_offsets)
        ),
    )


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_regex(literal: str) -> str:
    """Escape ``literal`` for use in a regular expression, including inside a character class."""
    return "".join(c if c.isalnum() else rf"\x{{{ord(c):X}}}" for c in literal)
