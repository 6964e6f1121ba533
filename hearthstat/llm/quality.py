"""Score text quality with weak supervision. Uses only DataFrame functions.

Each rule votes good or bad, or abstains. There are no ground-truth labels: expectation-
maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and on bad texts from
the agreement between rules across the corpus. The votes then give each text a probability of being
good, so a single weak negative vote does not outweigh all the other evidence.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.columns import (
    SPACE,
    WORD,
    indices,
    let,
    extract_matches,
    text_or_empty,
    array_sum,
)
from hearthstat.sources.scratch import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

# Votes are counted by pattern, so this bounds the count table at 3**12 rows.
MAX_RULES = 12

# The most frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "a and for in is it of that the to was with "
    "dans de des du en est et la le les pour un une "
    "das den der die ist mit nicht sich und von zu "
    "con del el las los para por que se una y"
).split()

# An alphabetic word, optionally surrounded by ordinary prose punctuation.
_PLAIN_WORD_PATTERN = (
    rf"""(?<![^{SPACE}])["(]?\p{{L}}[\p{{L}}\p{{M}}'-]*+[.,;:!?]?[")]?(?![^{SPACE}])"""
)
_REPEAT_WINDOW = 5
_MAX_PASSES = 100_000


@dataclass(frozen=True)
class Rule:
    """A labelling function: votes bad if ``bad`` holds, else good if ``good`` does, else abstains.

    Both are SQL conditions over the columns returned by ``compute_text_signals``.
    """

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule(
        "function_words",
        "n_words >= 30 AND n_function_words < 0.02 * n_words",
        "n_function_words > 0.08 * n_words",
    ),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and on bad texts."""

    share_good: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, each vote's contribution to the log-odds that a text is good."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.right_on_good, self.right_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, log_ratios in enumerate(self.evidence()):
            log_odds += F.lit([log_ratios[BAD], log_ratios[ABSTAIN], log_ratios[GOOD]])[
                votes[rule_index] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's signals, rule ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    The signals come from ``compute_text_signals``. A text fails outright if it has fewer than ten
    words, or more than 20% of them are in repeated 5-grams. Any other text is kept if ``p_good`` is
    at least ``min_probability``. Null or empty text has no words and so fails. Rows are scored
    individually, so ids may be null or duplicated, and every row contributes to the fit. Texts are
    never truncated, and empty input produces empty output. Only ``doc_id`` and ``text`` are read.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules")
    with_votes = stage(compute_text_signals(docs)).withColumn(
        "votes", F.array(*(r.vote() for r in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))
    n_words = F.col("n_words")
    base_failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    return with_votes.withColumns(
        {"p_good": model.probability(F.col("votes")), "base_failed": base_failed}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= min_probability))


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts that rules vote on, each computed over the whole text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    """
    text = F.col("text")

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_signals(words: Column, lines: Column) -> Column:
        def count_words(predicate: Callable[[Column], Column]) -> Column:
            return F.size(F.filter(words, predicate))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_plain_words": F.size(extract_matches(text, _PLAIN_WORD_PATTERN)),
            "n_function_words": count_words(lambda word: word.isin(FUNCTION_WORDS)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    signals = let(
        extract_matches(text, WORD),
        lambda words: let(nonblank_lines, lambda lines: build_signals(words, lines)),
    )
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    return texts.select("doc_id", F.inline(F.array(signals)))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, tolerance: float = 1e-8
) -> LabelModel:
    """Fit the label model from the number of texts with each vote pattern.

    Every accuracy estimate is initialised at 80% and smoothed towards it with pseudo-counts.
    This prior determines which class is the good one, and makes the model fall back to a majority
    vote when the corpus is too small to learn from.
    """
    model = LabelModel(0.5, (0.8,) * n_rules, (0.8,) * n_rules)
    sorted_patterns = sorted(pattern_counts.items())
    for _ in range(_MAX_PASSES):
        previous, model = model, _run_em_step(model, sorted_patterns)
        deltas = (
            abs(a - b)
            for a, b in zip(
                _flatten_parameters(previous), _flatten_parameters(model), strict=True
            )
        )
        if max(deltas) < tolerance:
            return model
    raise RuntimeError(
        f"The accuracies of the rules did not settle in {_MAX_PASSES} passes"
    )


def _run_em_step(
    model: LabelModel, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
) -> LabelModel:
    """Run one expectation-maximisation iteration."""
    evidence = model.evidence()
    class_counts = {GOOD: 1.0, BAD: 1.0}
    vote_counts = {
        label: [{label: 4.0, -label: 1.0, ABSTAIN: 0.0} for _ in evidence]
        for label in class_counts
    }
    for votes, count in pattern_counts:
        log_odds = model.prior_log_odds() + sum(map(dict.get, evidence, votes))
        for label in class_counts:
            weight = count / (1 + math.exp(-label * log_odds))
            class_counts[label] += weight
            for rule_counts, vote in zip(vote_counts[label], votes, strict=True):
                rule_counts[vote] += weight
    accuracies = (
        tuple(
            rule_counts[label] / (rule_counts[GOOD] + rule_counts[BAD])
            for rule_counts in vote_counts[label]
        )
        for label in (GOOD, BAD)
    )
    return LabelModel(
        class_counts[GOOD] / (class_counts[GOOD] + class_counts[BAD]), *accuracies
    )


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.share_good, *model.right_on_good, *model.right_on_bad


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Most texts have no repeats, which distinct n-gram hashes are enough to prove. Only the remaining
    texts need the exact check, which sorts the n-grams by their words rather than their hashes.
    """
    starts = indices(F.size(words) - _REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            previous, following = (
                F.get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == previous) | (ngram["words"] == following)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(repeated_starts, i - 1), F.lit(_REPEAT_WINDOW))

        return array_sum(F.transform(repeated_starts, count_new_words))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_repeated_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts), exact_count
    ).otherwise(0)
