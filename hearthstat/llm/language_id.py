"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. A classifier that only separates two related languages can devote all its weights to
their differences, and language pairs from different families need no classifier of their own.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.batches import add_columns
from hearthstat.sources.scratch import stage

UNDETERMINED = "und"

# Language families, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# At 32 kB per classifier, these limits keep a model below 64 MB.
MAX_LANGUAGES = 512
MAX_CLASSIFIERS = 2000

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_BYTES_PER_STEP = 1 << 16
_SNIPPET_WORDS = 6
_SPARSE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f4")])
_SLOTS_PER_SAMPLE = 4
_LETTERS_ONLY = bytes(
    c if c > 127 or chr(c).isalpha() else ord(" ") for c in range(256)
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with one row of ``weights`` per pairwise classifier."""

    families: tuple[LanguageGroup, ...]
    duels: Mapping[tuple[LanguageGroup, LanguageGroup], int]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the full text's language and a confidence in [0, 1] from its smallest margin."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        margins = self.weights @ extract_text_features(text)
        family, family_margin = self._tournament(self.families, margins)
        (language,), language_margin = self._tournament(
            [(language,) for language in family], margins
        )
        # Training targets a margin of 1, which maps to a confidence of 0.98.
        return language, 0.5 + 0.5 * math.tanh(2 * min(family_margin, language_margin))

    def _tournament(
        self, classes: Sequence[LanguageGroup], margins: np.ndarray
    ) -> tuple[LanguageGroup, float]:
        """Return the class with the most votes and its minimum margin, which also breaks ties."""
        class_margins = {group: [math.inf] for group in classes}
        for left, right in combinations(classes, 2):
            margin = float(margins[self.duels[left, right]])
            class_margins[left].append(margin)
            class_margins[right].append(-margin)
        best_class = max(
            classes,
            key=lambda c: (sum(m > 0 for m in class_margins[c]), min(class_margins[c])),
        )
        return best_class, min(class_margins[best_class])


def train_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Up to ``sample_per_language`` distinct texts per language are sampled by hash, so row order and
    duplicates do not affect the result. The same limit applies to each family in a family-level
    classifier. Each classifier is fitted in its own task.
    """
    sample_df = _sample_per_language(labelled_df, sample_per_language)
    sample_df = stage(
        add_columns(
            sample_df, _extract_sparse_features, "whole binary, snippet binary"
        ).drop("text")
    )
    labels = sample_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(label for (label,) in labels)
    groups = _group_by_family(languages, families)
    class_pairs = [*combinations(groups, 2)]
    class_pairs += [((a,), (b,)) for group in groups for a, b in combinations(group, 2)]
    if len(languages) > MAX_LANGUAGES or len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            "Too many language labels for one model; group them into families"
        )

    weights = np.zeros((len(class_pairs), _NUM_FEATURES), np.float32)
    if class_pairs:
        assignments = [
            {
                "duel": pair_id,
                "lang": language,
                "sign": sign,
                "quota": sample_per_language / len(group),
            }
            for pair_id, pair in enumerate(class_pairs)
            for group, sign in zip(pair, (1, -1), strict=True)
            for language in group
        ]
        assignments_df = F.broadcast(
            labelled_df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        )
        classifiers_df = (
            sample_df.join(assignments_df, "lang")
            .where(F.col("draw") <= F.ceil("quota"))
            .groupBy("duel")
            .applyInArrow(_fit_pairwise_classifier, "duel bigint, weights binary")
        )
        for pair_id, packed_weights in classifiers_df.collect():
            weights[pair_id] = np.frombuffer(packed_weights, np.float32)
    return LanguageModel(
        groups, {pair: pair_id for pair_id, pair in enumerate(class_pairs)}, weights
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing any columns with those names.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. A text
    that is null or has no letters is labelled ``und`` with a score of 0, as is every text if the
    model has no languages. Exact ties resolve to the language that sorts first. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.families, dict(model.duels), model.weights)
    )

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        predictions = map(
            LanguageModel(*broadcast_model.value).predict, batch["text"].to_pylist()
        )
        languages, scores = zip(*predictions, strict=True)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return add_columns(docs, predict, "lang_pred string, score double")


def extract_text_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams, a unit vector."""
    letters = f" {text.lower()} ".encode().translate(_LETTERS_ONLY)
    byte_values = np.frombuffer(letters, np.uint8)
    is_space = byte_values == ord(" ")
    byte_values = byte_values[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    counts = np.zeros(_NUM_FEATURES, np.float32)
    for start in range(0, len(byte_values), _BYTES_PER_STEP):
        chunk = byte_values[
            start : start + _BYTES_PER_STEP + _MAX_NGRAM_LENGTH - 1
        ].astype(np.uint32)
        ngrams = [chunk]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[length:])
        packed = np.concatenate([ngram[:_BYTES_PER_STEP] for ngram in ngrams])
        feature_indices = packed * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        counts += np.bincount(feature_indices, minlength=_NUM_FEATURES)
    return np.sqrt(counts / counts.sum())


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return (lang, draw, text) for a pseudo-random sample of each language's distinct texts.

    Each language has a fixed number of hash buckets, and each bucket keeps its minimum hash. This
    is aggregated before the shuffle, so no task receives all the texts of a dominant language.
    """
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.select("lang", "text", F.xxhash64("text").alias("lot"))
    bucket = F.pmod("lot", _SLOTS_PER_SAMPLE * sample_size).alias("slot")
    min_hashes_df = hashed_df.groupBy("lang", bucket).agg(F.min("lot").alias("lot"))
    sample_rank = F.row_number().over(Window.partitionBy("lang").orderBy("slot"))
    sample_keys_df = stage(
        min_hashes_df.withColumn("draw", sample_rank).where(
            F.col("draw") <= sample_size
        )
    )
    if sample_keys_df.count() > MAX_LANGUAGES * sample_size:
        raise ValueError("Too many language labels for one model")
    sample_df = hashed_df.join(F.broadcast(sample_keys_df), ["lang", "lot"])
    return sample_df.groupBy("lang", "draw").agg(F.min("text").alias("text"))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[LanguageGroup, ...]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    groups: dict[object, list[str]] = {}
    for language in languages:
        groups.setdefault(family_by_language.get(language, (language,)), []).append(
            language
        )
    return tuple(map(tuple, groups.values()))


def _extract_sparse_features(batch: pa.RecordBatch) -> list[pa.Array]:
    """Extract sparse features from each full text, and from a snippet to train on short texts.

    The size of the features is bounded regardless of text length.
    """

    def encode_sparse(text: str) -> bytes:
        features = extract_text_features(text)
        feature_indices = np.flatnonzero(features)
        return np.rec.fromarrays(
            [feature_indices, features[feature_indices]], _SPARSE_DTYPE
        ).tobytes()

    def sample_snippet(text: str, seed: int) -> str:
        words = text.split()
        rng = np.random.default_rng(seed)
        start = rng.integers(len(words))
        return " ".join(words[start : start + 1 + rng.integers(_SNIPPET_WORDS)])

    texts = batch["text"].to_pylist()
    snippets = map(sample_snippet, texts, batch["draw"].to_pylist())
    return [
        pa.array(map(encode_sparse, inputs), pa.binary())
        for inputs in (texts, snippets)
    ]


def _fit_pairwise_classifier(rows: pa.Table) -> pa.Table:
    examples = []
    for row in rows.sort_by([("lang", "ascending"), ("draw", "ascending")]).to_pylist():
        for features in (
            np.frombuffer(row[name], _SPARSE_DTYPE) for name in ("whole", "snippet")
        ):
            examples.append((features["slot"], row["sign"] * features["value"]))
    weights = _fit_svm(examples, np.random.default_rng(0)).astype(np.float32)
    return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})


def _fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
    cost: float = 1.0,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Fit a linear SVM by dual coordinate descent on the squared hinge loss (Hsieh et al., 2008).

    Each example is a sparse vector of (feature indices, values multiplied by the label). The dual
    is strongly convex, so the loop always converges.
    """
    weights = np.zeros(_NUM_FEATURES)
    dual_coefs = np.zeros(len(examples))
    ridge = 0.5 / cost
    max_step = math.inf
    while max_step > tolerance:
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            feature_indices, values = examples[i]
            gradient = weights[feature_indices] @ values - 1 + ridge * dual_coefs[i]
            step = max(-dual_coefs[i], -gradient / (1 + ridge))
            if step:
                dual_coefs[i] += step
                weights[feature_indices] += step * values
                max_step = max(max_step, abs(step))
    return weights
