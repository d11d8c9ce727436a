"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. A classifier for two closely related languages can focus on the features that
distinguish them, and language pairs from different families need no classifier of their own.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.llm.documents import select_texts
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import (
    Chunk,
    Columns,
    WorkerSingleton,
    map_chunks,
    map_groups,
)
from readerpulse.llm.weak_labels import sigmoid
from readerpulse.llm.words import (
    SPACE,
    normalize_texts,
    build_normalization_table,
    hellinger_normalize,
)

# ISO 639-1 codes by family. Unlisted languages are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "malayo-polynesian": ("id", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("bg", "bs", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
MAX_LANGUAGES = 128
MAX_EXAMPLES = 1000

_FEATURE_BITS = 12
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)
_LETTER_PATTERN = r"\pL"
# Maps a margin of 1, the training target, to a confidence of 0.95.
_MARGIN_SCALE = 3.0

LanguageGroup = tuple[str, ...]
GroupPair = tuple[LanguageGroup, LanguageGroup]


def ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Return unit vectors of hashed byte bigrams and trigrams, ignoring case, digits and symbols."""
    normalized = normalize_texts(pc.utf8_lower(texts), _NORMALIZATION_TABLE)
    text_bytes = np.append(normalized.values, np.uint8(SPACE)).astype(np.uint32)
    ngrams, padding, counts = text_bytes, SPACE, 0
    for _ in range(2):
        # Each n-gram is a byte plus the following (n-1)-gram, space-padded at the end of a text.
        suffixes = np.roll(ngrams, -1)
        suffixes[normalized.offsets[1:] - 1] = padding
        ngrams = suffixes << 8 | text_bytes
        padding = padding << 8 | SPACE
        buckets = ngrams[:-1] * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        buckets[ngrams[:-1] == padding] = 2**_FEATURE_BITS
        counts += normalized.holding(buckets).counts(2**_FEATURE_BITS + 1)[:, :-1]
    return hellinger_normalize(counts)


def fit_linear_svm(
    vectors: np.ndarray, labels: np.ndarray, cost: float = 1.0, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a class-balanced squared-hinge SVM on +1/-1 labels and return its weights, bias last.

    Uses the dual coordinate descent of Hsieh et al. (2008). The dual is strictly convex, so
    the solver always converges to within ``tolerance``.
    """
    signed_features = np.column_stack([vectors, np.ones(len(labels), np.float32)])
    signed_features[labels < 0] *= -1
    class_fractions = np.where(labels > 0, np.mean(labels > 0), np.mean(labels < 0))
    regularization = class_fractions / cost
    hessian_diag = (
        np.einsum("ij,ij->i", signed_features, signed_features) + regularization
    )
    duals = np.zeros(len(labels))
    weights = np.zeros(signed_features.shape[1])
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > tolerance:
        max_violation = 0
        for row in rng.permutation(len(labels)):
            gradient = (
                signed_features[row] @ weights - 1 + regularization[row] * duals[row]
            )
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights += step * signed_features[row]
                max_violation = max(max_violation, abs(step) * hessian_diag[row])
    return weights


def _build_group_pairs(families: Sequence[LanguageGroup]) -> list[GroupPair]:
    within_family = (
        combinations([(language,) for language in family], 2) for family in families
    )
    return [
        *combinations(families, 2),
        *(pair for pairs in within_family for pair in pairs),
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and pairwise SVMs whose positive class is the first group."""

    families: list[LanguageGroup]
    machines: dict[GroupPair, np.ndarray]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1.

        Predicts ``und`` with score 0 if the text has no letters or the model has no languages.
        Tied votes are broken by the larger sum of margins, then alphabetically.
        """
        model_args = (self.families, self.machines)
        model = WorkerSingleton(
            docs.sparkSession, lambda args: LanguageModel(*args), model_args
        )

        def predict_chunk(chunk: Chunk) -> Columns:
            return chunk["doc_id"], *model.get().identify(chunk["text"])

        return map_chunks(
            select_texts(docs),
            predict_chunk,
            "doc_id long, lang_pred string, score double",
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        vectors = ngram_vectors(texts)
        family_preds, family_scores = self._tournament(self.families, vectors)
        for family_index, family in enumerate(self.families):
            rows = np.flatnonzero(has_letter & (family_preds == family_index))
            language_preds, language_scores = self._tournament(
                [(name,) for name in family], vectors[rows]
            )
            languages[rows] = np.array(family, object)[language_preds]
            scores[rows] = family_scores[rows] * language_scores
        return languages, scores

    def _tournament(
        self, groups: list[LanguageGroup], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's top-voted group index and a confidence from its smallest margin."""
        margins = np.zeros((len(vectors), len(groups), len(groups)), np.float32)
        for i, j in combinations(range(len(groups)), 2):
            weights = self.machines[groups[i], groups[j]]
            margins[:, i, j] = vectors @ weights[:-1] + weights[-1]
            margins[:, j, i] = -margins[:, i, j]
        vote_scores = (margins > 0).sum(axis=2) + np.tanh(margins.mean(axis=2)) / 3
        rows = np.arange(len(vectors))
        preds = vote_scores.argmax(axis=1)
        margins[rows, preds, preds] = np.inf
        return preds, sigmoid(_MARGIN_SCALE * margins[rows, preds].min(axis=1))


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
) -> LanguageModel:
    """Train on the rows of ``docs`` that have a non-null ``lang`` and a letter in their text.

    Each class of a pairwise SVM uses the full texts of at most ``max_examples`` rows, sampled by
    hash and split evenly among its languages. This bounds the size of each training task.
    """
    labelled = select_texts(docs, "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    lang_to_family = {
        language: name for name, members in families.items() for language in members
    }
    members: dict[str | None, LanguageGroup] = {}
    for language in counts:
        members[lang_to_family.get(language)] = (
            *members.get(lang_to_family.get(language), ()),
            language,
        )
    observed_families = list(members.values())
    group_pairs = _build_group_pairs(observed_families)
    if not group_pairs:
        return LanguageModel(observed_families, {})

    def train_classifiers(chunk: Chunk, offsets: np.ndarray) -> Columns:
        vectors = Ragged.of_bytes(chunk["vector"], np.float16).values.reshape(
            len(chunk), -1
        )
        labels = chunk["sign"].to_numpy()
        pair_weights = [
            fit_linear_svm(vectors[start:end], labels[start:end])
            for start, end in pairwise(offsets)
        ]
        return chunk["contest"].take(offsets[:-1]), [
            weights.astype("f4").tobytes() for weights in pair_weights
        ]

    training_df = (
        _sample_examples(labelled, counts, max_examples)
        .select(
            "rank",
            "vector",
            F.inline(_build_pair_assignments(group_pairs, max_examples)[F.col("lang")]),
        )
        .where(F.col("rank") <= F.col("quota"))
        .withColumn("order", F.xxhash64("sign", "vector"))
    )
    weights_df = map_groups(
        training_df,
        ["contest"],
        "order",
        train_classifiers,
        "contest int, weights binary",
    )
    classifiers = {
        group_pairs[pair_index]: np.frombuffer(weights, "f4")
        for pair_index, weights in weights_df.collect()
    }
    return LanguageModel(observed_families, classifiers)


def _sample_examples(
    labelled: DataFrame, counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` texts per language and return their ``vector`` and ``rank``."""
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    lang_row_count = F.from_json(F.lit(json.dumps(counts)), "map<string, bigint>")[
        F.col("lang")
    ]
    # Pre-sample with some headroom, so that few texts are vectorized and shuffled.
    sampled = labelled.where(sample_key * lang_row_count < 1.2 * max_examples + 30)

    def vectorize_chunk(chunk: Chunk) -> Columns:
        vectors = ngram_vectors(chunk["text"]).astype(np.float16)
        return chunk["lang"], chunk["draw"], [vector.tobytes() for vector in vectors]

    input_df = sampled.select("lang", sample_key.alias("draw"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    vectors = map_chunks(
        input_df, vectorize_chunk, "lang string, draw double, vector binary"
    )
    return vectors.withColumn("rank", rank).where(F.col("rank") <= max_examples)


def _build_pair_assignments(group_pairs: list[GroupPair], max_examples: int) -> Column:
    """Map each language to its group pairs, with its class label and sample quota in each."""
    assignments = defaultdict(list)
    for pair_index, pair in enumerate(group_pairs):
        for label, group in zip((1, -1), pair):
            for language in group:
                quota = max(max_examples // len(group), 1)
                assignments[language].append(
                    {"contest": pair_index, "sign": label, "quota": quota}
                )
    schema = "map<string, array<struct<contest: int, sign: int, quota: int>>>"
    return F.from_json(F.lit(json.dumps(assignments)), schema)
