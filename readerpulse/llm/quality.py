"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a linear
model whose normal equations can be summed across partitions. Training therefore uses every
labelled row while collecting only one fixed-size matrix to the driver.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.documents import aggregate_binary_labels, select_texts
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import Chunk, Columns, map_chunks, sum_matrices
from readerpulse.llm.words import (
    WHITESPACE,
    normalize_texts,
    build_normalization_table,
    hash_words,
)
from readerpulse.operators.joins import join_lookup
from readerpulse.sources.workspace import materialize

# Character classes whose relative frequency is computed for each text.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_\t",
    "symbols": "#$%&*+<=>@^~{}[]",
}
WORD_STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "stutters",
)
STATISTICS = (*CHARACTER_CLASSES, *WORD_STATISTICS)
CALIBRATION_BINS = 1000

_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE)
_BYTE_TO_CLASS = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1)
        if chr(code) in chars
    )
    for code in range(256)
)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text ``STATISTICS``, which are all 0 for empty text."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_chunks(
        select_texts(docs),
        lambda chunk: (chunk["doc_id"], *_compute_statistics(chunk["text"])),
        schema,
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    class_ids = normalize_texts(texts, _BYTE_TO_CLASS)
    class_ratios = class_ids.counts(len(CHARACTER_CLASSES) + 1).T[1:] / np.maximum(
        class_ids.sizes, 1
    )
    words, lengths = hash_words(normalize_texts(texts, _NORMALIZATION_TABLE))
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.offsets] = False
    word_counts = np.maximum(words.sizes, 1)
    return [
        *class_ratios,
        np.log1p(words.sizes),
        np.log1p(words.holding(lengths).sums() / word_counts),
        words.holding(lengths <= 3).sums() / word_counts,
        words.distinct().sizes / word_counts,
        words.holding(repeats_previous[:-1]).sums() / word_counts,
    ]


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant bias feature."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, num_features: int, bandwidth: float
    ) -> "FourierMap":
        """Sample a feature map with per-statistic kernel widths of ``bandwidth * stddevs``."""
        rng = np.random.default_rng(0)
        frequencies = rng.normal(size=(len(stddevs), num_features)) / (
            bandwidth * stddevs[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, chunk: Chunk) -> np.ndarray:
        statistics = np.column_stack([chunk[name].to_numpy() for name in STATISTICS])
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(chunk))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on Fourier features, with a calibration curve.

    The curve maps ridge ``scores`` to the probabilities in ``chances``.
    """

    features: FourierMap
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the calibrated probability of label 1."""

        def score_chunk(chunk: Chunk) -> Columns:
            ridge_scores = self.features(chunk) @ self.weights
            return chunk["doc_id"], np.interp(
                ridge_scores, self.scores, self.chances
            ).clip(0, 1)

        return map_chunks(statistics, score_chunk, "doc_id long, score double")


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 6.0,
    reg_param: float = 0.05,
) -> QualityModel:
    """Fit a model on all rows of ``statistics`` that have a ``label`` of 0 or 1 in ``labels``.

    Conflicting labels are averaged. With no labels, every score is 0.5. Calibration uses
    leave-one-out scores, which have a closed form for ridge regression, so it avoids in-sample
    bias without needing a holdout set.
    """
    stddevs = statistics.agg(*map(F.stddev_pop, STATISTICS)).first()
    stddevs = np.array([round(stddev or 0, 9) or 1 for stddev in stddevs], float)
    feature_map = FourierMap.draw(stddevs, num_features, bandwidth)
    train_df = materialize(
        join_lookup(statistics, aggregate_binary_labels(labels), "doc_id", "inner")
    )

    def compute_normal_equations(chunk: Chunk) -> np.ndarray:
        design = feature_map(chunk)
        return design.T @ np.column_stack([design, chunk["label"].to_numpy()])

    sums = sum_matrices(
        train_df, compute_normal_equations, (num_features + 1, num_features + 2)
    )
    # Invert by eigendecomposition: threaded LU hangs after a fork in some OpenBLAS builds.
    inverse = np.linalg.pinv(
        sums[:, :-1] + reg_param * np.eye(num_features + 1), hermitian=True
    )
    weights = inverse @ sums[:, -1]

    def score_leave_one_out(chunk: Chunk) -> Columns:
        design = feature_map(chunk)
        label = chunk["label"].to_numpy()
        leverage = (design @ inverse * design).sum(axis=1)
        return ((design @ weights - leverage * label) / (1 - leverage)).clip(
            0, 1
        ), label

    bins = (
        map_chunks(train_df, score_leave_one_out, "score double, label double")
        .groupBy(F.round(F.col("score") * CALIBRATION_BINS) / CALIBRATION_BINS)
        .agg(F.sum("label"), F.count("*"))
    )
    calibration_curve = fit_isotonic_curve(sorted(bins.collect()) or [(0.0, 0.5, 1)])
    return QualityModel(feature_map, weights, *calibration_curve)


def fit_isotonic_curve(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to sorted (score, positives, count) bins.

    Uses the pool adjacent violators algorithm. Returns the scores and their non-decreasing
    probabilities.
    """
    pools: list[np.ndarray] = []
    for _, positives, count in bins:
        pool = np.array([positives, count, 1], float)
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positives, count, pool_sizes = np.array(pools).T
    return np.array([score for score, *_ in bins]), np.repeat(
        positives / count, pool_sizes.astype(int)
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``labels`` and return a ``score`` for every row, scanning the texts once."""
    statistics = materialize(document_statistics(docs))
    return fit_quality(statistics, labels).score(statistics)
