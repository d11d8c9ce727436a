"""A toxicity classifier: logistic regression on hashed word n-grams and skip-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013), whose L1 term leaves nearly all weights at zero. Only non-zero weights are stored, keyed by
64-bit hash, so the model is small and long non-toxic texts don't pick up large weights through
hash collisions.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.columns import hash_salt, total
from readerpulse.llm.documents import aggregate_binary_labels, select_texts
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import (
    Chunk,
    Columns,
    WorkerSingleton,
    map_chunks,
    map_groups,
    split_chunks,
)
from readerpulse.llm.weak_labels import sigmoid
from readerpulse.llm.words import (
    NOT_ALPHANUMERIC,
    combine_hashes,
    normalize_texts,
    build_normalization_table,
    hash_spans,
    word_spans,
)
from readerpulse.sources.workspace import materialize

MAX_EXAMPLES = 50_000
MAX_WEIGHTS = 2**20
SHARD_BYTES = 12 * 2**20
# Distance between the words of a pair feature: 1 is a bigram, 2 skips a word.
WORD_PAIR_DISTANCES = (1, 2)
# Length of the prefix used as a word's stem feature, so that its inflections share a weight.
STEM_BYTES = 5

_NORMALIZATION_TABLE = build_normalization_table(NOT_ALPHANUMERIC)
_INTERCEPT_HASH = 0
_PREFILTER_SIZE = 2**22


def word_features(texts: pa.Array) -> Ragged:
    """Hash each text's words, stems, bigrams and skip-grams, ignoring case and punctuation."""
    normalized = normalize_texts(pc.utf8_lower(texts), _NORMALIZATION_TABLE)
    starts, lengths = word_spans(normalized)
    words = starts.holding(hash_spans(normalized, starts.values, lengths))
    words_remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(
        len(words.values)
    )
    features = [
        words.values,
        hash_spans(normalized, starts.values, np.minimum(lengths, STEM_BYTES)),
    ]
    for distance in WORD_PAIR_DISTANCES:
        pairs = combine_hashes(
            words.values + np.uint64(distance), np.roll(words.values, -distance)
        )
        # Pad with the unigram where a pair would run past the text; deduplication removes it later.
        features.append(np.where(words_remaining > distance, pairs, words.values))
    return Ragged(
        np.column_stack(features).ravel().view(np.int64), words.offsets * len(features)
    )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rate ``alpha / (beta + gradient norm)``.

    ``l1`` is the penalty per epoch, so more ``epochs`` don't weaken the regularization.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.1
    epochs: int = 10

    def learn(
        self, examples: Ragged, labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit weights to rows of distinct feature indices, where each feature has a fixed value."""
        z, norms = np.zeros((2, len(feature_values)))
        rng = np.random.default_rng(0)
        for epoch in range(1, self.epochs + 1):
            for row in rng.permutation(len(examples)):
                active = examples[row]
                active_z = z[active]
                active_norms = norms[active]
                x = feature_values[active]
                weights = self._weights(active_z, active_norms, epoch)
                gradient = (sigmoid(weights @ x) - labels[row]) * x
                norms[active] = new_norms = np.sqrt(active_norms**2 + gradient**2)
                z[active] = (
                    active_z
                    + gradient
                    - (new_norms - active_norms) / self.alpha * weights
                )
        return self._weights(z, norms, self.epochs)

    def _weights(self, z: np.ndarray, norms: np.ndarray, epoch: int) -> np.ndarray:
        excess = np.maximum(np.abs(z) - self.l1 * epoch, 0)
        return np.copysign(excess, -z) / ((self.beta + norms) / self.alpha + self.l2)


def _find_recurring_hashes(feature_chunks: list[Ragged]) -> np.ndarray:
    """Return the hashes found in more than one feature set, plus the intercept hash, sorted."""
    hashes = np.concatenate([chunk.values for chunk in feature_chunks])
    hashes.sort()
    is_repeat = hashes[1:] == hashes[:-1]
    is_repeat[1:] &= ~is_repeat[:-1]
    return np.union1d(hashes[1:][is_repeat], [_INTERCEPT_HASH])


def _encode_shard(shard: Chunk) -> tuple[np.ndarray, Ragged]:
    """Return a shard's recurring hashes and each text's indices into them, computed in chunks."""
    feature_chunks = [
        word_features(chunk["text"]).distinct() for chunk in split_chunks(shard)
    ]
    hashes = _find_recurring_hashes(feature_chunks)
    for i, features in enumerate(feature_chunks):
        indices = np.minimum(np.searchsorted(hashes, features.values), len(hashes) - 1)
        feature_chunks[i] = features.holding(indices).where(
            hashes[indices] == features.values
        )
    sizes = np.concatenate([chunk.sizes for chunk in feature_chunks])
    return hashes, Ragged.of_sizes(
        np.concatenate([chunk.values for chunk in feature_chunks]), sizes
    )


def fit_shard(shard: Chunk, optimizer: Ftrl) -> Columns:
    """Train on labelled texts and return the hashes and non-zero weights, including the intercept.

    Features seen in only one example are dropped, as they could only overfit. The rest are scaled
    by their naive Bayes log-count ratio (Wang and Manning, 2012), which downweights neutral words.
    """
    (hashes, examples), labels = _encode_shard(shard), shard["label"].to_numpy()
    counts = np.bincount(examples.values, minlength=len(hashes))
    toxic_counts = np.bincount(examples.values, labels[examples.rows], len(hashes))
    base_rate = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    scales = np.log(
        (toxic_counts / base_rate + 2) / ((counts - toxic_counts) / (1 - base_rate) + 2)
    )

    intercept_index = np.searchsorted(hashes, _INTERCEPT_HASH)
    scales[intercept_index] = max(np.abs(scales).max(), 1)
    feature_indices = np.insert(examples.values, examples.offsets[:-1], intercept_index)
    examples = Ragged.of_sizes(feature_indices, examples.sizes + 1)
    weights = optimizer.learn(examples, labels, scales) * scales
    return hashes[weights != 0], weights[weights != 0]


class ToxicityModel:
    """Sorted feature ``hashes`` and their ``weights``. Texts matching none get only the intercept."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        order = hashes.argsort()
        self.hashes = hashes[order]
        self.weights = weights[order]
        self._intercept = weights[hashes == _INTERCEPT_HASH].sum()
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[hashes & _PREFILTER_SIZE - 1] = True

    def chances(self, texts: pa.Array) -> np.ndarray:
        features = word_features(texts)
        candidates = features.where(
            self._sieve[features.values & _PREFILTER_SIZE - 1]
        ).distinct()
        indices = np.minimum(
            np.searchsorted(self.hashes, candidates.values), len(self.hashes) - 1
        )
        weights = np.where(
            self.hashes[indices] == candidates.values, self.weights[indices], 0
        )
        return sigmoid(self._intercept + candidates.holding(weights).sums(float))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic."""
        model = self._broadcast(docs)

        def score_chunk(chunk: Chunk) -> Columns:
            return chunk["doc_id"], model.get().chances(chunk["text"])

        return map_chunks(select_texts(docs), score_chunk, "doc_id long, score double")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows scoring below ``threshold``, or all rows if the model is empty. No shuffle."""
        if not len(self.hashes):
            return docs
        model = self._broadcast(docs)

        def filter_chunk(chunk: Chunk) -> Columns:
            texts = chunk["row"].field("text").cast(pa.large_string()).fill_null("")
            return chunk.filter(model.get().chances(texts) < threshold).columns

        rows = docs.select(F.struct("*").alias("row"))
        return map_chunks(rows, filter_chunk, rows.schema.toDDL()).select("row.*")

    def _broadcast(self, docs: DataFrame) -> WorkerSingleton:
        params = (self.hashes, self.weights)
        return WorkerSingleton(
            docs.sparkSession, lambda args: ToxicityModel(*args), params
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    max_weights: int = MAX_WEIGHTS,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Fit a model to the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    A ``label`` is 0 or 1. Identical texts are deduplicated, and conflicting labels are averaged.
    Shards of about ``shard_bytes`` of text are trained in parallel and their weights averaged.
    The model keeps the top ``max_weights`` by magnitude. Without labels, every score is 0.5.
    """
    sampled_labels = (
        aggregate_binary_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.avg("label").alias("label")))
    num_shards = (
        1 + examples.agg(total(F.octet_length("text"))).first()[0] // shard_bytes
    )

    def fit_shards(chunk: Chunk, offsets: np.ndarray) -> Columns:
        fits = [
            fit_shard(chunk[start:end], optimizer) for start, end in pairwise(offsets)
        ]
        return [np.concatenate(column) for column in zip(*fits)]

    sharded = examples.withColumns(
        {"shard": hash_salt(num_shards, "text"), "draw": F.xxhash64("text")}
    )
    top_weights = (
        map_groups(sharded, ["shard"], "draw", fit_shards, "hash long, weight double")
        .groupBy("hash")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .orderBy(F.abs("weight").desc(), "hash")
        .limit(max_weights)
        .toArrow()
    )
    return ToxicityModel(
        top_weights["hash"].to_numpy(), top_weights["weight"].to_numpy()
    )
