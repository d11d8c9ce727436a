"""Word shingling and prefix filtering for set similarity joins."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import Chunk, Columns, map_chunks
from readerpulse.llm.words import (
    WHITESPACE,
    combine_hashes,
    normalize_texts,
    build_normalization_table,
    hash_words,
    mix64,
)

NUM_HASH_SLOTS = 2**22

# Tokens sort by estimated frequency (rarest first), then length (longest first), then hash.
_HASH_BITS, _LENGTH_BITS, _LEVEL_BITS = 54, 6, 4
_NORMALIZATION_TABLE = build_normalization_table(WHITESPACE)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted tokens, longest first.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words, lengths = hash_words(normalize_texts(texts, _NORMALIZATION_TABLE))
    # Pad each text with empty words so that shingles never cross into the next text.
    positions = np.arange(len(lengths)) + words.rows * (width - 1)
    padded_length = len(lengths) + len(words) * (width - 1)
    padded = np.zeros((2, padded_length + width), np.uint64)
    padded[0, positions], padded[1, positions] = words.values, lengths
    hashes, sizes = padded[:, :padded_length]
    for offset in range(1, width):
        hashes = combine_hashes(hashes, padded[0, offset : offset + padded_length])
        sizes = sizes + padded[1, offset : offset + padded_length]
    max_length = 2**_LENGTH_BITS - 1
    tokens = (max_length - np.minimum(sizes, max_length)) << _HASH_BITS | mix64(
        hashes
    ) >> 64 - _HASH_BITS
    shingle_counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return (
        Ragged.of_sizes(tokens, words.sizes + width - 1)
        .heads(shingle_counts)
        .distinct()
    )


def estimate_frequency_levels(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate a log-scale document frequency level for each of the ``NUM_HASH_SLOTS`` slots.

    All texts are scanned, but only tokens repeated within a chunk are shuffled, which detects
    boilerplate cheaply. The levels affect only the cost of a join, never its result.
    """

    def count_repeats(chunk: Chunk) -> Columns:
        tokens = np.sort(shingle_sets(chunk["text"], width).values)
        return np.unique(
            _hash_slots(tokens[1:][tokens[1:] == tokens[:-1]]), return_counts=True
        )

    repeats_df = map_chunks(
        texts, count_repeats, "slot int, repeats long", max_bytes=2**22
    )
    totals = (
        repeats_df.groupBy("slot")
        .agg(F.sum("repeats").cast("float").alias("repeats"))
        .toArrow()
    )
    repeats = np.zeros(NUM_HASH_SLOTS, np.float32)
    repeats[totals["slot"].to_numpy()] = totals["repeats"].to_numpy()
    levels = np.log2(1 + repeats / (1 + 2 * np.median(repeats)))
    return np.minimum(levels, 2**_LEVEL_BITS - 1).astype(np.uint8)


def select_prefix_tokens(
    sets: Ragged, levels: np.ndarray, threshold: Fraction
) -> Ragged:
    """Select each set's rarest tokens for prefix filtering at the similarity ``threshold``.

    The prefix has ``size - min_overlap + 1`` tokens. All sets use the same token ordering, so the
    prefixes of two similar sets both contain their first common token.
    """
    ranks = (
        levels[_hash_slots(sets.values)].astype(np.uint64) << 64 - _LEVEL_BITS
        | sets.values
    )
    min_overlap = -(-sets.sizes * threshold.numerator // threshold.denominator)
    return (
        sets.holding(ranks).sorted().heads(sets.sizes - min_overlap + (sets.sizes > 0))
    )


def intersection_sizes(sets: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets. ``pairs`` must be sorted by its first row."""
    overlaps = np.zeros(pairs.shape[1], np.int64)
    if not len(overlaps) or not len(sets.values):
        return overlaps
    distinct, codes = np.unique(sets.values, return_inverse=True)
    encoded_sets = sets.holding(codes)
    in_left_set = np.zeros(len(distinct), bool)
    left_rows, starts = np.unique(pairs[0], return_index=True)
    for left_row, start, end in zip(left_rows, starts, [*starts[1:], len(overlaps)]):
        right_sets = encoded_sets.take(pairs[1, start:end])
        in_left_set[encoded_sets[left_row]] = True
        overlaps[start:end] = right_sets.holding(in_left_set[right_sets.values]).sums()
        in_left_set[encoded_sets[left_row]] = False
    return overlaps


def _hash_slots(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & NUM_HASH_SLOTS - 1
