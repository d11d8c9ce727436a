"""Vectorized tokenization and 64-bit hashing of words and n-grams over UTF-8 bytes."""

import string

import numpy as np
import pyarrow as pa

from readerpulse.llm.ragged import Ragged

SPACE = ord(" ")
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII and maps ``separators`` to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


def normalize_texts(texts: pa.Array, table: bytes) -> Ragged:
    raw = Ragged.of_bytes(texts)
    return raw.holding(np.frombuffer(raw.values.tobytes().translate(table), np.uint8))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return left * _GOLDEN_RATIO + right


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start offset in ``texts.values`` and the length of each run of non-space bytes."""
    in_word = np.concatenate([[False], texts.values != SPACE, [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[in_word[1:][boundaries]]
    ends = boundaries[in_word[boundaries]]
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def hash_spans(texts: Ragged, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of ``texts.values``, reading eight bytes at a time."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values) + 1, "<u8", padded, strides=(1,))
    blocks = Ragged.of_ranges(0, (lengths + 7) >> 3)
    span_ids = blocks.rows
    byte_offsets = 8 * blocks.values
    remaining = lengths[span_ids] - byte_offsets
    content = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return blocks.holding(
        mix64(combine_hashes(mix64(content), remaining.view(np.uint64)))
    ).sums(np.uint64)


def hash_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the hash and byte length of each word in each text."""
    starts, lengths = word_spans(texts)
    return starts.holding(hash_spans(texts, starts.values, lengths)), lengths


def hellinger_normalize(counts: np.ndarray) -> np.ndarray:
    """Normalize rows of counts to unit vectors. Square roots keep frequent items from dominating."""
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.divide(counts, totals, dtype=np.float32))
