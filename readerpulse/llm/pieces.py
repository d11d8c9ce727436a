"""Encode texts word by word, caching token ids to avoid tokenizing repeated words."""

import os
import string
from collections.abc import Callable, Collection
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readerpulse.llm.ragged import Ragged
from readerpulse.llm.words import SPACE, WHITESPACE

CACHE_BYTES = 24 * 2**20
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = set(b".,;:!?")
_BLANK, _UNSURE, _SOLID, _LETTER, _STOP = range(5)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class PieceEncoder:
    """Splits texts into pieces at safe token boundaries and caches each piece's token ids.

    Texts are split before the last whitespace character preceding a word, and also after it
    unless it is a plain space. No split is made before a possible added token, since that affects
    how the preceding whitespace is tokenized. Texts are also split between a letter and a
    punctuation mark. The cache is bounded: when full, it evicts the most recently added pieces,
    which tend to be the rarest.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], Ragged],
        added_tokens: Collection[str],
        memory_bytes: int = CACHE_BYTES,
    ):
        ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added_tokens
        )
        byte_classes = np.full(256, _SOLID, np.uint8)
        byte_classes[list(string.ascii_letters.encode())] = _LETTER
        byte_classes[list(_PUNCTUATION - set("".join(added_tokens).encode()))] = _STOP
        byte_classes[list(ambiguous_bytes)], byte_classes[list(WHITESPACE)] = (
            _UNSURE,
            _BLANK,
        )
        self._kinds = byte_classes.tobytes()
        self._encode_pieces = encode_pieces
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = encode_pieces([])

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = Ragged.of_bytes(texts)
        boundaries = self._cuts(text_bytes)
        pieces = Ragged(text_bytes.values, boundaries).to_bytes().dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices.to_numpy())
        return ids.joined(np.searchsorted(boundaries, text_bytes.offsets))

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        classes = np.frombuffer(
            text_bytes.values.tobytes().translate(self._kinds), np.uint8
        )
        is_boundary = np.zeros(len(classes) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        gaps = np.flatnonzero(
            (classes[:-1] == _BLANK) & (classes[1:] >= _SOLID) & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
        is_boundary[gaps] = is_boundary[gaps[text_bytes.values[gaps] != SPACE] + 1] = (
            True
        )
        return np.flatnonzero(is_boundary)

    def _recall(self, distinct_pieces: pa.Array) -> Ragged:
        # It is cheaper to hash the few distinct pieces and probe with the larger cache.
        match_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        uncached_pieces = distinct_pieces.take(misses)
        words = (
            uncached_pieces.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        ids = self._ids.followed_by(self._encode_pieces(words))
        num_cached = len(pieces)
        while num_cached and pieces[:num_cached].nbytes > self._memory_bytes:
            num_cached = num_cached * 3 // 4
        self._pieces, self._ids = pieces[:num_cached], ids.between(0, num_cached)
        return ids.take(cache_indices)
