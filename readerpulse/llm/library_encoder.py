"""Encoding with any ``tokenizers`` file whose tokens don't span words."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from readerpulse.llm.bpe import UNICODE_TO_BYTE, parse_merge_rules
from readerpulse.llm.merge_tree import MergeRules
from readerpulse.llm.pieces import PieceEncoder
from readerpulse.llm.ragged import Ragged

# Latin-1 and basic Cyrillic letters, which are precomposed and have a single lowercase form.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_PROBE_WORDS = ["The", " Unheard", " Größe", " Émigré", " Слово", string.ascii_letters]


class LibraryEncoder:
    """Produces the same token ids as the ``tokenizers`` library, at a fraction of the cost.

    Only uncached words are tokenized. If probe words show that the tokenizer is a lowercasing
    byte-level BPE with an end-of-word suffix, plain alphabetic words take a fast path that
    applies the merge trees directly.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        use_fast_path = not any(
            token.strip().isalpha() for token in added_tokens
        ) and self._load(tokenizer_json)
        self.encode = PieceEncoder(
            self._either_way if use_fast_path else self._by_library, added_tokens
        ).encode

    def _load(self, tokenizer_json: str) -> bool:
        model = json.loads(tokenizer_json)["model"]
        suffix = model.get("end_of_word_suffix")
        if not suffix or model.get("continuing_subword_prefix"):
            return False
        alphabet = [
            chr(code) for code in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        ids = [
            [model["vocab"].get(char + ending, -1) for char in alphabet]
            for ending in ("", suffix)
        ]
        self._inner_ids, self._final_ids = np.array(ids, np.int32)
        self._merges = MergeRules(parse_merge_rules(model))
        probe_results = self._by_merging(pa.array(_PROBE_WORDS)), self._by_library(
            _PROBE_WORDS
        )
        return np.min(ids) >= 0 and np.array_equal(
            *(result.values for result in probe_results)
        )

    def _either_way(self, pieces: list[str]) -> Ragged:
        piece_array = pa.array(pieces, pa.large_string())
        is_plain = pc.match_substring_regex(piece_array, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        fallback_ids = self._by_library(piece_array.filter(~is_plain).to_pylist())
        ids = self._by_merging(piece_array.filter(is_plain)).followed_by(fallback_ids)
        return ids.take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _by_merging(self, words: pa.Array) -> Ragged:
        word_bytes = Ragged.of_bytes(pc.utf8_lower(pc.ascii_ltrim(words, " ")))
        symbols = self._inner_ids[word_bytes.values]
        last_indices = word_bytes.offsets[1:] - 1
        symbols[last_indices] = self._final_ids[word_bytes.values[last_indices]]
        return self._merges.apply(word_bytes.holding(symbols))

    def _by_library(self, pieces: list[str]) -> Ragged:
        ids_per_piece = [
            self._tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in pieces
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_piece), np.int32)
        return Ragged.of_sizes(ids, list(map(len, ids_per_piece)))
