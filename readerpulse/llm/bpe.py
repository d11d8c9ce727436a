"""Byte-level BPE encoding and decoding, with a vocabulary in the ``tokenizers`` JSON format.

Each document's token ids are stored as one binary value of little-endian uint32 integers.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from readerpulse.llm.documents import doc_id, select_texts
from readerpulse.llm.merge_tree import MergeRules
from readerpulse.llm.pieces import PieceEncoder
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import Chunk, Columns, WorkerSingleton, map_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 5 * 2**20

# Vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE = [
    code for code in range(256) if chr(code).isprintable() and chr(code) != " "
]
_UNPRINTABLE = [code for code in range(256) if code not in _PRINTABLE]
UNICODE_TO_BYTE = {code: code for code in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 256)
)


def parse_merge_rules(model: dict) -> np.ndarray:
    vocab = model["vocab"]
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    rules = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return np.array(rules, np.int32).reshape(-1, 3)


def read_vocabulary(path: str) -> dict:
    """Load ``ByteCodec`` arguments from a file, rejecting anything but plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    extras = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    extras += [
        token[option]
        for token in added
        for option in ("lstrip", "rstrip", "single_word")
    ]
    signature = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if signature != ("BPE", "ByteLevel", True) or any(extras):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = model["vocab"]
    return {
        "tokens": {
            ids[token]: token.translate(UNICODE_TO_BYTE).encode("latin-1")
            for token in ids
        },
        "rules": parse_merge_rules(model),
        "added": {token["content"]: token["id"] for token in added},
    }


class ByteCodec:
    """Encodes and decodes one chunk of texts at a time.

    Only pre-tokenization is delegated to ``tokenizers``, so that its Unicode tables are used.
    """

    def __init__(
        self, tokens: dict[int, bytes], rules: np.ndarray, added: dict[str, int]
    ):
        byte_ids = {
            token[0]: token_id for token_id, token in tokens.items() if len(token) == 1
        }
        self._letter_ids = np.zeros(max(UNICODE_TO_BYTE) + 1 + len(added), np.int32)
        self._letter_ids[list(UNICODE_TO_BYTE)] = [
            *map(byte_ids.get, UNICODE_TO_BYTE.values())
        ]
        # Represent each added token as a unique one-character word so merges leave it unchanged.
        code_points = dict(
            zip(added, range(max(UNICODE_TO_BYTE) + 1, len(self._letter_ids)))
        )
        self._letter_ids[list(code_points.values())] = list(added.values())
        self._added_letters = {token: chr(code) for token, code in code_points.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._merges = MergeRules(rules)
        self._encoder = PieceEncoder(self._encode_pieces, added)
        id_to_bytes = tokens | {
            token_id: token.encode() for token, token_id in added.items()
        }
        id_range = range(max(id_to_bytes) + 2)
        self._bytes = Ragged.of_bytes(
            pa.array([id_to_bytes.get(i, b"") for i in id_range])
        )

    def encode(self, texts: pa.Array) -> Ragged:
        ids = self._encoder.encode(texts)
        return ids.holding(ids.values.astype(TOKEN_ID_DTYPE))

    def decode(self, ids: Ragged) -> list[str]:
        token_bytes = self._bytes.take(np.minimum(ids.values, len(self._bytes) - 1))
        return [
            str(text, "utf-8", "replace") for text in token_bytes.joined(ids.offsets)
        ]

    def _encode_pieces(self, pieces: list[str]) -> Ragged:
        words, offsets = [], [0]
        for piece in pieces:
            for part in self._added.split(piece):
                if part in self._added_letters:
                    words.append(self._added_letters[part])
                else:
                    words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
            offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = Ragged.of_sizes(self._letter_ids[code_points], list(map(len, words)))
        return self._merges.apply(symbols).joined(np.array(offsets))


class BytePairTokenizer:
    """Encodes and decodes DataFrames using a broadcast vocabulary loaded from ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._codec = WorkerSingleton(
            spark, lambda kwargs: ByteCodec(**kwargs), read_vocabulary(path)
        )

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Tokenize rows into ``doc_id``, ``n_tokens``, ``ids`` and optionally ``decoded`` text.

        No special tokens are inserted and there is no truncation or padding, so empty text has
        no ids. An added token that appears literally in the text is encoded as its own id.
        """
        codec = self._codec

        def encode_chunk(chunk: Chunk) -> Columns:
            ids = codec.get().encode(chunk["text"])
            texts = [codec.get().decode(ids)] if decoded else []
            return chunk["doc_id"], ids.sizes, ids.to_bytes(), *texts

        schema = "doc_id long, n_tokens long, ids binary" + (
            ", decoded string" if decoded else ""
        )
        return map_chunks(select_texts(docs), encode_chunk, schema, CHUNK_BYTES)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

        Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 bytes
        become replacement characters.
        """
        codec = self._codec

        def decode_chunk(chunk: Chunk) -> Columns:
            return chunk["doc_id"], codec.get().decode(
                Ragged.of_bytes(chunk["ids"], TOKEN_ID_DTYPE)
            )

        ids_df = encoded_df.select(doc_id(), F.coalesce("ids", F.lit(b"")).alias("ids"))
        return map_chunks(ids_df, decode_chunk, "doc_id long, text string")
