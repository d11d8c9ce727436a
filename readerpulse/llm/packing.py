"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a few dimensions and mapped to a Hilbert key.
Documents are concatenated in key order and split at sequence boundaries, so only the final
sequence needs padding. Texts are tokenized once and their token ids are shuffled once.
"""

from itertools import accumulate
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readerpulse.llm.bpe import CHUNK_BYTES, TOKEN_ID_DTYPE
from readerpulse.llm.documents import select_texts
from readerpulse.llm.hilbert import hilbert_keys
from readerpulse.llm.library_encoder import LibraryEncoder
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.ranges import compute_range_bounds, long_array, range_index
from readerpulse.llm.tasks import Chunk, Columns, WorkerSingleton, map_chunks
from readerpulse.llm.words import mix64, hellinger_normalize
from readerpulse.sources.stored import StoredTable

HASHED_SIZE = 512
DIMENSIONS, BITS = 4, 8
# Duplicates share a Hilbert key. These bits break the tie so they can be split across ranges.
_TIEBREAK_BITS = 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens, returning one row per document piece.

    ``eos_id`` is appended to every document, so even an empty one has a token. Long documents
    span multiple sequences. Each piece has a ``doc_id``, ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens`` (the document's
    total token count), ``sequence_id`` and ``offset`` (token offset in the sequence). Duplicate
    rows are packed separately. Documents with the same Hilbert key are ordered by ``doc_id`` hash.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = 1 + max(
        eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    encoder = WorkerSingleton(docs.sparkSession, LibraryEncoder, tokenizer_json)
    encoded_df = _encode_documents(docs, encoder, eos_id, vocab_size)
    offsets_df = _with_token_offsets(
        StoredTable(docs.sparkSession, None).replace(encoded_df)
    )
    return _split_into_pieces(offsets_df, np.min_scalar_type(vocab_size - 1), capacity)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _encode_documents(
    docs: DataFrame, encoder: WorkerSingleton, eos_id: int, vocab_size: int
) -> DataFrame:
    """Compute each document's sort key (``place``) and token ids in the smallest dtype that fits."""
    token_buckets = (
        mix64(np.arange(vocab_size, dtype=np.uint64)) % HASHED_SIZE
    ).astype(np.uint16)
    projection = np.random.default_rng(0).normal(size=(HASHED_SIZE, DIMENSIONS))

    def encode_chunk(chunk: Chunk) -> Columns:
        ids = encoder.get().encode(chunk["text"])
        vectors = hellinger_normalize(
            ids.holding(token_buckets[ids.values]).counts(HASHED_SIZE)
        )
        cells = np.rint((1 + np.tanh(vectors @ projection)) / 2 * (2**BITS - 1))
        id_hashes = chunk["draw"].to_pandas()
        tiebreakers = (
            id_hashes + id_hashes.groupby(id_hashes).cumcount()
        ).to_numpy() % 2**_TIEBREAK_BITS
        compact_ids = ids.values.astype(np.min_scalar_type(vocab_size - 1))
        ids_with_eos = Ragged.of_sizes(
            np.insert(compact_ids, ids.offsets[1:], eos_id), ids.sizes + 1
        )
        sort_keys = hilbert_keys(cells, BITS) << _TIEBREAK_BITS | tiebreakers
        return chunk["doc_id"], sort_keys, ids_with_eos.sizes, ids_with_eos.to_bytes()

    texts = select_texts(docs, F.xxhash64("doc_id").alias("draw"))
    schema = "doc_id long, place long, doc_tokens long, ids binary"
    return map_chunks(texts, encode_chunk, schema, CHUNK_BYTES)


def _with_token_offsets(encoded_df: DataFrame) -> DataFrame:
    """Compute each document's global token offset (``before``) in Hilbert order."""
    bounds = compute_range_bounds(encoded_df, "place")
    bucketed_df = encoded_df.withColumn("range", range_index(F.col("place"), bounds))
    range_totals = dict(bucketed_df.groupBy("range").sum("doc_tokens").collect())
    range_offsets = [
        0,
        *accumulate(range_totals.get(index, 0) for index in range(len(bounds))),
    ]
    window = Window.partitionBy("range").orderBy("place", "doc_id", "ids")
    running_total = F.sum("doc_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    token_offset = (
        long_array(range_offsets)[F.col("range")] + running_total - F.col("doc_tokens")
    )
    return bucketed_df.select("doc_id", token_offset.alias("before"), "ids")


def _split_into_pieces(
    offsets_df: DataFrame, id_dtype: np.dtype, capacity: int
) -> DataFrame:
    def split_chunk(chunk: Chunk) -> Columns:
        ids = Ragged.of_bytes(chunk["ids"], id_dtype)
        doc_starts = chunk["before"].to_numpy()
        doc_ends = doc_starts + ids.sizes
        first_sequence = doc_starts // capacity
        doc_sequences = Ragged.of_ranges(
            first_sequence, (doc_ends - 1) // capacity - first_sequence + 1
        )
        rows = doc_sequences.rows
        sequence_ids = doc_sequences.values
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * capacity)
        lengths = (
            np.minimum(doc_ends[rows], (sequence_ids + 1) * capacity) - piece_starts
        )
        return (
            chunk["doc_id"].take(rows),
            piece_starts - doc_starts[rows],
            lengths,
            Ragged.of_sizes(ids.values.astype(TOKEN_ID_DTYPE), lengths).to_bytes(),
            ids.sizes[rows],
            sequence_ids,
            piece_starts % capacity,
        )

    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long"
    )
    return map_chunks(offsets_df, split_chunk, schema)
