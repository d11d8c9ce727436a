"""Homomorphic fingerprints of the multiset of a document's paragraphs.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo
2^16 in each lane (Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997).
Fingerprints therefore ignore paragraph order and can be updated from the changed paragraphs alone.

The first lanes are uniformly distributed, making collisions negligible. The rest hold +1 or -1
and form a random projection that approximately preserves cosine similarity. A paragraph is a
non-empty run of text between line feeds, so null, empty or newline-only text has a zero fingerprint.
"""

from collections.abc import Sequence
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.documents import doc_id, text_or_empty, select_texts
from readerpulse.llm.ragged import Ragged
from readerpulse.llm.tasks import Chunk, Columns, map_chunks

LANE_DTYPE = np.dtype("<u2")
UNIFORM_LANES, SIGN_LANES = 64, 192
NUM_LANES = UNIFORM_LANES + SIGN_LANES
_PARAGRAPH_BATCH_SIZE = 2**14


def compute_fingerprints(
    docs: DataFrame, version_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and binary ``fingerprint``.

    ``version_cols`` lists additional text columns to compare with ``text``. Each column ``NAME``
    is returned along with ``NAME_fingerprint`` and the similarity ``near_NAME``: 1 if the
    fingerprints are equal, otherwise the estimated cosine similarity of the paragraph counts,
    accurate to about 0.15.
    """

    def fingerprint_chunk(chunk: Chunk) -> Columns:
        text_sums = _sum_paragraph_vectors(chunk["text"])
        columns = [*chunk.columns, _serialize_fingerprints(text_sums)]
        for name in version_cols:
            version_sums = _sum_paragraph_vectors(chunk[name])
            columns += [
                _serialize_fingerprints(version_sums),
                _estimate_similarity(text_sums, version_sums),
            ]
        return columns

    fields = [
        "doc_id long, text string",
        *(f"`{name}` string" for name in version_cols),
        "fingerprint binary",
        *(
            f"`{name}_fingerprint` binary, `near_{name}` double"
            for name in version_cols
        ),
    ]
    texts = select_texts(
        docs, *(text_or_empty(name).alias(name) for name in version_cols)
    )
    return map_chunks(texts, fingerprint_chunk, ", ".join(fields))


def apply_edits(edits: DataFrame) -> DataFrame:
    """Update each ``doc_id``'s ``fingerprint`` with its ``inserted`` and ``deleted`` paragraphs.

    Unchanged paragraphs aren't needed. A null fingerprint or edit is treated as no paragraphs.
    Deleting an absent paragraph gives it a negative count, which a later insert cancels.
    """

    def update_chunk(chunk: Chunk) -> Columns:
        previous = Ragged.of_bytes(chunk["fingerprint"], LANE_DTYPE).values.reshape(
            len(chunk), NUM_LANES
        )
        return chunk["doc_id"], _serialize_fingerprints(
            previous
            + _sum_paragraph_vectors(chunk["inserted"])
            - _sum_paragraph_vectors(chunk["deleted"])
        )

    input_df = edits.select(
        doc_id(),
        F.coalesce("fingerprint", F.lit(bytes(NUM_LANES * LANE_DTYPE.itemsize))).alias(
            "fingerprint"
        ),
        *(text_or_empty(name).alias(name) for name in ("inserted", "deleted")),
    )
    return map_chunks(input_df, update_chunk, "doc_id long, fingerprint binary")


def _paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    uniform_bytes = UNIFORM_LANES * LANE_DTYPE.itemsize
    digest_size = uniform_bytes + SIGN_LANES // 8
    hashes = b"".join(
        [shake_128(paragraph).digest(digest_size) for paragraph in paragraphs]
    )
    hash_bytes = np.frombuffer(hashes, np.uint8).reshape(-1, digest_size)
    signs = (
        2 * np.unpackbits(hash_bytes[:, uniform_bytes:], axis=1).astype(LANE_DTYPE) - 1
    )
    return np.hstack([hash_bytes[:, :uniform_bytes].view(LANE_DTYPE), signs])


def _sum_paragraph_vectors(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    is_nonempty = pc.greater(pc.binary_length(lines.flatten()), 0)
    paragraphs = lines.flatten().filter(is_nonempty)
    row_indices = lines.value_parent_indices().filter(is_nonempty).to_numpy()
    sums = np.zeros((len(texts), NUM_LANES), LANE_DTYPE)
    for start in range(0, len(row_indices), _PARAGRAPH_BATCH_SIZE):
        batch = slice(start, start + _PARAGRAPH_BATCH_SIZE)
        counts = np.bincount(row_indices[batch], minlength=len(texts))
        vectors = Ragged.of_sizes(
            _paragraph_vectors(paragraphs[batch].to_pylist()), counts
        )
        for row in np.flatnonzero(counts):
            sums[row] += vectors[row].sum(axis=0, dtype=LANE_DTYPE)
    return sums


def _serialize_fingerprints(sums: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in sums]


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_proj, right_proj = (
        sums[:, UNIFORM_LANES:].view("<i2").astype(float) for sums in (left, right)
    )
    norm_product = np.linalg.norm(left_proj, axis=1) * np.linalg.norm(
        right_proj, axis=1
    )
    cosine = (left_proj * right_proj).sum(axis=1) / np.maximum(norm_product, 1)
    return np.where(
        (left == right).all(axis=1), 1, np.clip(cosine, 0, 1 - 1 / SIGN_LANES)
    )
