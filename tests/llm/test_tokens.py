import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from readerpulse.llm import jobs
from readerpulse.llm.bpe import ByteCodec, BytePairTokenizer, read_vocabulary
from readerpulse.llm.documents import read_table
from readerpulse.llm.library_encoder import LibraryEncoder
from readerpulse.llm.packing import pack_documents, assemble_sequences
from readerpulse.llm.pieces import PieceEncoder, resolve_tokenizer_path
from readerpulse.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_sorted_rows


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate random texts from fragments that exercise tokenizer rule boundaries."""
    parts = [*"   \n\n\t\r\x0b\x1c\x85\xa0 　.,!?'<|1éΣİ日🙂́\x00", "'s", "'ll"]
    parts += ["the", "The", "aaaa", "2024", "<|endoftext|>", "<|startoftext|>"]
    rng = random.Random(count)
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def get_reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_codec_matches_reference_tokenizer_on_edge_cases():
    codec = ByteCodec(**read_vocabulary(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)))
    for texts in (
        generate_edge_case_texts(5000),
        ["ab" * 3000, " " * 3000, *generate_edge_case_texts(99)],
        [""],
    ):
        ids = codec.encode(pa.array(texts))
        assert [row.tolist() for row in ids] == get_reference_token_ids(
            jobs.BYTE_TOKENIZER, texts
        )
        assert codec.decode(ids) == texts


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.PACKING_TOKENIZER])
def test_encoder_fast_paths_match_reference_tokenizer(name):
    letters = "".join(map(chr, [*range(0x41, 0x180), *range(0x400, 0x460)]))
    texts = [
        *generate_edge_case_texts(2000),
        generate_text(random.Random(1), 20_000, letters),
    ]
    encoder = LibraryEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert [
        row.tolist() for row in encoder.encode(pa.array(texts))
    ] == get_reference_token_ids(name, texts)


def test_full_cache_evicts_pieces_without_changing_output():
    encode_counts = Counter()

    def encode_pieces(pieces: list[str]) -> Ragged:
        encode_counts.update(pieces)
        return Ragged.of_bytes(pa.array(pieces, pa.string()))

    encoder = PieceEncoder(encode_pieces, [], memory_bytes=200)
    text = " ".join(map(str, range(100)))
    for _ in range(3):
        assert encoder.encode(pa.array([text]))[0].tobytes() == text.encode()
    assert (encode_counts[" 1"], encode_counts[" 99"]) == (1, 3)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))


def test_round_trip_report_digests_match_reference_tokenizer(spark, sample_dir):
    rows = collect_sorted_rows(read_table(spark, sample_dir), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            rows, get_reference_token_ids(jobs.BYTE_TOKENIZER, [r[1] for r in rows])
        )
    ]
    assert collect_sorted_rows(jobs.token_round_trips(spark, sample_dir)) == expected


def test_edge_cases_round_trip_and_invalid_ids_decode_without_error(spark):
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        collect_sorted_rows(decoded_df),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    [[partial_char_id, *_]] = get_reference_token_ids(jobs.BYTE_TOKENIZER, ["日"])
    invalid_rows = [
        (1, None),
        (2, pack_token_ids([2**32 - 1])),
        (3, pack_token_ids([partial_char_id])),
    ]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(invalid_rows, "doc_id long, ids binary")
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, ""), (3, "�")]


def test_packing_fills_sequences_and_includes_each_token_exactly_once(spark):
    rows = [
        *enumerate(generate_edge_case_texts(3000)),
        *EDGE_CASE_ROWS,
        *[(5000, "one of many copies")] * 1500,
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        2,
        capacity=64,
    )
    actual, sequences = [], defaultdict(bytes)
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        if piece.start == 0:
            actual.append([piece.doc_id, piece.doc_tokens, b""])
        assert 4 * piece.start == len(actual[-1][2]) and 4 * piece.length == len(
            piece.ids
        )
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        actual[-1][2] += piece.ids
        sequences[piece.sequence_id] += piece.ids
    reference_ids = get_reference_token_ids(
        jobs.PACKING_TOKENIZER, [text for _, text in rows]
    )
    expected = [
        (row[0], len(ids) + 1, pack_token_ids([*ids, 2]))
        for row, ids in zip(rows, reference_ids)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert list(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in list(sequences.values())[:-1]} == {4 * 64}
    assert (
        dict(collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids"))
        == sequences
    )


def test_packing_clusters_documents_by_topic(spark):
    rng = random.Random(1)
    topics = [[generate_text(rng, 2) for _ in range(30)] for _ in range(8)]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=150)))
        for doc_id in range(400)
    ]
    pieces_df = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        2,
    )
    topic_order = [
        row[2] % 8
        for row in collect_sorted_rows(
            pieces_df.where("start = 0"), "sequence_id", "offset", "doc_id"
        )
    ]
    assert np.mean([left == right for left, right in pairwise(topic_order)]) > 0.75
