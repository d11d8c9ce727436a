import pytest

from readerpulse.llm.fingerprints import apply_edits, compute_fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import collect_sorted_rows


def fingerprints_of(spark, *texts: str | None) -> list[bytes]:
    rows = collect_sorted_rows(
        compute_fingerprints(make_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "fingerprint",
    )
    return [bytes(value) for _, value in rows]


def test_fingerprint_ignores_paragraph_order_but_not_content_or_duplicates(spark):
    original, shuffled, *others = fingerprints_of(
        spark, "a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "ab\nc", ""
    )
    assert original == shuffled
    assert len({original, *others}) == 4


def test_incremental_update_matches_full_recompute(spark):
    body = "\n".join(map(str, range(40_000)))
    before, after, single_paragraph = fingerprints_of(
        spark, f"old\n{body}", f"{body}\nnew\nnewer", "x"
    )
    edits_df = spark.createDataFrame(
        [
            (1, before, "new\nnewer", "old"),
            (2, None, "x", None),
            (3, single_paragraph, None, "x"),
        ],
        "doc_id long, fingerprint binary, inserted string, deleted string",
    )
    assert collect_sorted_rows(apply_edits(edits_df)) == [
        (1, after),
        (2, single_paragraph),
        (3, bytes(len(single_paragraph))),
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(f"paragraph {number}" for number in range(start, start + 100))

    rows = [
        (shift, make_paragraphs(0), make_paragraphs(shift))
        for shift in (0, 1, 25, 50, 75, 100)
    ]
    similarity_df = compute_fingerprints(
        make_documents_df(spark, rows, ", later string"), ["later"]
    )
    for shift, similarity in collect_sorted_rows(similarity_df, "doc_id", "near_later"):
        assert similarity == pytest.approx(1 - shift / 100, abs=0.15)
        assert (similarity == 1) == (shift == 0)


def test_only_null_and_empty_texts_have_the_zero_fingerprint(spark):
    actual = collect_sorted_rows(
        compute_fingerprints(make_documents_df(spark, EDGE_CASE_ROWS)),
        "doc_id",
        "fingerprint",
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [doc_id for doc_id, value in actual if not any(value)] == [9001, 9002]
