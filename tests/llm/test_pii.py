"""All names, numbers, addresses and credentials in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest

from readerpulse.llm import jobs
from readerpulse.llm.pii import fit_span_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

MASKING_CASES = {
    "🙂 mail jo@example.org or 10.1.2.3.": "🙂 mail <EMAIL> or <IP>.",
    "Pay with 4111 1111 1111 1111 today": "Pay with <CARD> today",
    "+1 (212) 555-0147": "<PHONE>",
    "4111111111111111@example.org!": "<EMAIL>!",
    "call me at 212-555-0147 soon": "call me at <LOCAL_PHONE> soon",
    "SSN: 123-45-6789": "SSN: <NATIONAL_ID>",
    "to DE89 3704 0044 0532 0130 00 now": "to <IBAN> now",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
    "a cat lives at 12 Invented Street now": "a cat lives at <ADDRESS> now",
    "ask Dr. Zorblat Quux, Mr Foo Bar or Maria Nobody": "ask Dr. <PERSON>, Mr <PERSON> or <PERSON>",
}
PII_FREE_TEXTS = [
    "not 4111111111111112, 999.1.2.3 or +1 23",
    "order number 212.555.0147 and commit 0123456789abcdef0123456789abcdef",
    "from New York under the General Public License, version 2.0.",
    "DE00 3704 0044 0532 0130 00 and 000-45-6789",
]


def test_high_confidence_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"..@@+- (\n🙂é9a",
        "a@b.c",
        "1.2.3",
        "256",
        "007",
        "4111111111111111",
        "+49 30 123456",
    ]
    rows = [(i, "".join(rng.choices(parts, k=30))) for i in range(400)]
    rows += [
        (500, "a@b.c_d@e.f+g@h.i"),
        (501, "1 " * 30_000),
        (502, "a@b.c " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{pii_type}:{match.start()}:{match.end()}")
            for rule_index, (pii_type, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(4)
        ]
        serialized_spans = ",".join(serialized_span for *_, serialized_span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = jobs.personal_data_spans(spark, str(tmp_path))
    assert_same_rows(collect_sorted_rows(result_df.drop("spans")), expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_redacts_pii_without_false_positives(spark):
    texts = [*MASKING_CASES, *PII_FREE_TEXTS, "a" * 300_000 + "@", "7" * 300_000]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows)
    redacted_df = fit_span_classifier(docs_df).redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, MASKING_CASES.get(text, text)) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(redacted_df, "doc_id", "text"), expected)


def test_labeler_reliability_drops_when_other_labelers_disagree(spark):
    texts = ["order 4111 1111 1111 1111", "card 4111 1111 1111 1111"] * 100
    reliability = fit_span_classifier(
        make_documents_df(spark, list(enumerate(texts)))
    ).reliabilities["card"]
    assert reliability["counter_cue"] == pytest.approx(0.5)
    assert reliability["checksum"] > 0.98
