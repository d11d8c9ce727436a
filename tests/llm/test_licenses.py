import random
import re

import pytest

from readerpulse.llm import jobs
from readerpulse.llm.license_terms import Terms, evaluate_expression
from readerpulse.llm.licenses import scan_licenses
from tests.llm.corpus import ASCII_LOWERCASE_TABLE, EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "expression, terms",
    [
        ("MIT OR GPL-3.0-only", Terms.PERMISSIVE),
        ("MIT AND GPL-2.0+", Terms.COPYLEFT),
        ("MIT OR Apache-2.0 AND GPL-3.0", Terms.PERMISSIVE),
        ("(MIT OR Apache-2.0) AND GPL-3.0", Terms.COPYLEFT),
        (
            "CC0-1.0 AND GPL-2.0-or-later WITH Classpath-exception-2.0",
            Terms.WEAK_COPYLEFT,
        ),
        ("LicenseRef-Made-Up and MIT", Terms.UNKNOWN),
        ("BSD-3-Clause */ AND GPL-3.0", Terms.PERMISSIVE),
        ("MIT\nAND GPL-3.0", Terms.PERMISSIVE),
        pytest.param("(" * 5000 + "MIT" + ")" * 5000, Terms.PERMISSIVE, id="deep"),
    ],
)
def test_expressions_respect_precedence_and_parentheses(expression, terms):
    assert evaluate_expression(expression).terms is terms


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "(MIT", "AND MIT", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression)


def test_scan_prefers_spdx_tags_and_longest_phrase_match(spark):
    cases = {
        "é // SPDX-License-Identifier: MIT OR GPL-2.0\nGNU GPL": (
            ["gpl", "mit"],
            "permissive",
            1.0,
        ),
        "Released under the GNU Lesser General\nPublic Licence.": (
            ["lgpl"],
            "weak_copyleft",
            0.9,
        ),
        "All rights reserved. CC BY-NC 4.0": (
            ["cc-by-nc", "proprietary"],
            "restricted",
            0.6,
        ),
        "All rights reserved.": (["proprietary"], "proprietary", 0.6),
        "SPDX-License-Identifier: (MIT": ([], "unknown", 0.6),
        "submit licenses": ([], None, 0.0),
    }
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(cases))))
    expected = [(doc_id, *case) for doc_id, case in enumerate(cases.values())]
    assert (
        collect_sorted_rows(result_df, "doc_id", "labels", "terms", "score") == expected
    )


def test_license_findings_match_brute_force_search(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "MIT",
        "mit ",
        "License",
        " license ",
        "apache",
        "General Public",
        "lesser ",
        *" -_\né\xa0",
    ]
    rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(300)] + EDGE_CASE_ROWS
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
        labels_by_position = {
            position: label
            for phrase, label in jobs.BASE_PHRASES.items()
            for position in range(len(words))
            if words[position : position + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(labels_by_position),
                *position_bounds,
                ",".join(sorted({*labels_by_position.values()})),
            )
        )
    result_df = jobs.license_findings(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("labels", "score", "terms")), expected
    )
    for base_labels, labels in collect_sorted_rows(
        result_df.where("n_base > 0"), "base_labels", "labels"
    ):
        assert set(base_labels.split(",")) <= set(labels.split(","))
