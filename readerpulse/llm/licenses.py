"""Scan documents for licence notices and SPDX tags in a single Aho-Corasick pass.

Phrases match on whole words. Words are delimited by any non-alphanumeric ASCII character, and
matching is case-insensitive for ASCII letters only.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerpulse.llm.documents import select_texts
from readerpulse.llm.license_terms import LICENSES, Grant, Terms, evaluate_expression
from readerpulse.llm.tasks import Chunk, Columns, map_chunks
from readerpulse.llm.words import (
    NOT_ALPHANUMERIC,
    normalize_texts,
    build_normalization_table,
    word_spans,
)

SPDX_TAG = "spdx license identifier"
# A licence mentioned within GRANT_WINDOW words after one of these phrases is an explicit grant.
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "under the terms of",
)
GRANT_WINDOW = 8
# Confidence that the licence applies, by evidence type: SPDX tag, explicit grant or mention.
TAGGED, GRANTED, NAMED = 1.0, 0.9, 0.6

_NORMALIZATION_TABLE = build_normalization_table(NOT_ALPHANUMERIC)
_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<word: long, phrase: string>>, "
    "labels array<string>, terms string, score double"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences in each row, without a shuffle.

    ``matches`` lists every matched phrase with the index of its first ``word`` out of ``n_words``.
    ``labels`` holds the sorted licences from SPDX tags and from phrases not inside a longer match.
    ``terms`` is the most restrictive category among the tags, or among the phrases if there are no
    tags; "all rights reserved" counts only if no licence is named. A malformed tag has unknown
    terms. ``score`` is the confidence that the document declares its licence. If nothing is
    detected, ``score`` is 0 and ``terms`` is null.
    """
    scanner = _LicenseScanner()

    def scan_chunk(chunk: Chunk) -> Columns:
        findings = map(scanner.scan, chunk["text"].cast(pa.large_binary()).to_pylist())
        return chunk["doc_id"], *map(list, zip(*findings))

    return map_chunks(select_texts(docs), scan_chunk, _SCHEMA)


def _normalize_text(text: bytes) -> str:
    """Return the normalized words joined and padded with single spaces, one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


class _LicenseScanner:
    def __init__(self):
        phrase_to_label = {
            phrase: label
            for label, (_, phrases) in LICENSES.items()
            for phrase in phrases
        }
        british_variants = {
            phrase.replace("license", "licence"): label
            for phrase, label in phrase_to_label.items()
        }
        self._labels = phrase_to_label | british_variants
        self._automaton = ahocorasick.Automaton()
        for phrase in (*self._labels, *GRANT_PHRASES, SPDX_TAG):
            normalized = _normalize_text(phrase.encode())
            self._automaton.add_word(normalized, (normalized.count(" ") - 1, phrase))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        normalized = _normalize_text(text)
        spans, offset, word_count = [], 0, 0
        for end_offset, (length, phrase) in self._automaton.iter(normalized):
            word_count = word_count + normalized.count(" ", offset, end_offset)
            offset = end_offset
            spans.append((word_count - length, word_count, phrase))
        spans.sort(key=lambda span: (span[0], -span[1]))

        notice_labels, score = self._notices(spans)
        tags = _parse_spdx_tags(
            text, [end for _, end, phrase in spans if phrase == SPDX_TAG]
        )
        declared_terms = {tag.terms for tag in tags} or {
            LICENSES[label][0] for label in notice_labels
        }
        terms = (
            max(declared_terms - {Terms.PROPRIETARY} or declared_terms).name.lower()
            if declared_terms
            else None
        )
        labels = sorted(notice_labels.union(*(tag.labels for tag in tags)))
        matches = [(start, phrase) for start, _, phrase in spans]
        score = max([score, *(TAGGED if tag.labels else NAMED for tag in tags)])
        return normalized.count(" ") - 1, matches, labels, terms, score

    def _notices(self, spans: list[tuple[int, int, str]]) -> tuple[set[str], float]:
        labels = set()
        score = 0.0
        last_match_end = 0
        grant_window_end = -1
        for start, end, phrase in spans:
            if phrase in GRANT_PHRASES:
                grant_window_end = end + GRANT_WINDOW
            elif phrase in self._labels and end > last_match_end:
                labels.add(self._labels[phrase])
                score = max(score, GRANTED if start <= grant_window_end else NAMED)
                last_match_end = end
        return labels, score


def _parse_spdx_tags(text: bytes, word_ends: list[int]) -> list[Grant]:
    """Evaluate the expression after each SPDX tag, using the original text to keep punctuation."""
    if not word_ends:
        return []
    starts, lengths = word_spans(
        normalize_texts(pa.array([text]), _NORMALIZATION_TABLE)
    )
    tag_ends = (starts.values + lengths)[np.array(word_ends) - 1].tolist()
    decoded, grants = text.decode("latin-1"), []
    for end in tag_ends:
        if decoded.startswith(":", end):
            try:
                grants.append(evaluate_expression(decoded, end + 1))
            except ValueError:
                grants.append(Grant(frozenset(), Terms.UNKNOWN))
    return grants
