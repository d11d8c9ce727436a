"""Detect and redact PII using weak supervision. No Python runs on executors.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The
first pass counts each vote combination across the corpus, giving a table whose size is bounded by
the number of labelers. From it, expectation-maximisation estimates each labeler's reliability per
PII kind, and the resulting soft labels train the classifier applied in the second pass. Both
passes process each document within its own row, so text is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.llm.documents import doc_id, text_or_empty
from readerpulse.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    span_features,
    labeler_votes,
)
from readerpulse.llm.spans import (
    let,
    locate_matches,
    preceding_max_ends,
    replace_spans,
    split_on_matches,
)
from readerpulse.llm.weak_labels import aggregate_votes, fit_logistic


def candidates(text: Column) -> Column:
    """Return all candidate spans with their ``kind`` index, labeler votes and span features."""
    certain_kinds = [
        kind_index for kind_index, kind in enumerate(PII_KINDS) if kind.certain
    ]

    def match_patterns(has_digit: Column) -> Column:
        prefilters = (
            text.contains(kind.needs) if kind.needs else has_digit for kind in PII_KINDS
        )
        return F.array(
            *map(
                F.when,
                prefilters,
                (split_on_matches(text, kind.pattern) for kind in PII_KINDS),
            )
        )

    def build_candidates(parts: Column, kind_index: Column) -> Column:
        def to_candidate(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                kind_index.alias("kind"),
                match["end"].alias("end"),
                kind_index.isin(certain_kinds).alias("certain"),
                F.concat(labeler_votes(kind_index, match), span_features(match)).alias(
                    "evidence"
                ),
            )

        return F.when(
            parts.isNotNull(), F.transform(locate_matches(parts), to_candidate)
        ).otherwise(F.array())

    return F.flatten(
        F.transform(let(~text.rlike(r"^[^0-9]*\z"), match_patterns), build_candidates)
    )


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with per-kind labeler ``reliabilities`` and ``weights`` (evidence, then bias)."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def spans(self, text: Column) -> Column:
        """Return a text's PII spans (``kind``, ``start``, ``end``), sorted by start, then kind.

        Valid matches of ``certain`` kinds are always included. Other candidates are included if
        their PII probability exceeds 0.5 and they are not contained in an earlier span.
        """
        weights = F.from_json(
            F.lit(str(list(self.weights.values()))), "array<array<double>>"
        )
        kind_names = F.split(F.lit(" ".join(self.weights)), " ")

        def is_pii(candidate: Column) -> Column:
            evidence = F.array_append(candidate["evidence"], 1)
            terms = F.zip_with(
                weights[candidate["kind"]], evidence, lambda weight, x: weight * x
            )
            margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            is_valid = candidate["evidence"][LABELERS.index("checksum")] >= 0
            return F.when(candidate["certain"], is_valid).otherwise(margin > 0)

        def drop_nested_spans(sorted_spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    sorted_spans,
                    lambda span, i: span["certain"] | (span["end"] > max_ends[i]),
                )

            return let(preceding_max_ends(sorted_spans), filter_spans)

        return F.transform(
            let(F.sort_array(F.filter(candidates(text), is_pii)), drop_nested_spans),
            lambda span: F.struct(
                kind_names[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and PII ``spans``. Null or empty text has no spans."""
        return docs.select(doc_id(), self.spans(text_or_empty()).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with its kind, such as ``<EMAIL>``. Null text stays null."""

        def format_placeholder(span: Column) -> Column:
            return F.format_string("<%S>", span["kind"])

        redacted_text = replace_spans(
            F.col("text"), self.spans(text_or_empty()), format_placeholder
        )
        return docs.withColumn("text", redacted_text)


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier to the labeler votes on all candidates in ``docs``.

    A kind with no candidates is never predicted, unless it is a ``certain`` kind.
    """
    candidates_df = docs.select(F.inline_outer(candidates(text_or_empty())))
    evidence_counts = candidates_df.groupBy("kind", "evidence").count().collect()
    reliabilities, weights = {}, {}
    for kind_index, kind in enumerate(PII_KINDS):
        rows = sorted(
            [*evidence, 1, count]
            for index, evidence, count in evidence_counts
            if index == kind_index
        )
        table = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(SPAN_FEATURES) + 2
        )
        features, counts = table[:, :-1], table[:, -1]
        reliability, soft_labels = aggregate_votes(features[:, : len(LABELERS)], counts)
        reliabilities[kind.name] = dict(zip(LABELERS, reliability.tolist()))
        weights[kind.name] = fit_logistic(features, soft_labels, counts).tolist()
    return SpanClassifier(reliabilities, weights)
