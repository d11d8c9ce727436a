import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from readerpulse.llm import jobs
from readerpulse.llm.documents import held_out, read_table
from readerpulse.llm.language import fit_languages
from readerpulse.llm.quality import score_quality
from readerpulse.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support.compare import assert_same_rows, collect_sorted_rows

EDGE_CASE_LABELS = [
    (None, 1),
    (9001, None),
    (9002, 0),
    (9005, 0),
    (9005, 1),
    (9006, 7),
    (123456, 1),
]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize(
    "job, column, least_recalls",
    [
        (jobs.quality_scores, "quality", (0.97, 0.99)),
        (jobs.toxicity_scores, "toxic", (0.99, 0.8)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_sample_dir, job, column, least_recalls
):
    labels = jobs.read_labels(spark, large_sample_dir, column)
    held_out = job(spark, large_sample_dir).where("held_out").join(labels, "doc_id")
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    recalls = collect_sorted_rows(held_out.groupBy("label").agg(F.avg(is_correct)))
    assert len(recalls) == 2
    assert all(recall >= least_recalls[label] for label, recall in recalls), recalls


@pytest.mark.parametrize(
    "job, column, fold",
    [(jobs.quality_scores, "quality", (3, 1)), (jobs.toxicity_scores, "toxic", (5, 0))],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, job, column, fold
):
    flipped = F.when(held_out(*fold), 1 - F.col(column)).otherwise(F.col(column))
    labels = read_table(spark, sample_dir, "labels").withColumn(column, flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, sample_dir).select("doc_id", "text").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        collect_sorted_rows(job(spark, str(tmp_path))),
        collect_sorted_rows(job(spark, sample_dir)),
    )


@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_scores_every_edge_case_row(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(spark, labels)
    for scored in (
        score_quality(docs, labels_df),
        fit_toxicity(docs, labels_df).score(docs),
    ):
        scores = [row.score for row in scored.collect()]
        assert len(scores) == len(EDGE_CASE_ROWS)
        assert all(0 <= score <= 1 if labels else score == 0.5 for score in scores)


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark):
    # A synthetic toxic phrase whose words are non-toxic in reverse order.
    rng = random.Random(1)
    phrases = ["turnip {} you", "You, {} TURNIP!"]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 30)} {phrases[doc_id % 2].format(doc_id)} {generate_text(rng, 30)}",
        )
        for doc_id in range(800)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(600)])
    model = fit_toxicity(docs, labels, shard_bytes=60_000)
    assert len(model.weights) < 200
    non_toxic = model.drop_toxic(docs.where("doc_id >= 600"))
    assert non_toxic.columns == docs.columns
    assert collect_sorted_rows(non_toxic, "doc_id") == [
        (doc_id,) for doc_id in range(600, 800, 2)
    ]


def test_held_out_language_accuracy_exceeds_threshold(spark, sample_dir):
    held_out = jobs.language_predictions(spark, sample_dir).where("held_out")
    pairs = collect_sorted_rows(
        held_out.join(read_table(spark, sample_dir), "doc_id"), "lang", "lang_pred"
    )
    assert np.mean([expected == predicted for expected, predicted in pairs]) > 0.98


def test_pairwise_language_classifiers_are_trained_only_within_families(spark):
    # Synthetic languages with real codes. Alphabets within a family differ by two letters.
    alphabets = {
        "en": "aeithw",
        "de": "aeitzk",
        "fr": "oulmqx",
        "es": "oulmñj",
        "xx": "бвгдеж",
    }
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 40, alphabets[lang]), lang)
        for doc_id, lang in enumerate([*alphabets] * 60)
    ]
    train_rows = [
        *rows[:250],
        (1000, "123 ?", "zz"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    model = fit_languages(
        make_documents_df(spark, train_rows, ", lang string"), max_examples=30
    )
    assert model.families == [("de", "en"), ("es", "fr"), ("xx",)]
    assert len(model.machines) == 3 + 2
    predictions = model.predict(
        make_documents_df(spark, [row[:2] for row in rows[250:]])
    )
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows[250:]
    ]

    edge_cases = model.predict(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 + 🙂")])
    ).collect()
    assert len(edge_cases) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in edge_cases
    )
    assert {row.doc_id for row in edge_cases if row.lang_pred == "und"} == {
        1,
        9001,
        9002,
        9003,
    }


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_predicts_constant_when_trained_on_zero_or_one_language(spark, lang, expected):
    docs = make_documents_df(spark, [(1, "some words", lang)], ", lang string")
    assert collect_sorted_rows(
        fit_languages(docs).predict(docs), "lang_pred", "score"
    ) == [expected]
