import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from readerpulse.llm.jobs import JOBS
from readerpulse.sources.folders import Folder
from readerpulse.sources.stored import StoredTable
from readerpulse.sources.workspace import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import stopped_at

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_metadata = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in rows
    ]
    make_documents_df(spark, rows_with_metadata, EXTRA_COLUMNS_DDL).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The toxic term and the email address are synthetic.
    rng = random.Random(1)
    clean = {i: generate_text(rng, 120) for i in range(200)}
    toxic = {i: f"{generate_text(rng, 120)} turnip" for i in range(200, 240)}
    injected = {
        300: clean[0].upper(),
        301: mutate_text(rng, clean[1], 1),
        302: "mail jo@example.org",
    }
    labels = [(i, 1, int(i in toxic)) for i in range(20, 230)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*(clean | toxic | injected).items(), *EDGE_CASE_ROWS], labels
    )

    docs_df = source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    removed_ids = []
    for _, stage in filter_stages:
        previous_df = docs_df
        docs_df = StoredTable(spark, None).replace(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        removed_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids.append([doc_id for (doc_id,) in collect_sorted_rows(removed_df)])
    assert removed_ids == [list(toxic), [0, 9001, 9005], [301], []]
    assert collect_sorted_rows(
        docs_df.exceptAll(source_df), "doc_id", "text", "n_chars"
    ) == [(302, "mail <EMAIL>", 12)]
    first_pieces_df = packing_stage(spark, docs_df, corpus_dir).where("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )


@pytest.fixture
def stage_calls(monkeypatch) -> list[str]:
    """Patch in three stub stages that append their names to the text, and return the call log."""
    calls = []

    def make_stub_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.withColumn("text", F.concat("text", F.lit(name)))

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(name) for name in "abc"]
    )
    return calls


def test_rerun_resumes_from_failed_stage(spark, tmp_path, stage_calls):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "-")], [])
    work_dir = str(tmp_path / "work")
    with stopped_at(Folder, "mark", call=2):
        corpus_pipeline.run(spark, corpus_dir, work_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, corpus_dir, work_dir), "text"
        ) == [("-abc",)]
    assert stage_calls == ["a", "b", "b", "c"]


def test_run_without_work_dir_cleans_up_intermediate_outputs(
    spark, tmp_path, stage_calls
):
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(1, "-")], [])
    )
    assert collect_sorted_rows(result_df, "text") == [("-abc",)]
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], [])


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
