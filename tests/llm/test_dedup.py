import random
import re
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from readerpulse.llm import jaccard_join, jobs
from readerpulse.llm.documents import (
    KEY_TYPE,
    filter_kept_documents,
    row_key,
    prefilter_by_keys,
    join_documents_by_key,
)
from readerpulse.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from readerpulse.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_classes,
    similarity_components,
)
from readerpulse.operators import joins
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_ROWS,
    make_documents_df,
    mutate_text,
    generate_text,
)
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)


def find_duplicates_brute_force(
    rows: list[tuple], width: int, threshold: str
) -> list[tuple]:
    tokenized = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
        for _, text in rows
    ]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in permutations(enumerate(shingles), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    ]
    component_ids = [doc_id for doc_id, _ in rows]
    while active_edges := [
        (i, j) for i, j in edges if component_ids[j] < component_ids[i]
    ]:
        for i, j in active_edges:
            component_ids[i] = min(component_ids[i], component_ids[j])
    return [
        (
            doc_id,
            len(shingles[index]),
            component_ids[index],
            sum(i == index for i, _ in edges),
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


@pytest.mark.parametrize(
    "width, threshold, block_size", [(4, "0.85", 512), (2, "0.4", 16)]
)
def test_similarity_classes_match_brute_force(spark, width, threshold, block_size):
    rng = random.Random(width)
    base_text = generate_text(rng, 130)
    footer = generate_text(rng, 60)
    mutation_chain = [generate_text(rng, 200)]
    for _ in range(30):
        mutation_chain.append(mutate_text(rng, mutation_chain[-1], 3))
    prefix_words = [f"g{i}" for i in range(80)]
    texts = [
        *(mutate_text(rng, base_text, rng.randrange(4)) for _ in range(120)),
        *(f"{generate_text(rng, rng.randrange(40))} {footer}" for _ in range(60)),
        *(
            " ".join(prefix_words[:length])
            for length in (1, 2, 3, 4, 5, 19, 20, 23, 60, 66, 68, 75)
        ),
        *mutation_chain,
        "Only two",
        "only\tTWO ",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (9007, mutate_text(rng, EDGE_CASE_ROWS[-1][1], 50)),
    ]
    classes = similarity_classes(
        make_documents_df(spark, rows), width, float(threshold), block_size
    )
    actual = collect_sorted_rows(
        classes, "key.doc_id", "n_shingles", "component_id", "n_links"
    )
    assert_same_rows(actual, find_duplicates_brute_force(rows, width, threshold))


def test_components_include_edges_missed_by_initial_pass(spark):
    rng = random.Random(3)
    shared_prefix = generate_text(rng, 60)
    mutation_chain = [generate_text(rng, 60)]
    for _ in range(40):
        mutation_chain.append(mutate_text(rng, mutation_chain[-1], 3))
    base_texts = [f"{shared_prefix} {generate_text(rng, 16)}" for _ in range(3)]
    texts = [
        *mutation_chain,
        *(mutate_text(rng, text, rng.randrange(7)) for text in base_texts * 70),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    components = similarity_components(
        make_documents_df(spark, rows), 2, 0.8, block_size=4
    )
    actual = collect_sorted_rows(components, "key.doc_id", "n_shingles", "component_id")
    assert_same_rows(
        actual, [row[:3] for row in find_duplicates_brute_force(rows, 2, "0.8")]
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(1)
    cluster_size = 4000
    pair_counts = []
    text = generate_text(rng, 200)
    original_verify = jaccard_join._verified

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.agg(F.sum(F.size("partners"))).first()[0] or 0)
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    docs = make_documents_df(
        spark, [(doc_id, mutate_text(rng, text, 1)) for doc_id in range(cluster_size)]
    )
    assert collect_sorted_rows(
        similarity_components(docs).groupBy("component_id").count()
    ) == [(0, cluster_size)]
    assert cluster_size <= sum(pair_counts) < 100 * cluster_size


def test_duplicate_ids_do_not_fan_out_cell_assignments(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 100) for _ in range(200)]
    rows = [*enumerate(texts, 1), *((0, f"{text} more") for text in texts)]
    cells = jaccard_join._SimilaritySearch(make_documents_df(spark, rows), 5, 0.8).cells
    assert len(rows) <= cells.count() <= 2 * len(rows)


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    text = generate_text(random.Random(1), 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (2, f"{text} more"),
        (4, None),
        (5, ""),
    ]


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.near_duplicate_components])
def test_job_matches_its_definition(spark, sample_dir, job):
    assert_matches_definition(job(spark, sample_dir), sample_dir, job.__name__)


def test_exact_dedup_ignores_only_ascii_case_and_keeps_max_id(spark):
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (3, "É"),
        (4, "é"),
        (5, "ab "),
        (None, "AB"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [None, -(2**63), 2, 3, 4, 5, 9002, 9003, 9004, 9005, 9006]
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_index_persists_after_drop_table_and_reruns_are_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.admit(make_documents_df(spark, [(1, "old"), (2, "OLD")]))
    spark.sql(f"DROP TABLE {index.table}")
    next_batch = make_documents_df(spark, [(7, "Old"), (8, "new"), (9, "new")])
    for _ in range(2):
        reopened = DigestIndex(spark, str(tmp_path), buckets=5)
        actual = collect_sorted_rows(
            reopened.admit(next_batch), "key.doc_id", "keep_id", "group_size", "kept"
        )
        assert actual == [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
        assert (reopened.buckets, reopened.entries().count()) == (3, 2)


def test_bucketed_sort_merge_anti_join_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    index.admit(make_documents_df(spark, [(1, "old")]))
    unseen = index.unseen(spark.createDataFrame([(b"new",)], "digest binary"))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_join_by_key_shuffles_documents_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = spark.createDataFrame([((1, 2),)], f"key {KEY_TYPE}")
    joined = join_documents_by_key(make_documents_df(spark, [(1, "text")]), keys)
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_kept_documents_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    docs = make_documents_df(
        spark, [(doc_id, "text") for doc_id in [*range(200), 1, 1, 10, None]]
    )
    keep_flags = docs.select(
        row_key(), (~(F.col("doc_id") % 10).eqNullSafe(0)).alias("kept")
    )
    expected = [(None,), *((doc_id,) for doc_id in range(200) if doc_id % 10)]
    assert (
        collect_sorted_rows(filter_kept_documents(docs, keep_flags), "doc_id")
        == expected
    )


def test_prefilter_drops_unmatched_documents_before_shuffle(spark):
    docs = make_documents_df(spark, [(doc_id, "text") for doc_id in range(500)])
    keys = docs.where("doc_id < 3").select(row_key())
    assert collect_sorted_rows(prefilter_by_keys(docs, keys), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
