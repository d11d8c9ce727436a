import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from readerpulse.functions.periods import Period
from readerpulse.sources import stored
from readerpulse.sources.folders import Folder
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS, PAGEVIEWS, SchemaError
from readerpulse.sources.stored import StoredTable, save_in_catalog
from readerpulse.sources.workspace import make_scratch_path, get_shared_folder
from tests.support.compare import collect_sorted_rows
from tests.support.faults import list_data_files, stopped_at
from tests.support.tables import make_df, view

SCHEMA = "name string, amount bigint, day date"
MONDAY = date(2022, 1, 3)
TUESDAY = date(2022, 1, 4)


@pytest.fixture
def frame(spark):
    return lambda *rows: make_df(spark, list(rows), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = StoredTable(spark, tmp_path / "table", "day")
    table.replace(frame(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    return table


def add_one(rows):
    return rows.withColumn("amount", F.col("amount") + 1)


@pytest.mark.parametrize(
    "change, complaint",
    [
        ("* EXCEPT (agent_id)", "column agent_id is missing"),
        ("* EXCEPT (_pt), date(_pt) AS _pt", "column _pt is date, not timestamp_ntz"),
        ("* EXCEPT (url), struct(url.raw AS full) AS url", "column url.raw is missing"),
        (
            "* EXCEPT (interactions), "
            "array(struct(struct('m' AS name, struct(1 AS name) AS element) AS module)) "
            "AS interactions",
            "column interactions.module.element.name is int, not string",
        ),
    ],
)
def test_schema_error_names_table_and_column(
    spark, empty_dir, tmp_path, change, complaint
):
    events_df = Inputs(spark, empty_dir).read(PAGE_EVENTS)
    invalid_df = spark.sql(f"SELECT {change} FROM {{events}}", events=events_df)
    invalid_df.write.parquet(str(tmp_path / "page_events.parquet"))
    with pytest.raises(SchemaError, match=f"table page_events: {complaint}"):
        Inputs(spark, tmp_path).read(PAGE_EVENTS)


def test_partitioned_input_with_extra_columns_is_read_with_declared_schema(
    spark, tables, tmp_path
):
    source = tables(pageviews=[view("a", MONDAY, "1"), view("b", TUESDAY, "2")])
    extra_column_df = (
        Inputs(spark, source).read(PAGEVIEWS).withColumn("extra", F.lit(1))
    )
    extra_column_df.write.partitionBy("date").parquet(
        str(tmp_path / "pageviews.parquet")
    )
    tuesday_df = Inputs(spark, tmp_path).read(PAGEVIEWS, Period(TUESDAY, TUESDAY))
    assert tuesday_df.columns == PAGEVIEWS.schema.names
    assert collect_sorted_rows(tuesday_df, "pageview_id") == [("b",)]


def test_replace_overwrites_all_partitions_even_in_dynamic_mode(table, frame, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    assert collect_sorted_rows(table.replace(frame(("c", 3, None)))) == [("c", 3, None)]
    assert collect_sorted_rows(table.replace(frame())) == []


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path, frame):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not an output table"):
        StoredTable(spark, tmp_path).replace(frame())
    assert (tmp_path / "notes.txt").exists()


def test_replace_partitions_preserves_other_partitions(table, frame):
    monday_files = list_data_files(table.path, f"day={MONDAY}")
    table.replace_partitions(frame(("c", 3, TUESDAY)), [TUESDAY])
    assert collect_sorted_rows(table.read(SCHEMA)) == [
        ("a", 1, MONDAY),
        ("c", 3, TUESDAY),
    ]
    assert list_data_files(table.path, f"day={MONDAY}") == monday_files


def test_replace_partitions_clears_partition_on_empty_input(spark, table, frame):
    table.replace_partitions(frame(), [TUESDAY])
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [("a", 1, MONDAY)]


def test_append_ignores_uncommitted_files_from_aborted_write(table, frame):
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_202201030000_0001_m_000000"
    )
    frame(("lost", 9, MONDAY)).write.partitionBy("day").parquet(str(stale_task_dir))
    table.append(frame(("c", 3, MONDAY)))
    assert collect_sorted_rows(table.read(SCHEMA), "name") == [("a",), ("b",), ("c",)]


def test_upsert_can_move_a_row_between_partitions(table, frame):
    table.upsert(frame(("a", 5, TUESDAY)), ["name"], [MONDAY, TUESDAY])
    assert collect_sorted_rows(table.read(SCHEMA)) == [
        ("a", 5, TUESDAY),
        ("b", 2, TUESDAY),
    ]


def test_merge_is_idempotent_for_same_batch_id(table):
    for _ in range(2):
        table.merge(SCHEMA, [MONDAY], add_one, batch="first")
    assert collect_sorted_rows(table.read(SCHEMA), "name", "amount") == [
        ("a", 2),
        ("b", 2),
    ]
    assert len(list_data_files(table.path)) == 2


def test_interrupted_partition_swap_is_completed_by_next_merge(table):
    def delete_partition(*_):
        shutil.rmtree(Path(table.path, f"day={MONDAY}"))

    with stopped_at(stored, "_overwrite", first=delete_partition):
        table.merge(SCHEMA, [MONDAY], add_one, batch="first")
    table.merge(SCHEMA, [MONDAY], add_one, batch="first")
    table.merge(SCHEMA, [MONDAY], add_one, batch="second")
    table.merge(SCHEMA, [TUESDAY], add_one, batch="third")
    assert collect_sorted_rows(table.read(SCHEMA), "name", "amount") == [
        ("a", 3),
        ("b", 3),
    ]


def test_merge_with_failing_transform_leaves_table_unchanged(table):
    def failing_transform(rows):
        return rows.withColumn("amount", F.raise_error("bad row").cast("long"))

    with pytest.raises(Exception, match="bad row"):
        table.merge(SCHEMA, [MONDAY], failing_transform, batch="first")
    table.merge(SCHEMA, [MONDAY], add_one, batch="first")
    assert collect_sorted_rows(table.read(SCHEMA), "name", "amount") == [
        ("a", 2),
        ("b", 2),
    ]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example", "local-cluster[2,1,1]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_failed_replace_preserves_existing_table(table):
    failing_df = table.read(SCHEMA).withColumn(
        "amount", F.raise_error("bad row").cast("long")
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert collect_sorted_rows(
        table.replace(add_one(table.read(SCHEMA))), "amount"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("stop", [(stored, "_overwrite"), (Folder, "move_to", 2)])
def test_replace_interrupted_during_commit_can_be_resumed(table, frame, stop):
    rows = [("c", 3, MONDAY), ("d", 4, TUESDAY)]
    with stopped_at(*stop):
        table.replace(frame(*rows))
    table.finish_replacement(frame().schema)
    assert collect_sorted_rows(table.read(SCHEMA)) == rows


def test_interrupted_replace_does_not_overwrite_newer_data(table, frame):
    with stopped_at(Folder, "move_to", call=2):
        table.replace(frame(("c", 3, MONDAY), ("d", 4, TUESDAY)))
    table.replace(frame(("e", 5, None)))
    table.finish_replacement(frame().schema)
    assert collect_sorted_rows(table.read(SCHEMA)) == [("e", 5, None)]


def test_catalog_table_preserves_partitions_from_earlier_runs(spark, frame):
    for row in [("a", 1, MONDAY), ("b", 2, TUESDAY), ("c", 3, TUESDAY)]:
        save_in_catalog(frame(row), "runs", "day")
    assert collect_sorted_rows(spark.table("runs")) == [
        ("a", 1, MONDAY),
        ("c", 3, TUESDAY),
    ]
