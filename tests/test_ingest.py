import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from readerpulse.plans import ingest
from readerpulse.plans.ingest.events import (
    estimate_daily_volumes,
    deduplicate_and_repartition,
)
from readerpulse.sources import stored
from readerpulse.sources.stored import StoredTable
from readerpulse.sources.workspace import materialize
from tests.support.compare import assert_matches_definition, collect_sorted_rows
from tests.support.faults import list_data_files, stopped_at
from tests.support.tables import event, view

MONDAY = datetime(2022, 1, 3, 9)
TUESDAY = datetime(2022, 1, 4, 9)
CUTOFF = datetime(2022, 12, 1)


def test_accepted_events_are_deduplicated_and_stored_unchanged(spark, tables, tmp_path):
    valid_event = event(1, MONDAY, "/a", clicks=2, agent_id=" ")
    data_dir = tables(
        page_events=[
            valid_event,
            valid_event,
            event(2, MONDAY, agent_id="", source_app=None),
        ]
    )
    target = str(tmp_path / "events")
    quarantine = str(tmp_path / "rejects")
    ingest.page_events_load(spark, data_dir, target, quarantine)
    [stored_row] = spark.read.parquet(target).collect()
    assert stored_row.asDict(recursive=True) == valid_event | {"date": MONDAY.date()}
    assert collect_sorted_rows(
        spark.read.parquet(quarantine), "event_id", "status"
    ) == [(2, "no_agent_id")]


def test_load_overwrites_only_loaded_dates_in_target_and_quarantine(
    spark, tables, tmp_path
):
    target = str(tmp_path / "events")
    initial_events = [
        event(1, MONDAY),
        event(2, MONDAY, agent_id=None),
        event(3, TUESDAY, agent_id=None),
    ]
    ingest.page_events_load(spark, tables(page_events=initial_events), target)
    corrected_dir = tables(page_events=[event(3, TUESDAY, clicks=1)])
    assert collect_sorted_rows(
        ingest.page_events_load(spark, corrected_dir, target)
    ) == [
        (MONDAY.date(), "accepted", 1, 0),
        (MONDAY.date(), "no_agent_id", 1, 0),
        (TUESDAY.date(), "accepted", 1, 1),
    ]


@pytest.mark.parametrize("copies", [10, 50_000])
def test_high_volume_date_is_deduplicated_and_split_across_partitions(spark, copies):
    columns = {"event_id": F.least("id", F.lit(1999)), "date": F.lit(MONDAY.date())}
    events_df = materialize(spark.range(2000 + copies).withColumns(columns).drop("id"))
    repartitioned_df = deduplicate_and_repartition(
        events_df, estimate_daily_volumes(events_df), events_per_file=100
    )
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600


def test_upsert_is_independent_of_batch_boundaries_and_order(spark, odd_dir, tmp_path):
    loads = [(CUTOFF, None), (None, datetime(2022, 12, 20)), (None, None)]
    quarantine = str(tmp_path / "rejects")
    current_df = ingest.pageviews_upsert(spark, odd_dir, loads, quarantine=quarantine)
    assert_matches_definition(current_df, odd_dir, "pageviews_upsert")
    source_df = spark.read.parquet(f"{odd_dir}/pageviews.parquet")
    null_key_df = source_df.where("pageview_id IS NULL OR date IS NULL").distinct()
    assert collect_sorted_rows(spark.read.parquet(quarantine)) == collect_sorted_rows(
        null_key_df
    )


def test_upsert_recovers_from_interrupted_overwrite_without_data_loss(
    spark, tables, tmp_path
):
    target = str(tmp_path / "current")
    day, full_load = MONDAY.date(), [(None, None)]
    initial_dir = tables(pageviews=[view("kept", day, "1"), view("restated", day, "2")])
    updates_dir = tables(
        pageviews=[view("restated", day, "2", "Email", loaded_at=TUESDAY)]
    )
    ingest.pageviews_upsert(spark, initial_dir, full_load, target)

    def delete_week_partition(*_):
        shutil.rmtree(Path(target, "week_end=2022-01-09"))

    with stopped_at(stored, "_overwrite", first=delete_week_partition):
        ingest.pageviews_upsert(spark, updates_dir, full_load, target)
    current_df = ingest.pageviews_upsert(spark, updates_dir, full_load, target)
    channels = collect_sorted_rows(current_df, "pageview_id", "session_channel_2")
    assert channels == [("kept", "Direct"), ("restated", "Email")]


def test_late_refresh_rewrites_only_affected_weeks_and_is_idempotent(
    spark, tables, tmp_path
):
    unchanged_week = date(2022, 11, 6)
    affected_week = date(2022, 11, 13)
    views = [view("a", unchanged_week, "1"), view("b", affected_week, "1")]
    views += [view("c", affected_week, user, loaded_at=CUTOFF) for user in ("1", "2")]
    data_dir = tables(pageviews=views)
    target = str(tmp_path / "counts")
    ingest.weekly_users_late_refresh(spark, data_dir, [CUTOFF], target)
    unchanged_files = list_data_files(target, f"week_end={unchanged_week}")

    counts_df = ingest.weekly_users_late_refresh(spark, data_dir, [None], target)
    assert collect_sorted_rows(counts_df) == [
        (unchanged_week, "Direct", 1, 1, False),
        (affected_week, "Direct", 2, 1, True),
    ]
    assert list_data_files(target, f"week_end={unchanged_week}") == unchanged_files

    all_files = list_data_files(target)
    ingest.weekly_users_late_refresh(spark, data_dir, [CUTOFF, None], target)
    assert list_data_files(target) == all_files


def test_late_refresh_reruns_if_interrupted_before_recording_progress(
    spark, odd_dir, tmp_path
):
    target = str(tmp_path / "counts")
    with stopped_at(StoredTable, "append", call=2):
        ingest.weekly_users_late_refresh(spark, odd_dir, target=target)
    counts_df = ingest.weekly_users_late_refresh(spark, odd_dir, target=target)
    assert_matches_definition(counts_df, odd_dir, "weekly_users_late_refresh")


def test_week_with_only_late_data_has_null_published_count(spark, tables):
    data_dir = tables(
        pageviews=[view("a", date(2022, 11, 6), "1", None, loaded_at=CUTOFF)]
    )
    counts_df = ingest.weekly_users_late_refresh(spark, data_dir)
    assert collect_sorted_rows(counts_df) == [(date(2022, 11, 6), None, 1, None, True)]


def test_load_arriving_in_two_parts_is_fully_counted(spark, tables, tmp_path):
    unchanged_week = date(2022, 11, 6)
    affected_week = date(2022, 11, 13)
    target = str(tmp_path / "counts")
    views = [
        view("a", unchanged_week, "1"),
        view("b", affected_week, "1"),
        view("c", affected_week, "2"),
    ]
    for loaded_views in (views[:2], views):
        counts_df = ingest.weekly_users_late_refresh(
            spark, tables(pageviews=loaded_views), [None], target
        )
    assert collect_sorted_rows(counts_df) == [
        (unchanged_week, "Direct", 1, 1, False),
        (affected_week, "Direct", 2, 1, True),
    ]


def test_late_pageview_rewrites_only_its_week_partition(spark, tables, tmp_path):
    target = str(tmp_path / "current")
    monday = MONDAY.date()
    next_week_end = date(2022, 1, 16)
    initial_dir = tables(
        pageviews=[view("a", monday, "1"), view("b", next_week_end, "1")]
    )
    ingest.pageviews_upsert(spark, initial_dir, [(None, None)], target)
    files_before = list_data_files(target, f"week_end={next_week_end}")
    late_dir = tables(pageviews=[view("c", monday, "2")])
    assert ingest.pageviews_upsert(spark, late_dir, [(None, None)], target).count() == 3
    assert (
        files_before
        and list_data_files(target, f"week_end={next_week_end}") == files_before
    )
