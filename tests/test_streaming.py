import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from readerpulse import streaming
from readerpulse.sources import stored
from readerpulse.streaming import audience
from tests.support.compare import assert_matches_definition, collect_sorted_rows
from tests.support.faults import list_data_files, stopped_at
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import entitlement, event, view, write_rows

# The distinct-count sketches are exact at this low user cardinality.
DEFINITIONS = {name: name for name in streaming.__all__} | {
    "stream_weekly_active_users": "exact_weekly_users_by_type"
}


class StreamHarness:
    """Provide source and target paths for a streaming job and write input files incrementally."""

    def __init__(self, base_dir: Path):
        self.source = str(base_dir / "source")
        self.target = str(base_dir / "target")
        self._files = 0

    def deliver(self, **tables: list[dict]) -> None:
        self._files += 1
        for name, rows in tables.items():
            staging_path = Path(self.source, f"{name}.parquet", ".unfinished")
            write_rows(staging_path, name, rows)
            staging_path.rename(staging_path.with_name(f"{self._files}.parquet"))

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
        commits_dir = Path(f"{self.target}_checkpoint", "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def feed(spark, tmp_path, settings) -> StreamHarness:
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(tmp_path)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_stream_handles_out_of_order_data_restarts_and_batch_replay(spark, feed, name):
    job = getattr(streaming, name)
    shuffled_tables = generate_edge_case_tables(seed=2)
    feed.deliver(fiscal_calendar=shuffled_tables.pop("fiscal_calendar"))
    batches = [
        {table: rows[offset::3] for table, rows in shuffled_tables.items()}
        for offset in range(3)
    ]
    feed.deliver(**batches[0])
    feed.deliver(**batches[1])
    job(spark, feed.source, feed.target, files_per_batch=1)
    feed.forget_last_commit()
    feed.deliver(**batches[2])
    result_df = job(spark, feed.source, feed.target, files_per_batch=1)
    assert_matches_definition(result_df, feed.source, DEFINITIONS[name])


def test_late_event_merges_visits_across_week_boundary_after_interrupted_write(
    spark, feed
):
    start = datetime(2022, 1, 30, 23, 20)
    gap = timedelta(minutes=30)
    old_event = event(0, datetime(2021, 6, 1))
    feed.deliver(page_events=[old_event, event(1, start), event(2, start + 2 * gap)])
    assert streaming.stream_agent_visits(spark, feed.source, feed.target).count() == 3
    old_files = list_data_files(feed.target, "end_week=2021-06-06")

    feed.deliver(page_events=[event(3, start + gap), event(1, start)])
    with stopped_at(stored, "_overwrite", call=2):
        streaming.stream_agent_visits(spark, feed.source, feed.target)
    assert collect_sorted_rows(
        streaming.stream_agent_visits(spark, feed.source, feed.target)
    ) == [
        ("agent", old_event["event_time"], old_event["event_time"], 1),
        ("agent", start, start + 2 * gap, 3),
    ]
    assert (
        old_files and list_data_files(feed.target, "end_week=2021-06-06") == old_files
    )


def test_pageview_arriving_a_year_late_updates_first_touch(spark, feed):
    pageview_dates = {
        "b": date(2022, 1, 5),
        "c": date(2022, 3, 5),
        "a": date(2021, 1, 5),
    }
    for pageview_id, day in pageview_dates.items():
        feed.deliver(pageviews=[view(pageview_id, day, "1", f"via {pageview_id}")])
        sessions_df = streaming.stream_session_first_touch(
            spark, feed.source, feed.target
        )
    assert collect_sorted_rows(sessions_df) == [
        ("1", 1, date(2021, 1, 5), "a", "via a", date(2022, 3, 5))
    ]


def test_subscriber_join_is_independent_of_arrival_order(spark, feed):
    first_view = view("a", date(2022, 1, 5), "1")
    second_view = view("b", date(2022, 1, 6), "1")
    feed.deliver(pageviews=[first_view], entitlements=[entitlement(second_view)])
    assert streaming.stream_subscriber_activity(
        spark, feed.source, feed.target
    ).isEmpty()
    feed.deliver(pageviews=[second_view], entitlements=[entitlement(first_view)])
    counts_df = streaming.stream_subscriber_activity(spark, feed.source, feed.target)
    assert collect_sorted_rows(counts_df) == [(date(2022, 1, 9), "Guide Only", 1, 2)]


def test_late_pageview_rewrites_only_affected_week_partition(spark, feed):
    dates_by_user = {"1": date(2022, 1, 5), "2": date(2022, 1, 12)}
    feed.deliver(
        pageviews=[
            view(f"view-{user}", day, user) for user, day in dates_by_user.items()
        ]
    )
    streaming.stream_session_first_touch(spark, feed.source, feed.target)
    other_week_files = list_data_files(feed.target, "last_week=2022-01-16")
    feed.deliver(pageviews=[view("late", date(2022, 1, 4), "1")])
    sessions_df = streaming.stream_session_first_touch(spark, feed.source, feed.target)
    assert collect_sorted_rows(sessions_df, "first_session_pv") == [
        ("late",),
        ("view-2",),
    ]
    assert (
        other_week_files
        and list_data_files(feed.target, "last_week=2022-01-16") == other_week_files
    )


def test_late_entitlement_looks_up_only_stored_rows_for_its_pageview(
    spark, feed, monkeypatch
):
    # The week of 31 January ends in February.
    views = [view(f"view-{n}", date(2022, 1, 31), "1") for n in range(50)]
    views.append(view("earlier", date(2022, 1, 5), "1"))
    feed.deliver(
        pageviews=views, entitlements=[entitlement(pageview) for pageview in views[1:]]
    )
    streaming.stream_subscriber_activity(spark, feed.source, feed.target)
    january_files = list_data_files(feed.target, "month_start=2022-01-01")

    match_counts = []
    original_lookup = audience._stored_matches

    def record_match_count(*args):
        matches_df = original_lookup(*args)
        match_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(audience, "_stored_matches", record_match_count)
    feed.deliver(entitlements=[entitlement(views[0])])
    counts_df = streaming.stream_subscriber_activity(spark, feed.source, feed.target)
    assert collect_sorted_rows(counts_df, "subscribers", "num_pv") == [(1, 1), (1, 50)]
    assert match_counts == [2, 1]
    assert (
        january_files
        and list_data_files(feed.target, "month_start=2022-01-01") == january_files
    )


def test_polling_stream_ingests_new_files_until_stopped(spark, feed):
    feed.deliver(page_events=[event(1, datetime(2022, 1, 5), clicks=1)])
    with ThreadPoolExecutor(1) as pool:
        job = streaming.stream_product_click_feed
        future = pool.submit(job, spark, feed.source, feed.target, poll_seconds=1)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            feed.deliver(page_events=[event(2, datetime(2022, 1, 5), clicks=1)])
            # Wait twice: a trigger that started before the file arrived may unblock the first call.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "event_id") == [(1,), (2,)]


def test_file_with_old_modification_time_is_still_ingested(spark, feed):
    feed.deliver(page_events=[event(1, datetime(2022, 1, 5), clicks=1)])
    streaming.stream_product_click_feed(spark, feed.source, feed.target)
    feed.deliver(page_events=[event(2, datetime(2022, 1, 5), clicks=1)])
    os.utime(Path(feed.source, "page_events.parquet", "2.parquet"), (1, 1))
    clicks_df = streaming.stream_product_click_feed(spark, feed.source, feed.target)
    assert collect_sorted_rows(clicks_df, "event_id") == [(1,), (2,)]


def test_existing_target_without_checkpoint_is_rejected(spark, feed, tmp_path):
    feed.deliver(page_events=[event(1, datetime(2022, 1, 5))])
    streaming.stream_hourly_product_clicks(spark, feed.source, feed.target)
    copied_target = str(shutil.copytree(feed.target, tmp_path / "copy"))
    with pytest.raises(FileNotFoundError, match="copy_checkpoint is missing"):
        streaming.stream_hourly_product_clicks(spark, feed.source, copied_target)


def test_run_without_new_files_writes_nothing_and_preserves_spark_session_state(
    spark, feed
):
    feed.deliver(page_events=[event(1, datetime(2022, 1, 5), clicks=1)])
    original_conf = spark.conf.getAll
    streaming.stream_hourly_product_clicks(spark, feed.source, feed.target)
    files = list_data_files(feed.target)
    assert (
        streaming.stream_hourly_product_clicks(spark, feed.source, feed.target).count()
        == 2
    )
    assert list_data_files(feed.target) == files
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_event_at_unix_epoch_does_not_rewrite_existing_visits(spark, feed):
    feed.deliver(
        page_events=[event(month, datetime(2022, month, 5)) for month in (1, 2)]
    )
    streaming.stream_agent_visits(spark, feed.source, feed.target)
    files = list_data_files(feed.target)
    feed.deliver(
        page_events=[event(9, datetime(2022, 3, 5), event_time=datetime(1970, 1, 1))]
    )
    assert streaming.stream_agent_visits(spark, feed.source, feed.target).count() == 3
    assert files < list_data_files(feed.target)
