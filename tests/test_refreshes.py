"""Tests for jobs that refresh persisted tables: overwrite scope and state after a failure."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from readerpulse.plans import ingest, scorecard, weekly
from readerpulse.plans.ingest import content_clicks
from readerpulse.plans.scorecard import release
from readerpulse.plans.weekly import usage
from readerpulse.sources.folders import Folder
from tests.support.compare import collect_sorted_rows
from tests.support.faults import list_data_files, stopped_at
from tests.support.odd_rows import fiscal_calendar
from tests.support.tables import entitlement, event, view, make_activity_row

MONDAY = datetime(2022, 1, 3, 9)
NEXT_MONDAY = datetime(2022, 1, 10, 9)
FIRST = view("view-1", MONDAY.date(), "1")
SECOND = view("view-2", NEXT_MONDAY.date(), "1")


@pytest.fixture
def break_rows(monkeypatch):
    """Return a helper that patches a function so one output column raises when evaluated."""

    def inject_column_error(module, function_name: str, column: str) -> None:
        original = getattr(module, function_name)
        error = F.raise_error("bad row").cast("long")
        monkeypatch.setattr(
            module,
            function_name,
            lambda *args: original(*args).withColumn(column, error),
        )

    return inject_column_error


def test_content_refresh_reads_and_overwrites_only_requested_dates(
    spark, tables, tmp_path, break_rows
):
    click_event = event(1, MONDAY, clicks=2)
    source = tables(
        page_events=[click_event, click_event, event(2, NEXT_MONDAY, ga_id="unlisted")],
        pageviews=[FIRST, FIRST, SECOND, view("untracked", MONDAY.date(), "1")],
        page_catalog=[{"ga_id": "RE1", "page_type": "Review"}],
    )
    target = str(tmp_path / "clicks")
    date_ranges = [(MONDAY.date(), MONDAY.date())]
    next_monday_row = (NEXT_MONDAY.date(), "Direct", "Other", "Other", 1, 0, 0)
    assert collect_sorted_rows(
        ingest.content_ctr_refresh(spark, source, [(None, None)], target)
    ) == [
        (MONDAY.date(), "Direct", "Review", "Core Review", 1, 1, 2),
        next_monday_row,
    ]

    # Corrupt the partitions outside the date range so the refresh fails if it reads them.
    other_event_files = list_data_files(f"{target}_events", "date=2022-01-10")
    other_pageview_files = list_data_files(f"{target}_pageviews", "week_end=2022-01-16")
    assert other_event_files and other_pageview_files
    for file in other_event_files | other_pageview_files:
        file.write_text("not Parquet")
    relabelled_rows = [
        (MONDAY.date(), "Direct", "Blog", "Blog", 1, 1, 2),
        next_monday_row,
    ]
    options = {"load": False, "overrides": {"RE": "Blog"}}
    assert (
        collect_sorted_rows(
            ingest.content_ctr_refresh(spark, source, date_ranges, target, **options)
        )
        == relabelled_rows
    )

    break_rows(content_clicks, "content_clicks", "num_pv")
    with pytest.raises(Exception, match="bad row"):
        ingest.content_ctr_refresh(spark, source, date_ranges, target, load=False)
    assert (
        collect_sorted_rows(spark.read.parquet(target).drop("month_start"))
        == relabelled_rows
    )


def test_incomplete_or_failed_release_preserves_last_published_release(
    spark, tables, tmp_path, break_rows, monkeypatch
):
    days = [date(2022, month, 15) for month in (3, 4, 5)]
    ctr_fields = {
        "session_channel_1": "Search",
        "content_type_1": "Review",
        "num_pclicks": 1,
    }
    snapshot_fields = {
        "financial_entitlement": "Guide",
        "subscriber_type": "Guide_Only",
    }
    source = tables(
        fiscal_calendar=fiscal_calendar(),
        pageviews=[
            view(f"{day}-{n}", day, "1") for day in days for n in range(day.month)
        ],
        reader_activity=[make_activity_row("1", day, "registered") for day in days],
        page_ctr=[ctr_fields | {"date": day, "num_pv": 10} for day in days],
        page_earnings=[
            {"date": day, "affiliate_earnings": Decimal(5), "product_clicks": clicks}
            for day, clicks in zip(days, (1, 0, 1))
        ],
        subscriber_snapshots=[
            snapshot_fields | {"snapshot_date": day, "subscriber_accounts": 9}
            for day in days
        ],
    )
    target = str(tmp_path / "live")
    run_dates = april, may, june = [date(2022, month, 4) for month in (4, 5, 6)]
    assert collect_sorted_rows(
        scorecard.scorecard_release_gate(spark, source, run_dates, target)
    ) == [
        (april, "published", 0, april, 2, 6),
        (may, "held", 1, april, 2, 6),
        (june, "published", 0, june, 2, 10),
    ]
    break_rows(release, "scorecard", "pv")
    with pytest.raises(Exception, match="bad row"):
        scorecard.scorecard_release_gate(spark, source, [april], target)
    assert (
        collect_sorted_rows(spark.read.parquet(target), "month_year", "pv")
        == [(date(2022, 5, 1), 5)] * 2
    )

    monkeypatch.undo()
    with stopped_at(Folder, "move_to"):
        scorecard.scorecard_release_gate(spark, source, [april], target)
    release_log_df = scorecard.scorecard_release_gate(spark, source, [may], target)
    assert collect_sorted_rows(release_log_df.where("status = 'held'")) == [
        (may, "held", 1, april, 2, 6)
    ]


def test_weekly_usage_overwrites_one_partition_and_runs_only_on_mondays(
    spark, tables, break_rows
):
    offsite_view = view("news-1", MONDAY.date(), "1")
    late_entitlement = entitlement(
        view("news-2", MONDAY.date(), "1"), ingested=NEXT_MONDAY.date()
    )
    entitlements = [
        *map(entitlement, (FIRST, FIRST, offsite_view, SECOND)),
        late_entitlement,
    ]
    source = tables(
        entitlements=[row | {"subscription_id": 7} for row in entitlements],
        pageviews=[FIRST, FIRST | {"user_id": "2"}],
    )

    def run_weekly_usage(data_dir: str, day: int) -> list[tuple]:
        run_dates = [date(2022, 1, day)]
        return collect_sorted_rows(
            weekly.subscription_weekly_usage(spark, data_dir, run_dates, None, "usage")
        )

    assert run_weekly_usage(source, 11) == [] and not spark.catalog.tableExists("usage")
    first_week_row = (date(2022, 1, 9), 7, "Guide Only", 2, 1, 1, 2)
    assert run_weekly_usage(source, 10) == [first_week_row]
    files = spark.table("usage").inputFiles()
    assert {Path(file).parent.name for file in files} == {"week_end=2022-01-09"}
    assert run_weekly_usage(source, 17) == [
        first_week_row,
        (date(2022, 1, 16), 7, "Guide Only", 1, 0, 0, 0),
    ]
    assert run_weekly_usage(tables(), 17) == [first_week_row]

    break_rows(usage, "weekly_usage", "onsite_pv")
    with pytest.raises(Exception, match="bad row"):
        run_weekly_usage(source, 10)
    assert spark.table("usage").inputFiles() == files
