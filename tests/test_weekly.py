from datetime import date, timedelta
from operator import itemgetter

import pytest

from readerpulse.plans import weekly
from readerpulse.plans.weekly import trend_bands
from readerpulse.plans.weekly.history import SEGMENT_KEY
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)
from tests.support.faults import list_data_files, stopped_at
from tests.support.tables import entitlement, status, view

RUN_DATE = date(2022, 12, 26)
OVERALL_SEGMENT_FILTER = (
    "user_type = 'All User Types' AND session_channel_2 = 'All Channels'"
)


def get_past_sunday(weeks_ago: int) -> date:
    return RUN_DATE - timedelta(1 + 7 * weeks_ago)


def make_weekly_pageviews(weeks_ago: int, users: int) -> list[dict]:
    return [
        view(f"{weeks_ago}-{user}", get_past_sunday(weeks_ago), str(user))
        for user in range(users)
    ]


def test_week_over_week_comparison_skips_weeks_without_data(spark, tables):
    views = (
        make_weekly_pageviews(2, users=10)
        + make_weekly_pageviews(0, users=15)
        + make_weekly_pageviews(13, users=3)
    )
    source = tables(pageviews=views, user_types=[status(row) for row in views])
    latest_week_df = weekly.weekly_active_users_report(spark, source).where(
        f"{OVERALL_SEGMENT_FILTER} AND row_end = 2"
    )
    common_values = (
        get_past_sunday(0),
        "All User Types",
        "All Channels",
        15,
        10,
        -10,
        2,
        0.5,
        5,
    )
    assert collect_sorted_rows(latest_week_df) == [
        (*common_values, get_past_sunday(2), 1, 10),
        (*common_values, get_past_sunday(0), 2, 15),
    ]


def test_null_user_type_is_counted_only_in_totals(spark, tables):
    user_segments = [
        ("1", "A", "X"),
        ("1", "A", "Y"),
        ("2", "B", "X"),
        ("3", None, "X"),
    ]
    views = [
        view(f"v{n}", get_past_sunday(0), user, channel)
        for n, (user, _, channel) in enumerate(user_segments)
    ]
    statuses = [
        status(row, user_type) for row, (_, user_type, _) in zip(views, user_segments)
    ]
    report_df = weekly.weekly_active_users_report(
        spark, tables(pageviews=views, user_types=statuses)
    )
    assert collect_sorted_rows(report_df, *SEGMENT_KEY, "sub_count") == [
        ("A", "All Channels", 1),
        ("A", "X", 1),
        ("A", "Y", 1),
        ("All User Types", "All Channels", 3),
        ("All User Types", "X", 3),
        ("All User Types", "Y", 1),
        ("B", "All Channels", 1),
        ("B", "X", 1),
    ]


def test_unmatched_statuses_have_null_week_unless_own_dates_is_set(spark, tables):
    views = make_weekly_pageviews(0, users=3)
    source = tables(pageviews=views[:1], user_types=[status(row) for row in views])

    def collect_overall_counts(**options):
        report_df = weekly.weekly_active_users_report(spark, source, **options)
        weekly_totals_df = report_df.where(
            f"{OVERALL_SEGMENT_FILTER} AND row_num = row_end"
        )
        return collect_sorted_rows(
            weekly_totals_df, "week_end", "sub_count", "last_wk_sub_count"
        )

    assert collect_overall_counts() == [(None, 2, None), (get_past_sunday(0), 1, 2)]
    assert collect_overall_counts(own_dates=True) == [(get_past_sunday(0), 3, None)]


def test_status_joins_pageview_of_any_date_unless_limited_by_match_days(spark, tables):
    [old_view] = make_weekly_pageviews(20, users=1)
    source = tables(
        pageviews=[old_view],
        user_types=[status(old_view) | {"date": get_past_sunday(0)}],
    )
    for match_days, expected_week in [
        (None, get_past_sunday(20)),
        (60, get_past_sunday(20)),
        (1, None),
    ]:
        report_df = weekly.weekly_active_users_report(
            spark, source, match_days=match_days
        )
        assert collect_sorted_rows(
            report_df.where(OVERALL_SEGMENT_FILTER), "week_end"
        ) == [(expected_week,)]


@pytest.mark.parametrize("days_later", range(1, 7))
def test_non_monday_run_returns_no_rows_and_skips_write(
    spark, odd_dir, tmp_path, days_later
):
    run_date = RUN_DATE + timedelta(days_later)
    target = tmp_path / "history"
    assert weekly.weekly_active_users_report(spark, odd_dir, run_date).isEmpty()
    assert weekly.subscriber_wau_report(spark, odd_dir, run_date, str(target)).isEmpty()
    assert not target.exists()


@pytest.mark.parametrize("source", ["large_sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "estimated, exact",
    [
        (weekly.weekly_active_users_report, weekly.weekly_active_users_exact),
        (weekly.subscriber_wau_report, weekly.subscriber_wau_exact),
    ],
)
def test_approximate_counts_are_within_tolerance_and_consistent(
    spark, request, source, estimated, exact
):
    def collect_rows_by_key(job):
        rows = job(spark, request.getfixturevalue(source)).collect()
        return {
            itemgetter(*SEGMENT_KEY, "row_end", "row_num")(row): row for row in rows
        }

    estimated_rows = collect_rows_by_key(estimated)
    exact_rows = collect_rows_by_key(exact)
    assert estimated_rows.keys() == exact_rows.keys() and estimated_rows
    for key, row in estimated_rows.items():
        assert row.moving_sub_count == pytest.approx(
            exact_rows[key].moving_sub_count, rel=0.02, abs=1
        )
        if row.row_num == row.row_end:
            assert row.sub_count == row.moving_sub_count
        if row.row_num == row.row_end - 1:
            assert row.last_wk_change == row.sub_count - row.moving_sub_count


def test_late_entitlement_changes_later_history_but_not_its_published_week(
    spark, tables
):
    views = make_weekly_pageviews(1, users=2) + make_weekly_pageviews(0, users=1)
    entitlements = [
        entitlement(views[0]),
        entitlement(views[1], get_past_sunday(0)),
        entitlement(views[2]),
    ]
    source = tables(pageviews=views, entitlements=entitlements)
    for bands_df in (
        weekly.weekly_trends_refresh(
            spark, source, [RUN_DATE, RUN_DATE - timedelta(7)]
        ),
        weekly.weekly_trends_backfill(spark, source),
    ):
        counts = collect_sorted_rows(
            bands_df.where(OVERALL_SEGMENT_FILTER),
            "week_end",
            "sub_count",
            "last_wk_sub_count",
        )
        assert set(counts) == {
            (get_past_sunday(1), 1, None),
            (get_past_sunday(0), 1, 2),
        }


def test_trend_bands_are_computed_from_stored_history(
    spark, odd_dir, empty_dir, tmp_path
):
    history_path = str(tmp_path / "history")
    with pytest.raises(FileNotFoundError):
        weekly.subscriber_trend_bands(spark, odd_dir, history=history_path)
    weekly.subscriber_wau_report(spark, odd_dir, target=history_path, exact=True)
    bands_df = weekly.subscriber_trend_bands(spark, empty_dir, history=history_path)
    assert_matches_definition(bands_df, odd_dir, "subscriber_trend_bands")


def test_segment_with_full_history_has_thirteen_band_rows_unless_collapsed(
    spark, tables
):
    views = [
        row
        for weeks_ago in range(15)
        for row in make_weekly_pageviews(weeks_ago, users=7)
    ]
    source = tables(pageviews=views, entitlements=[entitlement(row) for row in views])
    for collapse, expected_count in [(False, 13), (True, 1)]:
        bands_df = weekly.subscriber_trend_bands(
            spark, source, collapse=collapse
        ).where(OVERALL_SEGMENT_FILTER)
        assert (
            collect_sorted_rows(bands_df, "iqr", "past_90_movement")
            == [(0, "Outlier +")] * expected_count
        )


def test_trend_bands_exclude_weeks_before_first_year(spark, odd_dir):
    run_date = date(2021, 12, 27)
    assert weekly.subscriber_trend_bands(spark, odd_dir, run_date).isEmpty()
    assert not weekly.subscriber_trend_bands(
        spark, odd_dir, run_date, first_year=2021
    ).isEmpty()


def test_refresh_recovers_from_interruption_between_writes(spark, odd_dir, tmp_path):
    history_path = str(tmp_path / "history")
    bands_path = str(tmp_path / "bands")
    mondays = [RUN_DATE - timedelta(weeks=weeks) for weeks in range(3)]
    with stopped_at(trend_bands, "store_trend_bands", call=2):
        weekly.weekly_trends_refresh(spark, odd_dir, mondays, history_path, bands_path)
    first_week_files = list_data_files(bands_path)
    bands_df = weekly.weekly_trends_refresh(
        spark, odd_dir, mondays[1:], history_path, bands_path
    )
    assert_matches_definition(bands_df, odd_dir, "weekly_trends_refresh")
    assert first_week_files and first_week_files < list_data_files(bands_path)


def test_backfill_overwrites_only_weeks_in_range(spark, odd_dir, empty_dir, tmp_path):
    target = str(tmp_path / "bands")
    rows_before = collect_sorted_rows(
        weekly.weekly_trends_backfill(
            spark, odd_dir, get_past_sunday(3), get_past_sunday(0), target
        )
    )
    backfill_df = weekly.weekly_trends_backfill(
        spark, empty_dir, get_past_sunday(2), get_past_sunday(1), target
    )
    rows_after = collect_sorted_rows(spark.read.parquet(target), *backfill_df.columns)
    assert_same_rows(
        rows_after,
        [
            row
            for row in rows_before
            if row[0] in (get_past_sunday(3), get_past_sunday(0))
        ],
    )
