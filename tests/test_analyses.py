"""Example-based tests and invariant checks for the audience, revenue and quality jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from readerpulse.plans import audience, navigation, quality, revenue, weekly
from tests.support.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.tables import event, view, make_activity_row

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


def make_earnings_row(page_id: str, day: date, amount: int) -> dict:
    return {"ga_id": page_id, "date": day, "affiliate_earnings": Decimal(amount)}


def test_reader_churns_in_inactive_week_and_then_reactivates(spark, tables):
    sundays = [date(2021, 12, 19) + timedelta(weeks=week) for week in range(4)]
    data_dir = tables(pageviews=[view("v", sundays[week], "1") for week in (0, 1, 3)])
    assert collect_sorted_rows(audience.weekly_growth_accounting(spark, data_dir)) == [
        (sundays[0], 1, 1, 0, 0, 0),
        (sundays[1], 1, 0, 1, 0, 0),
        (sundays[2], 0, 0, 0, 0, 1),
        (sundays[3], 1, 0, 0, 1, 0),
    ]


def test_rolling_windows_span_exactly_7_and_28_days(spark, tables):
    data_dir = tables(
        reader_activity=[
            make_activity_row("1", JANUARY),
            make_activity_row("1", date(2022, 1, 30)),
        ]
    )
    daily_metrics = [
        row[1:]
        for row in collect_sorted_rows(audience.rolling_active_users(spark, data_dir))
    ]
    daily_active = (1, 1, 1, 1)
    weekly_active = (0, 1, 1, 0)
    monthly_active = (0, 0, 1, 0)
    inactive = (0, 0, 0, None)
    assert daily_metrics == [daily_active] + [weekly_active] * 6 + [
        monthly_active
    ] * 21 + [inactive, daily_active]


def test_page_transition_allows_gap_up_to_30_minutes_even_across_midnight(
    spark, tables
):
    start = datetime(2022, 1, 1, 23, 30)
    gap = timedelta(minutes=30)
    event_times = {
        "a": start,
        "b": start + gap,
        "c": start + 2 * gap + timedelta(microseconds=1),
    }
    events = [
        event(i, timestamp, ga_id=page_id)
        for i, (page_id, timestamp) in enumerate(event_times.items())
    ]
    transitions_df = navigation.page_transitions(spark, tables(page_events=events))
    assert collect_sorted_rows(transitions_df) == [("a", "b", 1, 1, 1)]


def test_previous_rank_can_be_outside_top_n_and_ties_break_by_id(spark, tables):
    amounts = {"a": 9, "b": 5, "c": 5, "d": -1}
    rows = [
        make_earnings_row(page_id, JANUARY, amount)
        for page_id, amount in amounts.items()
    ]
    data_dir = tables(page_earnings=[*rows, make_earnings_row("c", FEBRUARY, 0)])
    assert collect_sorted_rows(
        revenue.top_earning_pages(spark, data_dir, places=1)
    ) == [
        (JANUARY, 1, "a", 9, 0.5, None),
        (FEBRUARY, 1, "c", 0, None, 3),
    ]


def test_volume_check_flags_missing_day_but_not_moderate_drop(spark, tables):
    days = [JANUARY + timedelta(offset) for offset in range(30)]
    volumes = dict.fromkeys(days, 100) | {days[20]: 0, days[22]: 60}
    activity = [
        make_activity_row("1", day)
        for day, row_count in volumes.items()
        for _ in range(row_count)
    ]
    low_volume_df = quality.daily_source_volumes(
        spark, tables(reader_activity=activity)
    ).where("is_short")
    assert collect_sorted_rows(low_volume_df) == [
        ("reader_activity", days[20], 0, 100, True)
    ]


def test_label_variant_is_reported_with_canonical_form(spark, tables):
    activity = [
        make_activity_row("1", JANUARY),
        make_activity_row("2", JANUARY),
        make_activity_row("3", FEBRUARY, "Anon "),
    ]
    assert collect_sorted_rows(
        quality.label_variants(spark, tables(reader_activity=activity))
    ) == [("reader_activity", "reader_type", "Anon ", 1, FEBRUARY, FEBRUARY, "anon")]


def test_cube_total_is_between_max_and_sum_of_segments(spark, odd_dir):
    cube = weekly.weekly_segment_cube(spark, odd_dir).toPandas()
    totals = (
        cube.query("all_types and all_channels").groupby("week_end").active_users.sum()
    )
    segments = (
        cube.query("not all_types and not all_channels")
        .groupby("week_end")
        .active_users
    )
    assert totals.between(segments.max(), segments.sum()).all()


def test_allocated_revenue_sums_to_monthly_earnings(spark, sample_dir):
    allocated_df = revenue.channel_revenue_allocation(spark, sample_dir)
    monthly_earnings_sql = """
        SELECT date_trunc('month', date)::DATE, sum(affiliate_earnings)::DOUBLE
        FROM page_earnings WHERE date IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(allocated_df.groupBy("month_start").sum("aff_revenue"))
    assert_same_rows(actual, fetch_sql_rows(sample_dir, monthly_earnings_sql))


def test_mix_and_rate_effects_sum_to_ctr_change(spark, sample_dir):
    effects = revenue.ctr_change_drivers(spark, sample_dir).toPandas()
    effects = effects.eval("overall = pv_share * ctr").eval(
        "change = mix_effect + rate_effect"
    )
    monthly_totals = effects.groupby("month_start")[["overall", "change"]].sum()
    assert list(monthly_totals.change)[1:] == pytest.approx(
        list(monthly_totals.overall.diff())[1:]
    )
