from datetime import date
from decimal import Decimal

from readerpulse.plans import scorecard
from readerpulse.sources import stored
from tests.support.compare import assert_matches_definition, collect_sorted_rows
from tests.support.faults import list_data_files, stopped_at
from tests.support.odd_rows import fiscal_calendar
from tests.support.tables import view, make_activity_row


def make_search_ctr_row(day: date, clicks: int = 1, views: int = 10) -> dict:
    return {
        "date": day,
        "session_channel_1": "Search",
        "content_type_1": "Review",
        "num_pclicks": clicks,
        "num_pv": views,
    }


def make_daily_pageviews(day: date, users: int) -> list[dict]:
    return [view(f"{day}-{user}", day, str(user)) for user in range(users)]


def test_ytd_ctr_is_ratio_of_sums_and_resets_each_year(spark, tables):
    rows = [
        make_search_ctr_row(date(2021, 11, 1), 10, 100),
        make_search_ctr_row(date(2021, 12, 1), 90, 300),
    ]
    source = tables(page_ctr=[*rows, make_search_ctr_row(date(2022, 1, 1), 1, 2)])
    assert collect_sorted_rows(scorecard.kpi_search_ctr(spark, source)) == [
        (2021, 11, 0.1, 0.1),
        (2021, 12, 0.3, 0.25),
        (2022, 1, 0.5, 0.5),
    ]


def test_ytd_wau_is_mean_of_weekly_counts(spark, tables):
    users_by_week = {date(2022, 1, 5): 10, date(2022, 1, 12): 20, date(2022, 2, 9): 60}
    views = [
        row
        for day, users in users_by_week.items()
        for row in make_daily_pageviews(day, users)
    ]
    source = tables(pageviews=views, fiscal_calendar=fiscal_calendar())
    monthly_wau_df = scorecard.kpi_monthly_wau(spark, source)
    assert collect_sorted_rows(monthly_wau_df) == [(2022, 1, 15, 15), (2022, 2, 60, 30)]


def test_user_can_be_logged_in_and_anonymous_but_null_is_neither(spark, tables):
    day = date(2022, 1, 5)
    activity = [
        make_activity_row("1", day, "anon"),
        make_activity_row("1", day, "registered"),
        make_activity_row("2", day, None),
    ]
    source = tables(reader_activity=activity, fiscal_calendar=fiscal_calendar())
    assert collect_sorted_rows(scorecard.kpi_logged_in_users(spark, source)) == [
        (2022, 1, 1, 1, 1)
    ]


def test_net_adds_exclude_change_across_month_boundary(spark, tables):
    account_counts = {(1, 1): 100, (1, 31): 110, (2, 1): 115, (2, 28): 120}
    snapshots = [
        {
            "snapshot_date": date(2022, *month_day),
            "financial_entitlement": "Guide",
            "subscriber_type": "Guide_Only",
            "subscriber_accounts": count,
        }
        for month_day, count in account_counts.items()
    ]
    net_adds_df = scorecard.kpi_net_adds(spark, tables(subscriber_snapshots=snapshots))
    assert collect_sorted_rows(net_adds_df) == [(2022, 1, 10, 10), (2022, 2, 5, 15)]


def test_concatenated_session_keys_collide_but_composite_keys_do_not(spark, tables):
    session_keys = [("1", 23), ("12", 3), ("1", None)]
    views = [
        view("v", date(2022, 1, 5), user, session_index=index)
        for user, index in session_keys
    ]
    source = tables(pageviews=views)
    assert scorecard.kpi_engagement(spark, source).first().sessions == 1
    assert (
        scorecard.kpi_engagement(spark, source, paired_sessions=True).first().sessions
        == 2
    )


def test_earnings_per_click_is_null_with_zero_clicks(spark, tables):
    earnings_row = {
        "date": date(2022, 1, 5),
        "affiliate_earnings": Decimal(5),
        "product_clicks": 0,
    }
    epc_df = scorecard.kpi_affiliate_epc(spark, tables(page_earnings=[earnings_row]))
    assert collect_sorted_rows(epc_df) == [(2022, 1, 5, None, 5, None)]


def test_monthly_scorecard_truncates_last_fiscal_week_at_month_end(spark, tables):
    views = make_daily_pageviews(date(2022, 6, 30), users=1) + make_daily_pageviews(
        date(2022, 7, 1), users=5
    )
    source = tables(
        pageviews=views,
        page_ctr=[make_search_ctr_row(date(2022, 6, 1))],
        fiscal_calendar=fiscal_calendar(),
    )
    june_df = scorecard.monthly_scorecard(spark, source, date(2022, 7, 15))
    assert collect_sorted_rows(june_df, "month_year", "metric_type", "wau", "epc") == [
        (date(2022, 6, 1), "YTD averages", 1, None),
        (date(2022, 6, 1), "actuals", 1, None),
    ]


def test_january_run_reports_december_as_prior_year_and_overwrites_table(
    spark, tables, tmp_path
):
    forecast_rows = [
        {"year": 2023, "month": 1, "metric_type": metric_type}
        for metric_type in ("budget", None)
    ]
    ctr_rows = [
        make_search_ctr_row(date(2022, 11, 1)),
        make_search_ctr_row(date(2022, 12, 1)),
    ]
    source = tables(page_ctr=ctr_rows, forecast=forecast_rows)
    target = str(tmp_path / "scorecard")
    scorecard.monthly_scorecard(spark, source, date(2022, 12, 5), target)
    scorecard.monthly_scorecard(spark, source, date(2023, 1, 2), target)
    assert collect_sorted_rows(
        spark.read.parquet(target), "month_year", "metric_type"
    ) == [
        (date(2023, 1, 1), "budget"),
        (date(2023, 12, 1), "prior year"),
    ]


def test_month_without_search_traffic_on_reviews_has_no_row(spark, tables):
    source = tables(pageviews=make_daily_pageviews(date(2022, 11, 5), users=3))
    assert scorecard.monthly_scorecard(spark, source).isEmpty()


def test_month_close_recovers_from_interruption_and_preserves_other_partitions(
    spark, odd_dir, tmp_path
):
    target = str(tmp_path / "actuals")
    scorecard.scorecard_month_close(
        spark, odd_dir, [date(2023, 1, 2), date(2022, 12, 5)], target
    )
    december_files = list_data_files(target, "month_year=2022-12-01")
    with stopped_at(stored, "_overwrite"):
        scorecard.scorecard_month_close(spark, odd_dir, [date(2022, 12, 5)], target)
    actuals_df = scorecard.scorecard_month_close(
        spark, odd_dir, [date(2022, 11, 7)], target
    )
    assert_matches_definition(actuals_df, odd_dir, "scorecard_month_close")
    assert (
        december_files
        and list_data_files(target, "month_year=2022-12-01") == december_files
    )


def test_pacing_counts_distinct_readers_per_month_and_fills_missing_days(spark, tables):
    days = [date(2023, 2, 28), date(2024, 2, 26), date(2024, 2, 28), date(2024, 3, 2)]
    budgets = [
        {"year": 2024, "month": 2, "metric_type": "budget", "readers": n}
        for n in (4, 8)
    ]
    views = [
        row
        for day, users in zip(days, (5, 2, 3, 1))
        for row in make_daily_pageviews(day, users)
    ]
    source = tables(
        pageviews=views + make_daily_pageviews(date(2024, 3, 3), 1), forecast=budgets
    )
    pacing_df = scorecard.month_to_date_pacing(spark, source)
    assert collect_sorted_rows(
        pacing_df.where("metric = 'readers' AND date >= '2024-02-27'").drop("metric")
    ) == [
        (date(2024, 2, 27), 2, None, 6, 2 / 6),
        (date(2024, 2, 28), 3, 5, 6, 0.5),
        (date(2024, 2, 29), 3, 5, 6, 0.5),
        (date(2024, 3, 1), None, None, None, None),
        (date(2024, 3, 2), 1, None, None, None),
        (date(2024, 3, 3), 1, None, None, None),
    ]
