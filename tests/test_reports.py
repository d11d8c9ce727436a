"""Hand-calculated report tests for period boundaries, source edge cases and custom rules."""

from datetime import date, datetime, timedelta

from readerpulse import recipes
from readerpulse.plans import attribution, helper_tables, quality, weekly
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import entitlement, event, status, view, make_activity_row

MONDAY = date(2022, 1, 3)


def test_stale_source_is_flagged_on_every_missing_day(spark, tables):
    days = [MONDAY + timedelta(offset) for offset in range(20)]
    source = tables(
        reader_activity=[
            make_activity_row(str(user), day)
            for day in days[:15]
            for user in range(100)
        ],
        pageviews=[view("a", days[-1], "1")],
    )
    low_volume_df = quality.daily_source_volumes(spark, source).where("is_short")
    assert collect_sorted_rows(low_volume_df) == [
        ("reader_activity", day, 0, 100, True) for day in days[15:]
    ]


def test_partial_weeks_are_unlabelled_and_excluded_from_trend_bands(spark, tables):
    views = [
        view(str(offset), MONDAY + timedelta(offset), "1") for offset in range(-1, 16)
    ]
    review_df = weekly.weekly_business_review(spark, tables(pageviews=views)).where(
        "metric = 'pv'"
    )
    assert collect_sorted_rows(
        review_df, "week_end", "value", "is_partial", "past_90_floor", "movement"
    ) == [
        (date(2022, 1, 2), 1, True, None, None),
        (date(2022, 1, 9), 7, False, 7, "Outlier +"),
        (date(2022, 1, 16), 7, False, 7, "Outlier +"),
        (date(2022, 1, 23), 2, True, 7, None),
    ]


def test_prior_year_includes_full_last_week_of_fiscal_december(spark, sample_dir):
    prior_year_df = recipes.prior_year_metrics(spark, sample_dir)
    expected_df = recipes.full_year_scorecard(spark, sample_dir).where(
        "metric_type = 'prior year'"
    )
    assert_same_rows(
        collect_sorted_rows(prior_year_df),
        collect_sorted_rows(expected_df, *prior_year_df.columns),
    )


def test_catalog_is_sorted_with_nulls_first(spark, tables):
    expected_rows = [(None, "z"), ("Home", None), ("Home", "b"), ("Review", "a")]
    pages = [
        {"page_type": page_type, "ga_id": ga_id}
        for page_type, ga_id in reversed(expected_rows)
    ]
    actual_rows = recipes.sorted_catalog(spark, tables(page_catalog=pages)).collect()
    assert [(row.page_type, row.ga_id) for row in actual_rows] == expected_rows


def test_user_types_are_reportable_on_monday_but_not_tuesday(spark, tables):
    source = tables(user_types=[status(view("a", date(2022, 1, 1), "1"))])
    run_dates = (MONDAY, MONDAY + timedelta(1))
    assert [
        recipes.reportable_user_types(spark, source, day).count() for day in run_dates
    ] == [1, 0]


def test_duplicate_join_keys_on_both_sides_produce_all_pairs(spark, tables):
    source = tables(
        page_events=[event(1, datetime(2022, 1, 3))] * 150,
        pageviews=[view("view-1", MONDAY, "1")] * 101,
    )
    assert attribution.pageview_first_touch(spark, source).count() == 15_150


def test_reports_accept_custom_product_and_rules(spark, tables):
    pageview = view("view-1", MONDAY, "1")
    source = tables(
        page_events=[
            event(1, datetime(2022, 1, 3), "/?from=podcast", source_app="news-web")
        ],
        pageviews=[pageview],
        entitlements=[
            entitlement(pageview, category="N")
            | {"financial_entitlement_group": "News"}
        ],
        page_catalog=[{"ga_id": "VI1", "page_type": "Post"}],
    )
    traffic_df = attribution.channel_attribution(
        spark,
        source,
        MONDAY,
        MONDAY,
        app_pattern="news%",
        campaigns={"%podcast%": "Audio"},
    )
    assert collect_sorted_rows(traffic_df) == [(MONDAY, "Audio", 1, None)]
    subscribers_df = weekly.subscriber_wau_report(
        spark, source, MONDAY + timedelta(7), product="News", tiers={"N": "News Only"}
    )
    assert ("News Only", 1) in collect_sorted_rows(
        subscribers_df, "user_type", "sub_count"
    )
    taxonomy_df = helper_tables.content_taxonomy(
        spark, source, None, {"VI": "Clip"}, {"Video": ["Clip"]}, {"Media": ["Video"]}
    )
    assert collect_sorted_rows(taxonomy_df) == [("VI", "Clip", "Video", "Media")]
