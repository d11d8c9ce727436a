from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from readerpulse.functions import dates, rules, traffic
from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import min_struct, safe_divide
from readerpulse.functions.periods import (
    Period,
    follows_complete_week,
    last_complete_week,
)
from readerpulse.functions.sketches import approx_distinct
from tests.support.tables import make_df


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def test_lookback_is_thirteen_complete_weeks():
    lookback = Period.before(date(2022, 12, 26))
    assert lookback == Period(date(2022, 9, 26), date(2022, 12, 25))
    assert len(lookback.sundays()) == 13


def test_month_before_handles_year_boundaries_and_leap_days():
    assert Period.month_before(date(2023, 1, 1)) == Period(
        date(2022, 12, 1), date(2022, 12, 31)
    )
    assert Period.month_before(date(2024, 3, 31)).last == date(2024, 2, 29)


def test_only_monday_follows_a_complete_week():
    week = [date(2022, 12, 26) + timedelta(offset) for offset in range(7)]
    assert [follows_complete_week(day) for day in week] == [True] + [False] * 6
    assert {last_complete_week(day) for day in week} == {date(2022, 12, 25)}


@pytest.mark.parametrize("day, sunday", [(1, 7), (7, 7), (8, 14)])
def test_week_end_is_sunday_on_or_after_date(value, day, sunday):
    assert value(dates.week_end(F.lit(date(2024, 1, day)))) == date(2024, 1, sunday)


@pytest.mark.parametrize("sunday", [date(2023, 1, 1), date(1969, 12, 28)])
def test_week_number_increments_on_monday(value, sunday):
    days = [sunday - timedelta(6), sunday, sunday + timedelta(1)]
    monday_week, sunday_week, next_week = (
        value(dates.week_number(F.lit(day))) for day in days
    )
    assert monday_week == sunday_week == next_week - 1


@pytest.mark.parametrize("year, month", [(2022, 0), (2022, 13), (10**12, 1), (None, 1)])
def test_invalid_month_is_null(value, year, month):
    assert value(dates.month_from_parts(F.lit(year).cast("long"), F.lit(month))) is None


def test_durations_ignore_dst_in_session_time_zone(value):
    start = datetime(2022, 3, 13, 1)
    end = datetime(2022, 3, 13, 4, 0, 0, 250)
    assert (
        value(dates.seconds_between(dates.moment(start), dates.moment(end)))
        == 10800.00025
    )


def test_safe_divide_returns_null_for_zero_denominator(value):
    assert value(safe_divide(F.lit(5), F.lit(0))) is None
    assert value(safe_divide(F.lit(1), F.lit(4))) == 0.25


@pytest.mark.parametrize(
    "current, band, label",
    [
        (28, [4, 13, 19, 28], "Outlier +"),
        (25, [4, 13, 19, 28], "Above Ceiling"),
        (19, [4, 13, 19, 28], "Normal"),
        (12, [3, 12, 18, 27], "Normal"),
        (5, [3, 12, 18, 27], "Below Floor"),
        (3, [3, 12, 18, 27], "Outlier -"),
    ],
)
def test_week_is_classified_against_a_band_that_includes_it(
    spark, current, band, label
):
    weekly_df = make_df(
        spark, [(users,) for users in [*range(10, 22), current]], "users long"
    )
    actual = Band.of(quartiles("users"))
    bounds = [actual.lower_fence, actual.floor, actual.ceiling, actual.upper_fence]
    assert list(weekly_df.agg(*bounds, actual.movement(F.lit(current))).first()) == [
        *band,
        label,
    ]


def test_constant_history_is_an_upper_outlier(value):
    zero_width_band = Band(F.lit(7.0), F.lit(7.0))
    assert [value(zero_width_band.movement(F.lit(users))) for users in (7, 6)] == [
        "Outlier +",
        "Outlier -",
    ]


@pytest.mark.parametrize(
    "url, channel",
    [
        ("/a?c=edit_promo_1&d=daily-brief", "Daily Brief"),
        ("/a?c=edit-promo-1", "Promo Emails"),
        ("/a?c=edit_promo", "Direct"),
        ("/a?c=Daily-Brief", "Direct"),
        (None, "Direct"),
    ],
)
def test_landing_channel_uses_first_matching_pattern(value, url, channel):
    assert (
        value(rules.landing_channel(F.lit(url).cast("string"), F.lit("Direct")))
        == channel
    )


@pytest.mark.parametrize(
    "url, campaign",
    [
        ("/a?utm_campaign=x&utm_campaign=y", "x"),
        ("/a?b=1&utm_campaign=A%20b=c#top", "A%20b=c"),
        ("/a?utm_campaign=&utm_campaign=y", None),
        ("/a#top?utm_campaign=x", None),
        ("/a?next=/b?utm_campaign=x", None),
        ("/a&utm_campaign=x", None),
    ],
)
def test_url_parameter_parses_query_string_without_decoding(value, url, campaign):
    assert value(traffic.url_parameter(F.lit(url), "utm_campaign")) == campaign


def test_first_match_returns_default_for_empty_rules(value):
    assert value(rules.first_match([], F.lit("other"))) == "other"


def test_min_struct_returns_values_from_the_same_row(spark):
    df = make_df(spark, [(None, "c"), (1, "b"), (2, "a")], "rank long, name string")
    min_nulls_first, min_nulls_last = (
        min_struct("rank", "name", nulls_last=flag)["name"] for flag in (False, True)
    )
    assert tuple(df.agg(min_nulls_first, min_nulls_last).first()) == ("c", "b")


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    ids_df = make_df(spark, [("",), (None,), ("1",), ("1",)], "id string")
    assert ids_df.agg(approx_distinct("id")).first()[0] == 2


def test_approx_distinct_is_within_two_percent_at_high_cardinality(spark):
    ids_df = spark.range(6_000_000).select(
        (F.col("id") % 20).alias("g"), F.col("id").cast("string")
    )
    for _, estimate in ids_df.groupBy("g").agg(approx_distinct("id")).collect():
        assert estimate == pytest.approx(300_000, rel=0.02)
