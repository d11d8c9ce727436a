"""Weekly active users by user type and channel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import DAYS_IN_52_WEEKS, week_end
from readerpulse.functions.periods import Period, follows_complete_week
from readerpulse.operators.joins import join_salted, bloom_semi_join
from readerpulse.operators.segments import count_segment_users
from readerpulse.operators.series import lag_by_days
from readerpulse.plans.weekly.history import (
    SEGMENT_KEY,
    SEGMENT_TOTAL_LABELS,
    build_weekly_history,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS, USER_TYPES


def _prepare_join_inputs(
    user_types: DataFrame, pageviews: DataFrame, own_dates: bool
) -> tuple[DataFrame, DataFrame]:
    """Select user types and distinct channels per pageview ID, adding ``week_end`` to one side."""
    user_type_cols = ["pageview_id", "user_id", F.col("user_type_2").alias("user_type")]
    channel_cols = ["pageview_id", "session_channel_2"]
    (user_type_cols if own_dates else channel_cols).append(
        week_end("date").alias("week_end")
    )
    return (
        user_types.select(*user_type_cols),
        pageviews.select(*channel_cols).distinct(),
    )


def join_user_types_to_channels(
    user_types: DataFrame, pageviews: DataFrame, own_dates: bool
) -> DataFrame:
    """Left join deduplicated user type rows to their pageview's channels.

    By default, ``week_end`` comes from the pageview and is null for unmatched rows. Placeholder
    IDs occur in every week and produce hundreds of matches per row, so the join is salted to
    handle the skew. With ``own_dates``, ``week_end`` comes from the user type row instead.
    """
    pageview_users, channels = _prepare_join_inputs(user_types, pageviews, own_dates)
    if own_dates:
        return pageview_users.distinct().join(channels, "pageview_id", "left")
    return join_salted(
        pageview_users.distinct(), channels, "pageview_id", spread_by="user_id"
    )


def weekly_active_users_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    exact: bool = False,
    own_dates: bool = False,
    match_days: int | None = None,
) -> DataFrame:
    """Report weekly active users by user type and channel for the past 13 weeks.

    Only Monday runs return rows, which avoids partial weeks. User type rows with no matching
    pageview are reported under a null week at the start of the all-channel series. Set
    ``own_dates`` to assign weeks by the user type row's date instead.

    The join is not bounded by date, so all pageviews are scanned and a Bloom filter drops
    non-matching rows before the shuffle. If the two tables' dates for a pageview are known to
    differ by at most ``match_days``, set it to avoid scanning older data.
    """
    inputs = Inputs(spark, data_dir)
    lookback = Period.before(run_date)
    user_types = inputs.read(USER_TYPES, lookback).where(
        F.lit(follows_complete_week(run_date))
    )
    pageviews = inputs.read(
        PAGEVIEWS, None if match_days is None else lookback.widened(match_days)
    )
    views = join_user_types_to_channels(
        user_types, bloom_semi_join(pageviews, user_types, "pageview_id"), own_dates
    )
    return build_weekly_history(
        count_segment_users(views, ["week_end"], SEGMENT_TOTAL_LABELS, exact)
    )


def weekly_active_users_exact(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Run the weekly active users report with exact counts to audit the approximate ones."""
    return weekly_active_users_report(spark, data_dir, run_date, exact=True)


def weekly_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active users per week and segment, with prior-week and prior-year counts.

    Unlike the weekly report, this treats a null user type or channel as a separate segment.
    The ``all_types`` and ``all_channels`` grouping flags distinguish totals from those segments.
    """
    inputs = Inputs(spark, data_dir)
    user_types = inputs.read(USER_TYPES).where(all_not_null("date", "user_id"))
    views = join_user_types_to_channels(
        user_types, inputs.read(PAGEVIEWS), own_dates=True
    )
    segment_users = views.select("week_end", *SEGMENT_KEY, "user_id").distinct()

    grouping_flags = dict(zip(SEGMENT_KEY, ["all_types", "all_channels"]))
    grains = [SEGMENT_KEY, SEGMENT_KEY[:1], SEGMENT_KEY[1:], []]
    cube = segment_users.groupingSets(
        [["week_end", *grain] for grain in grains], "week_end", *SEGMENT_KEY
    )
    counts = cube.agg(
        *(
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in grouping_flags.items()
        ),
        F.count_distinct("user_id").alias("active_users"),
    )
    label_cols = {
        dimension: F.when(F.col(flag), SEGMENT_TOTAL_LABELS[dimension]).otherwise(
            F.col(dimension)
        )
        for dimension, flag in grouping_flags.items()
    }
    series_key = [*grouping_flags.values(), *SEGMENT_KEY]
    lag_days = {"prior_week_users": 7, "prior_year_users": DAYS_IN_52_WEEKS}
    return counts.withColumns(label_cols).select(
        "week_end",
        *series_key,
        "active_users",
        *(
            lag_by_days("active_users", series_key, "week_end", days).alias(name)
            for name, days in lag_days.items()
        ),
    )
