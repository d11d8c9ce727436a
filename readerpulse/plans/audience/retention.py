"""Reader retention: growth accounting, cohorts, streaks and the subscription funnel.

Each job reduces a user to one row per day or week before applying per-user window functions,
so the date range bounds the partition size even for the most active users.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null, min_struct, safe_divide
from readerpulse.functions.dates import month_start, week_end, week_number
from readerpulse.functions.periods import last_complete_week
from readerpulse.operators.series import fill_missing_periods
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS, READER_ACTIVITY


def get_active_user_weeks(pageviews: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` and ``week_end`` pairs in the pageviews."""
    valid_views = pageviews.where(all_not_null("user_id", "date"))
    return valid_views.select("user_id", week_end("date").alias("week_end")).distinct()


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and lapsed users per week."""
    user_window = Window.partitionBy("user_id").orderBy("week_end")
    activity_gaps = {
        "days_since": F.datediff("week_end", F.lag("week_end").over(user_window)),
        "days_until": F.datediff(F.lead("week_end").over(user_window), "week_end"),
    }
    days_since = F.col("days_since")
    status = F.when(days_since.isNull(), "new").when(days_since == 7, "retained")
    active_row = F.struct("week_end", status.otherwise("returning").alias("kind"))
    lapsed_row = F.struct(
        F.date_add("week_end", 7).alias("week_end"), F.lit("lapsed").alias("kind")
    )
    status_rows = F.when(F.col("days_until") == 7, F.array(active_row)).otherwise(
        F.array(active_row, lapsed_row)
    )
    kinds = ["new", "retained", "returning", "lapsed"]
    weekly_counts = (
        get_active_user_weeks(Inputs(spark, data_dir).read(PAGEVIEWS))
        .withColumns(activity_gaps)
        .select(F.inline(status_rows))
        .groupBy("week_end")
        .agg(
            F.count_if(F.col("kind") != "lapsed").alias("active_users"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_users")
                for kind in kinds
            ),
        )
    )
    return fill_missing_periods(weekly_counts, "week_end", "active_users", step_days=7)


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week and acquisition channel."""
    first_view = min_struct(
        "date", "session_index", "session_channel_2", nulls_last=True
    )
    user_weeks = (
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(all_not_null("user_id", "date"))
        .groupBy("user_id", week_end("date").alias("week_end"))
        .agg(first_view.alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("user_id")))
    )
    cohort_activity = user_weeks.groupBy(
        week_end("first.date").alias("cohort_week"),
        F.col("first.session_channel_2").alias("first_channel"),
        (week_number("week_end") - week_number("first.date")).alias("weeks_since"),
    ).agg(F.count("*").alias("active_users"))
    # Every member is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("cohort_week", "first_channel")
    )
    return cohort_activity.select(
        "cohort_week",
        "first_channel",
        "weeks_since",
        cohort_size.alias("cohort_users"),
        "active_users",
    ).withColumn("retention", safe_divide("active_users", "cohort_users"))


def weekly_activity_streaks(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Report each reader's active weeks and longest and current streaks of consecutive weeks."""
    pageviews = Inputs(spark, data_dir).read(PAGEVIEWS).where(F.col("date") < run_date)
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("week_end"))
    streaks = (
        get_active_user_weeks(pageviews)
        .withColumn("streak", week_number("week_end") - row_num)
        .groupBy("user_id", "streak")
        .agg(F.count("*").alias("weeks"), F.max("week_end").alias("last_week"))
    )
    longest_streak = F.max(F.struct("weeks", "last_week"))
    is_current = F.col("last_week") >= last_complete_week(run_date)
    return streaks.groupBy("user_id").agg(
        F.sum("weeks").alias("active_weeks"),
        longest_streak["weeks"].alias("longest_streak"),
        longest_streak["last_week"].alias("longest_streak_end"),
        F.max(F.when(is_current, F.col("weeks")).otherwise(0)).alias("current_streak"),
    )


def subscription_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many users in each monthly cohort start anonymous, register and then subscribe.

    Funnel steps must occur in that order, but may fall on the same day.
    """

    def get_first_date(reader_type: str, condition: Column | bool = True) -> Column:
        return F.min(
            F.when((F.col("reader_type") == reader_type) & condition, F.col("date"))
        )

    registered_on = get_first_date(vocabulary.REGISTERED).over(
        Window.partitionBy("user_id")
    )
    has_registered = F.col("date") >= F.col("registered_on")
    funnel_users = (
        Inputs(spark, data_dir)
        .read(READER_ACTIVITY)
        .where(all_not_null("user_id", "date"))
        .where(F.col("reader_type").isin(*vocabulary.READER_TYPES))
        .distinct()
        .withColumn("registered_on", registered_on)
        .groupBy("user_id", "registered_on")
        .agg(
            F.min("date").alias("entered_on"),
            get_first_date(vocabulary.ANONYMOUS).alias("anonymous_on"),
            get_first_date(vocabulary.SUBSCRIBER, has_registered).alias(
                "subscribed_on"
            ),
        )
        .where(F.col("anonymous_on") == F.col("entered_on"))
    )
    # The exact median keeps one counter per distinct number of days, not one per reader.
    return funnel_users.groupBy(month_start("entered_on").alias("cohort_month")).agg(
        F.count("*").alias("anonymous_users"),
        F.count("registered_on").alias("registered_users"),
        F.count("subscribed_on").alias("subscribed_users"),
        F.median(F.datediff("subscribed_on", "entered_on")).alias(
            "median_days_to_subscribe"
        ),
    )
