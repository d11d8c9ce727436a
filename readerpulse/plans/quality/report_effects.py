"""Measure how the recurring reports' calculation rules affect their metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import month_start, week_end
from readerpulse.functions.traffic import concat_session_key, product_clicks
from readerpulse.operators.events import filter_site_events
from readerpulse.operators.joins import FISCAL_MONTH_COLUMNS, with_fiscal_period
from readerpulse.operators.subscribers import PAGEVIEW_KEY, get_subscriber_pageviews
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def attribution_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily double counting that duplicate rows cause in channel attribution.

    Join fan-out is computed by multiplying event and pageview row counts, never materialized.
    """
    inputs = Inputs(spark, data_dir)
    event_counts = (
        filter_site_events(inputs.read(schemas.PAGE_EVENTS))
        .groupBy(*PAGEVIEW_KEY, "event_id", product_clicks().alias("clicks"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*PAGEVIEW_KEY)
        .agg(
            F.sum("copies").alias("event_rows"),
            F.sum(F.col("copies") * F.col("clicks")).alias("delivered_clicks"),
            F.sum("clicks").alias("clicks"),
        )
    )
    view_counts = (
        inputs.read(schemas.PAGEVIEWS)
        .groupBy(*PAGEVIEW_KEY)
        .agg(F.count("*").alias("views"))
    )
    fanout = F.col("event_rows") * F.col("views")
    return (
        event_counts.join(view_counts, PAGEVIEW_KEY)
        .groupBy("date")
        .agg(
            F.sum(fanout).alias("joined_rows"),
            F.count("*").alias("num_pv"),
            F.count_if(fanout > 1).alias("multiplied_pv"),
            F.sum(F.col("delivered_clicks") * F.col("views")).alias("joined_clicks"),
            F.sum("clicks").alias("true_clicks"),
        )
    )


def session_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly collisions in the scorecard's concatenated session key."""
    session_key = concat_session_key("user_id", "session_index").alias("joined_key")
    # Pairs of (user_id, session_index) with the same concatenated key differ in user id length.
    key_counts = (
        Inputs(spark, data_dir)
        .read(schemas.PAGEVIEWS)
        .where(all_not_null("date", "user_id", "session_index"))
        .groupBy(month_start("date").alias("month_start"), session_key)
        .agg(F.count_distinct(F.length("user_id")).alias("pairs"))
    )
    monthly_counts = key_counts.groupBy("month_start").agg(
        F.sum("pairs").alias("pair_sessions"),
        F.count("*").alias("joined_sessions"),
        F.count_if(F.col("pairs") > 1).alias("colliding_keys"),
    )
    return monthly_counts.withColumn(
        "lost_sessions", F.col("pair_sessions") - F.col("joined_sessions")
    )


def late_entitlement_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many subscribers each Monday's report missed due to late-arriving records."""
    inputs = Inputs(spark, data_dir)
    subscriber_views = get_subscriber_pageviews(
        inputs.read(schemas.PAGEVIEWS).where(all_not_null("user_id")),
        inputs.read(schemas.ENTITLEMENTS),
        week_end("ingest_time").alias("stored_by"),
    )
    days_late = F.datediff("known_by", "week_end")
    weekly_counts = (
        subscriber_views.groupBy(week_end("date").alias("week_end"), "user_id")
        .agg(F.min("stored_by").alias("known_by"))
        .groupBy("week_end")
        .agg(
            F.count_if(days_late <= 0).alias("published_users"),
            F.count_if(days_late <= 7).alias("users_after_week"),
            F.count("*").alias("final_users"),
        )
    )
    missed_users = F.col("final_users") - F.col("published_users")
    return weekly_counts.withColumn(
        "missed_share", safe_divide(missed_users, "final_users")
    )


def fiscal_week_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's average weekly users over full weeks and over in-month days only.

    The monthly scorecard truncates fiscal weeks at month boundaries but weights them as full weeks.
    """
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.read(schemas.PAGEVIEWS).where(all_not_null("date", "user_id"))
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    is_in_month = (F.year("date") == F.col("year")) & (
        F.month("date") == F.col("month")
    )
    weekly_counts = (
        with_fiscal_period(pageviews, calendar, "date", FISCAL_MONTH_COLUMNS)
        .withColumnsRenamed({"fiscal_year": "year", "fiscal_month": "month"})
        .where(all_not_null("year"))
        .groupBy("year", "month", week_end("date").alias("week_end"), "user_id")
        .agg(F.bool_or(is_in_month).alias("kept"), F.bool_or(~is_in_month).alias("cut"))
        .groupBy("year", "month", "week_end")
        .agg(
            F.count("*").alias("users"),
            F.count_if("kept").alias("kept_users"),
            F.bool_or("cut").alias("cut"),
        )
    )
    return weekly_counts.groupBy("year", "month").agg(
        F.avg("users").alias("whole_wau"),
        F.avg(F.nullifzero("kept_users")).alias("cut_wau"),
        F.count_if("cut").alias("cut_weeks"),
    )


def net_adds_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each subscriber series from one month's closing count to the next.

    Net adds exclude the change from one month's last snapshot to the next month's first,
    which grows when snapshot days are missing.
    """
    series_key = ["financial_entitlement", "subscriber_type"]
    monthly_levels = (
        Inputs(spark, data_dir)
        .read(schemas.SUBSCRIBER_SNAPSHOTS)
        .where(all_not_null(*series_key, "snapshot_date", "subscriber_accounts"))
        .groupBy(*series_key, "snapshot_date")
        .agg(F.sum("subscriber_accounts").alias("level"))
        .groupBy(*series_key, month_start("snapshot_date").alias("month_start"))
        .agg(
            F.min_by("level", "snapshot_date").alias("opening_level"),
            F.max_by("level", "snapshot_date").alias("closing_level"),
            F.count("*").alias("days"),
        )
    )
    opening = F.col("opening_level")
    closing = F.col("closing_level")
    previous_closing = F.lag(closing).over(
        Window.partitionBy(*series_key).orderBy("month_start")
    )
    bridge_cols = {
        "net_adds": closing - opening,
        "between_months": opening - previous_closing,
        "missing_days": F.dayofmonth(F.last_day("month_start")) - F.col("days"),
    }
    return monthly_levels.withColumns(bridge_cols).drop("days")
