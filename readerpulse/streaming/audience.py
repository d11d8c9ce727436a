"""Streaming counts of users, subscribers and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import all_not_null, min_struct
from readerpulse.functions.dates import is_in_dates, month_start, week_end
from readerpulse.functions.rules import includes_product
from readerpulse.functions.sketches import approx_distinct
from readerpulse.operators.joins import join_null_safe, bloom_semi_join
from readerpulse.operators.segments import with_totals
from readerpulse.operators.series import history_weeks_window
from readerpulse.operators.subscribers import PAGEVIEW_KEY, tier_column
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import ENTITLEMENTS, PAGEVIEWS, USER_TYPES
from readerpulse.sources.stored import (
    WriteDistribution,
    StoredTable,
    collect_distinct_dates,
)
from readerpulse.sources.workspace import cached
from readerpulse.streaming.runner import (
    apply_changes,
    deduplicate_stream,
    write_complete_snapshots,
)

TIER_WEEK_KEY = ["week_end", "tier", "month_start"]
SUBSCRIBERS_SCHEMA = """
    week_end date, tier string, subscribers bigint, num_pv bigint, month_start date
"""
DAILY_USERS_SCHEMA = (
    "date date, session_channel_2 string, active_users bigint, year_start date"
)
MOVEMENT_SCHEMA = """
    date date, session_channel_2 string, active_users bigint, past_90_floor double,
    past_90_ceiling double, movement string
"""


def stream_weekly_active_users(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain approximate weekly active users per user type, keeping only sketches in state."""
    counts = (
        Inputs(spark, data_dir)
        .stream(USER_TYPES, files_per_batch)
        .where(all_not_null("date", "user_id"))
        .withColumnRenamed("user_type_2", "user_type")
        .transform(with_totals, {"user_type": vocabulary.ALL_USER_TYPES})
        .groupBy(week_end("date").alias("week_end"), "user_type")
        .agg(approx_distinct("user_id").alias("active_users"))
    )
    table = StoredTable(spark, target)
    write_complete_snapshots(counts, table, poll_seconds)
    return table.read(counts.schema)


def _get_distinct_users_and_pageviews(combined: DataFrame) -> DataFrame:
    """Return the distinct users and pageviews per week and tier from the union of both streams."""
    viewers = combined.where("viewed").select(
        *PAGEVIEW_KEY, "week_end", "month_start", "user_id"
    )
    tiers = combined.where(~F.col("viewed")).select(*PAGEVIEW_KEY, "tier").distinct()
    return (
        viewers.distinct()
        .join(tiers, PAGEVIEW_KEY)
        .unpivot(TIER_WEEK_KEY, ["user_id", "pageview_id"], "kind", "member")
        .where(all_not_null("member"))
        .distinct()
    )


def _stored_matches(
    table: StoredTable, wanted: DataFrame, day: str, key: str
) -> DataFrame:
    """Prefilter stored rows by the ``day`` and ``key`` values in ``wanted``, without a shuffle.

    The Bloom filter may let a few false positives through.
    """
    days = collect_distinct_dates(wanted, day)
    sundays = (date + timedelta(6 - date.weekday()) for date in days)
    stored = table.read_partitions(
        wanted.schema, {sunday.replace(day=1) for sunday in sundays}
    )
    return bloom_semi_join(stored.where(is_in_dates(day, days)), wanted, key)


def stream_subscriber_activity(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain weekly subscriber counts per tier by joining the pageview and entitlement streams.

    Either side can arrive arbitrarily late, so rows can never be evicted. The join keys are
    therefore stored in a partitioned table next to the target instead of in the state store.
    Each batch joins only its own pageview ids and adds only the users and pageviews that no other
    batch has counted, so replays are idempotent. Shuffle size scales with the batch, not the tables.
    """
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.stream(PAGEVIEWS, files_per_batch)
    viewers = pageviews.select(*PAGEVIEW_KEY, "user_id", F.lit(True).alias("viewed"))
    combined = (
        inputs.stream(ENTITLEMENTS, files_per_batch)
        .where(includes_product("financial_entitlement_group"))
        .select(
            "pageview_id",
            F.col("dt").alias("date"),
            tier_column(),
            F.lit(False).alias("viewed"),
        )
        .unionByName(viewers, allowMissingColumns=True)
        .where(all_not_null(*PAGEVIEW_KEY))
        .withColumn("week_end", week_end("date"))
        .withColumn("month_start", month_start("week_end"))
    )
    table = StoredTable(spark, target, "month_start", WriteDistribution.SUMMARY)
    join_state = StoredTable(spark, f"{table.path}_arrived", "month_start")
    dedup_state = StoredTable(spark, f"{table.path}_counted", "month_start")

    def update_counts(batch_df: DataFrame, batch_name: str) -> None:
        join_state.append(batch_df)
        candidates = _stored_matches(join_state, batch_df, "date", "pageview_id")
        members = _get_distinct_users_and_pageviews(
            candidates.join(batch_df.select(*PAGEVIEW_KEY), PAGEVIEW_KEY, "left_semi")
        )
        with cached(members.withColumn("batch", F.lit(batch_name))) as batch_members:
            stored_members = _stored_matches(
                dedup_state, batch_members, "week_end", "member"
            )
            already_counted = stored_members.where(F.col("batch") != batch_name)
            with cached(
                join_null_safe(
                    batch_members, already_counted, members.columns, "left_anti"
                )
            ) as new_members:
                increments = new_members.groupBy(*TIER_WEEK_KEY).agg(
                    F.count_if(F.col("kind") == "user_id").alias("subscribers"),
                    F.count_if(F.col("kind") == "pageview_id").alias("num_pv"),
                )
                table.add(increments, ["week_end", "tier"], batch_name)
                dedup_state.append(new_members)

    apply_changes(combined, table, update_counts, poll_seconds)
    return table.read(SUBSCRIBERS_SCHEMA).drop("month_start")


def stream_session_first_touch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each session's first touch, updating it if an earlier pageview arrives late.

    Sessions are partitioned by the week of their last date. The state tracks all of a session's
    weeks, one of which holds the row to replace, so a batch rewrites only its sessions' partitions.
    """
    session_key = ["user_id", "session_index"]
    sort_columns = [
        "date",
        "agent_day_session_pageview_index",
        "pageview_id",
        "session_channel_3",
    ]
    sessions = (
        Inputs(spark, data_dir)
        .stream(PAGEVIEWS, files_per_batch)
        .where(all_not_null(*session_key, *PAGEVIEW_KEY))
        .groupBy(*session_key)
        .agg(
            min_struct(*sort_columns, nulls_last=True).alias("first"),
            F.max("date").alias("last_date"),
            F.collect_set(week_end("date")).alias("weeks"),
        )
        .select(
            *session_key,
            F.col("first.date").alias("first_date"),
            F.col("first.pageview_id").alias("first_session_pv"),
            F.col("first.session_channel_3").alias("landing_channel"),
            "last_date",
            week_end("last_date").alias("last_week"),
            "weeks",
        )
    )
    table = StoredTable(spark, target, "last_week")

    def upsert_sessions(updates: DataFrame, _: str) -> None:
        weeks = collect_distinct_dates(
            updates.select(F.explode("weeks").alias("week")), "week"
        )
        table.upsert(updates.drop("weeks"), session_key, weeks)

    apply_changes(sessions, table, upsert_sessions, poll_seconds)
    return table.read(sessions.drop("weeks").schema).drop("last_week")


def compute_weekday_movement(daily_users: DataFrame) -> DataFrame:
    """Compare each channel's daily users with same-weekday quartiles over a 13-week window.

    The window includes the current day.
    """
    history_window = history_weeks_window(
        ["session_channel_2", F.dayofweek("date")], "date"
    )
    band = Band.of("quartiles")
    return daily_users.withColumn(
        "quartiles", quartiles("active_users").over(history_window)
    ).select(
        *daily_users.columns,
        band.floor.alias("past_90_floor"),
        band.ceiling.alias("past_90_ceiling"),
        band.movement("active_users").alias("movement"),
    )


def stream_channel_movement(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Flag anomalies in each channel's daily active users as pageviews arrive.

    A user's first pageview per date and channel increments a counts table next to the target.
    Late data can change the labels of later days, so all labels are recomputed from that small table.
    """
    group_key = ["date", "session_channel_2"]
    pageviews = Inputs(spark, data_dir).stream(PAGEVIEWS, files_per_batch)
    users = pageviews.where(all_not_null(*group_key, "user_id")).select(
        *group_key, "user_id"
    )
    table = StoredTable(spark, target)
    daily_users = StoredTable(
        spark, f"{table.path}_counts", "year_start", WriteDistribution.SUMMARY
    )

    def update_movement(new_users: DataFrame, batch_name: str) -> None:
        increments = new_users.groupBy(*group_key).agg(
            F.count("*").alias("active_users")
        )
        daily_users.add(
            increments.withColumn("year_start", F.trunc("date", "year")),
            group_key,
            batch_name,
        )
        table.replace(
            compute_weekday_movement(
                daily_users.read(DAILY_USERS_SCHEMA).drop("year_start")
            )
        )

    apply_changes(deduplicate_stream(users), table, update_movement, poll_seconds)
    return table.read(MOVEMENT_SCHEMA)
