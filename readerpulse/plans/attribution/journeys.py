"""Multi-touch and Markov chain attribution of subscription conversions to channels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.periods import LOOKBACK_DAYS
from readerpulse.operators.markov import expected_visits
from readerpulse.operators.subscribers import get_conversion_dates
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS, READER_ACTIVITY
from readerpulse.sources.workspace import materialize

CHANNEL = "session_channel_2"
TOUCHPOINT_KEY = ["date", "session_index", CHANNEL]
SESSIONS_PER_BUCKET = 4096


def _get_touchpoints(pageviews: DataFrame) -> DataFrame:
    """Return one row per user, date, session and channel. ``TOUCHPOINT_KEY`` is also the sort key."""
    return (
        pageviews.where(all_not_null("user_id", *TOUCHPOINT_KEY))
        .select("user_id", *TOUCHPOINT_KEY)
        .distinct()
    )


def multi_touch_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Attribute new subscriptions to channels using first-touch, last-touch and linear models.

    Includes touchpoints from 1 to ``lookback_days`` days before the conversion date, inclusive.
    """
    inputs = Inputs(spark, data_dir)
    daily_touchpoints = (
        _get_touchpoints(inputs.read(PAGEVIEWS))
        .groupBy("user_id", "date", CHANNEL)
        .agg(
            F.count("*").alias("touches"),
            F.min("session_index").alias("first_session"),
            F.max("session_index").alias("last_session"),
        )
    )
    user_channels = (
        daily_touchpoints.join(
            get_conversion_dates(inputs.read(READER_ACTIVITY)), "user_id"
        )
        .where(F.datediff("converted_on", "date").between(1, lookback_days))
        .groupBy("user_id", CHANNEL)
        .agg(
            F.sum("touches").alias("touches"),
            F.min(F.struct("date", "first_session", CHANNEL)).alias("first"),
            F.max(F.struct("date", "last_session", CHANNEL)).alias("last"),
        )
    )
    user_window = Window.partitionBy("user_id")
    credits = user_channels.select(
        CHANNEL,
        (F.col("first") == F.min("first").over(user_window)).alias("opens"),
        (F.col("last") == F.max("last").over(user_window)).alias("closes"),
        safe_divide("touches", F.sum("touches").over(user_window)).alias("share"),
    )
    return credits.groupBy(CHANNEL).agg(
        F.count_if("opens").alias("first_touch"),
        F.count_if("closes").alias("last_touch"),
        F.count("*").alias("touched_users"),
        F.sum("share").alias("linear_credit"),
    )


def count_journey_transitions(
    pageviews: DataFrame, reader_activity: DataFrame
) -> DataFrame:
    """Count ``source`` to ``target`` channel transitions (``steps``) across all reader journeys.

    A null source marks the start of a journey. A null target marks its end, where ``converts``
    indicates whether the reader subscribed. Touchpoints are sorted within buckets of each day's
    sessions and the buckets are then linked, so no task sorts all touchpoints of a heavy user.
    """
    bucket_key = ["user_id", "date", "stretch"]
    bucket_window = Window.partitionBy(*bucket_key).orderBy("session_index", CHANNEL)
    adjacent_channels = {
        "before": F.lag(CHANNEL).over(bucket_window),
        "after": F.lead(CHANNEL).over(bucket_window),
    }
    bucket_transitions = (
        _get_touchpoints(pageviews)
        .withColumn("stretch", F.floor(F.col("session_index") / SESSIONS_PER_BUCKET))
        .withColumns(adjacent_channels)
        .groupBy(
            *bucket_key, "before", CHANNEL, F.isnull("after").alias("ends_stretch")
        )
        .agg(F.count("*").alias("steps"))
        .join(get_conversion_dates(reader_activity), "user_id", "left")
        .where(F.isnull("converted_on") | (F.col("date") < F.col("converted_on")))
    )
    user_window = Window.partitionBy("user_id")
    bucket_rank = F.dense_rank().over(user_window.orderBy("date", "stretch"))
    preceding_window = user_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prev_bucket_channel = F.last(
        F.when(F.col("ends_stretch"), F.col(CHANNEL)), True
    ).over(preceding_window)
    transitions = bucket_transitions.withColumn("place", bucket_rank).withColumns(
        {
            "before": F.coalesce("before", prev_bucket_channel),
            "ends_journey": F.col("ends_stretch")
            & (F.col("place") == F.max("place").over(user_window)),
        }
    )

    def build_transition(source, target, converts):
        return F.struct(
            source.alias("source"), target.alias("target"), converts.alias("converts")
        )

    incoming = build_transition(F.col("before"), F.col(CHANNEL), F.lit(False))
    terminal = build_transition(
        F.col(CHANNEL), F.lit(None).cast("string"), F.isnotnull("converted_on")
    )
    transition_array = F.when(
        F.col("ends_journey"), F.array(incoming, terminal)
    ).otherwise(F.array(incoming))
    return (
        transitions.select(F.inline(transition_array), "steps")
        .groupBy("source", "target", "converts")
        .agg(F.sum("steps").alias("steps"))
    )


def compute_removal_effects(transition_counts: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each channel, and its removal effect.

    Removing a channel loses exactly the paths that reach it and would then have converted.
    Both probabilities derive from the expected visits between channels, so the Markov chain
    is solved only once for all channels.
    """
    transition_prob = safe_divide(
        "steps", F.sum("steps").over(Window.partitionBy("source"))
    )
    transitions = materialize(transition_counts.withColumn("chance", transition_prob))
    entries = transitions.where(F.isnull("source")).select(
        F.col("target").alias("source"), F.col("chance").alias("entry")
    )
    conversions = transitions.where("converts").select(
        F.col("source").alias("target"), F.col("chance").alias("exit")
    )
    channels = (
        transitions.where(all_not_null("target"))
        .select(F.col("target").alias("state"))
        .distinct()
    )
    visits = (
        expected_visits(channels, transitions.where(all_not_null("source", "target")))
        .join(entries, "source", "left")
        .join(conversions, "target", "left")
        .fillna(0.0)
    )
    expected_count = F.col("visits")
    entry_prob = F.col("entry")
    exit_prob = F.col("exit")
    self_visits = F.max(F.when(F.col("source") == F.col("target"), expected_count))
    reach_probs = visits.groupBy(F.col("target").alias(CHANNEL)).agg(
        (F.sum(entry_prob * expected_count) / self_visits).alias("reach")
    )
    conversion_probs = visits.groupBy(F.col("source").alias(CHANNEL)).agg(
        F.sum(expected_count * exit_prob).alias("convert")
    )
    baseline_prob = visits.agg(F.sum(entry_prob * expected_count * exit_prob)).scalar()
    prob_without_channel = F.greatest(
        F.col("base_chance") - F.col("reach") * F.col("convert"), F.lit(0.0)
    )
    return (
        reach_probs.join(conversion_probs, CHANNEL)
        .withColumn("base_chance", baseline_prob)
        .select(CHANNEL, "base_chance", prob_without_channel.alias("chance_without"))
        .withColumn("removal_effect", 1 - safe_divide("chance_without", "base_chance"))
    )


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of subscriptions that would be lost by removing each channel.

    Reader journeys are modelled as a first-order Markov chain over channels.
    """
    inputs = Inputs(spark, data_dir)
    return compute_removal_effects(
        count_journey_transitions(inputs.read(PAGEVIEWS), inputs.read(READER_ACTIVITY))
    )
