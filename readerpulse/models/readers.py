"""Lapse risk and subscription propensity models based on reader visit history.

Both models train on historical reader snapshots whose labels were already known by the cutoff.
Rows after the cutoff are used only to populate the reported outcome.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults, vocabulary
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.periods import LOOKBACK_DAYS
from readerpulse.models.classifier import with_predicted_probability
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import READER_ACTIVITY
from readerpulse.sources.workspace import materialize

LAPSE_DAYS = 28
SUBSCRIBE_DAYS = 91
TRAINING_SNAPSHOTS = 6
SNAPSHOT_SPACING = timedelta(weeks=4)
PENALTY = 5.0


def reader_snapshots(activity: DataFrame, dates: list[date], horizon: int) -> DataFrame:
    """Aggregate history and the next ``horizon`` days per recently active reader and ``as_of``."""
    age = F.datediff("as_of", "date")
    is_past, is_future = age >= 0, age < 0
    is_recent = age.between(0, LOOKBACK_DAYS - 1)
    is_registered = F.col("registered")
    is_subscriber = F.col("subscriber")
    return (
        activity.where(
            all_not_null("user_id") & (F.col("date") <= max(dates) + timedelta(horizon))
        )
        .groupBy("user_id", "date")
        .agg(
            F.bool_or(F.col("reader_type") == vocabulary.REGISTERED).alias(
                "registered"
            ),
            F.bool_or(F.col("reader_type") == vocabulary.SUBSCRIBER).alias(
                "subscriber"
            ),
        )
        # Partition by user so that aggregating the exploded snapshots needs no further shuffle.
        .repartition("user_id")
        .withColumn("as_of", F.explode(F.lit(dates)))
        .where(age >= -horizon)
        .groupBy("user_id", "as_of")
        .agg(
            F.count_if(is_recent).alias("active_days"),
            F.count_if(age.between(0, 27)).alias("days_in_4_weeks"),
            F.count_if(is_past).alias("days_ever"),
            F.min(F.when(is_past, age)).alias("days_away"),
            F.max(age).alias("days_known"),
            F.count_if(is_recent & is_registered).alias("recent_registered_days"),
            F.max(F.when(is_past & is_registered, age)).alias("days_since_registering"),
            F.count_if(is_recent & is_subscriber).alias("recent_subscriber_days"),
            F.count_if(is_past & is_subscriber).alias("subscriber_days"),
            F.count_if(is_future).alias("later_days"),
            F.count_if(is_future & is_subscriber).alias("later_subscriber_days"),
        )
        .where(F.col("active_days") > 0)
    )


def _features() -> dict[str, Column]:
    # Smooth the visit rate with a prior of 0.5 visits per month for new readers.
    visit_rate = (F.col("days_ever") + 0.5) / (F.col("days_known") + 30)
    count_cols = [
        "active_days",
        "days_in_4_weeks",
        "days_ever",
        "days_away",
        "days_known",
        "recent_registered_days",
        "days_since_registering",
    ]
    return {f"log_{name}": F.log1p(F.zeroifnull(name)) for name in count_cols} | {
        "log_visit_rate": F.log(visit_rate),
        "log_missed_visits": F.log1p(visit_rate * F.col("days_away")),
        "has_registered": F.isnotnull("days_since_registering").cast("double"),
    }


def _predict(
    activity: DataFrame,
    cutoff: date,
    horizon: int,
    num_snapshots: int,
    eligible: Column,
    outcome: Column,
) -> DataFrame:
    """Train on historical snapshots and score the readers who are eligible at the cutoff."""
    last_labeled_date = cutoff - timedelta(horizon)
    training_dates = [
        last_labeled_date - n * SNAPSHOT_SPACING for n in range(num_snapshots)
    ]
    features = _features()
    snapshots = materialize(
        reader_snapshots(activity, [cutoff, *training_dates], horizon)
        .where(eligible)
        .withColumns(features)
        .select("user_id", "as_of", "active_days", outcome.alias("label"), *features)
    )
    training_df = snapshots.where(F.col("as_of") < cutoff).withColumn(
        "weight", F.lit(1)
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scoring_df = snapshots.where(F.col("as_of") == cutoff)
    predictions = with_predicted_probability(
        scoring_df, "chance", training_df, assembler, PENALTY
    )
    return predictions.select("user_id", "active_days", "label", "chance")


def subscriber_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.LAPSE_CUTOFF,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Score current subscribers by their risk of not visiting in the next four weeks.

    The model trains on all eligible readers at the latest ``snapshots`` dates, four weeks apart.
    """
    predictions = _predict(
        Inputs(spark, data_dir).read(READER_ACTIVITY),
        cutoff,
        LAPSE_DAYS,
        snapshots,
        eligible=F.col("recent_subscriber_days") > 0,
        outcome=F.col("later_days") == 0,
    )
    return predictions.withColumnsRenamed({"label": "lapsed", "chance": "risk"})


def subscription_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.PROPENSITY_CUTOFF,
    snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Score readers who have never subscribed by their probability of subscribing next quarter.

    The model trains on all eligible readers at the latest ``snapshots`` dates, four weeks apart.
    """
    predictions = _predict(
        Inputs(spark, data_dir).read(READER_ACTIVITY),
        cutoff,
        SUBSCRIBE_DAYS,
        snapshots,
        eligible=F.col("subscriber_days") == 0,
        outcome=F.col("later_subscriber_days") > 0,
    )
    return predictions.withColumnsRenamed(
        {"label": "subscribed", "chance": "propensity"}
    )
