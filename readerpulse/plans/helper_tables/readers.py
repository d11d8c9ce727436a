"""Reader type history for each user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import READER_ACTIVITY
from readerpulse.sources.stored import StoredTable


def build_reader_type_periods(reader_activity: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods from each user's highest-ranked reader type per active day.

    A period is valid until the next one starts; inactive days don't end it. The windows run over
    one row per user and day, so partition size is bounded by the number of days.
    """
    ranked_types = F.lit(list(vocabulary.READER_TYPES))
    daily_ranks = (
        reader_activity.where(all_not_null("user_id", "date"))
        .where(F.col("reader_type").isin(*vocabulary.READER_TYPES))
        .groupBy("user_id", "date")
        .agg(
            F.max(F.array_position(ranked_types, F.col("reader_type")))
            .cast("int")
            .alias("step")
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    period_starts = daily_ranks.withColumns(
        {
            "day_number": F.row_number().over(user_window),
            "day_count": F.count("*").over(Window.partitionBy("user_id")),
            "previous_step": F.lag("step", default=0).over(user_window),
        }
    ).where(F.col("step") != F.col("previous_step"))
    next_start = F.coalesce(
        F.lead("day_number").over(user_window), F.col("day_count") + 1
    )
    return period_starts.select(
        "user_id",
        F.col("date").alias("valid_from"),
        F.lead("date").over(user_window).alias("valid_to"),
        F.element_at(ranked_types, F.col("step")).alias("reader_type"),
        (next_start - F.col("day_number")).alias("active_days"),
    )


def reader_type_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the periods during which each reader was anonymous, registered or a subscriber."""
    periods = build_reader_type_periods(Inputs(spark, data_dir).read(READER_ACTIVITY))
    return StoredTable(spark, target).replace(periods)
