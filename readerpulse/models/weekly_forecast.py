"""One-week-ahead forecasts of weekly active users."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import WEEKS_PER_YEAR, week_end
from readerpulse.operators.series import fill_gaps
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS

LEVEL_WEEKS = 8
GROWTH_WEEKS = 26
# A prior-year lift of this size is shrunk by half; larger lifts shrink less, smaller ones more.
SHRINKAGE_LIFT_SCALE = 0.3
# Weekly values are clipped to within this fraction of the rolling median, plus Poisson noise.
LEVEL_ADJUSTMENT_RATE = 0.15
NOISE_DEVIATIONS = 3


def forecast_one_week_ahead(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Add a ``predicted`` column to gap-free weekly series, using only prior weeks.

    The forecast is the product of the series' recent level, a growth factor (the recent ratio
    of actuals to levels) and a seasonal factor from the same week last year. Growth and
    seasonality are pooled across all series because individual series are noisy.
    """
    series_window = Window.partitionBy(key).orderBy("week_end")
    week_window = Window.partitionBy("week_end")

    def lag_one_year(column: Column) -> Column:
        return F.lag(column, WEEKS_PER_YEAR).over(series_window)

    baseline = F.percentile("site", 0.5).over(series_window.rowsBetween(-4, 4))
    # Exclude the first week of a series from the lift estimate, as it is usually partial.
    lift = F.when(
        F.row_number().over(series_window) > 1, safe_divide("site", "usual") - 1
    )
    shrinkage = SHRINKAGE_LIFT_SCALE**2 + safe_divide(
        F.lit(NOISE_DEVIATIONS**2), "usual"
    )
    shrunk_lift = F.col("lift") ** 3 / (F.col("lift") ** 2 + shrinkage)

    deseasonalized = F.col(value) / F.col("season")
    median = F.percentile(deseasonalized, 0.5).over(series_window.rowsBetween(-4, 0))
    margin = LEVEL_ADJUSTMENT_RATE * median + NOISE_DEVIATIONS * F.sqrt(median + 1)
    growth_window = series_window.rowsBetween(-GROWTH_WEEKS, -1)
    growth = safe_divide(
        F.sum("site_calm").over(growth_window), F.sum("site_level").over(growth_window)
    )
    predicted = F.zeroifnull("level") * F.coalesce(growth, F.lit(1.0)) * F.col("season")
    return (
        counts.withColumn("site", F.sum(value).over(week_window))
        .withColumn("usual", baseline)
        .withColumn("lift", lift)
        .withColumn("season", 1 + F.zeroifnull(lag_one_year(shrunk_lift)))
        .withColumn(
            "calm",
            F.least(F.greatest(deseasonalized, median - margin), median + margin),
        )
        .withColumn(
            "level", F.avg("calm").over(series_window.rowsBetween(-LEVEL_WEEKS, -1))
        )
        .withColumn(
            "site_calm",
            F.sum(F.when(F.isnotnull("level"), F.col("calm"))).over(week_window),
        )
        .withColumn("site_level", F.sum("level").over(week_window))
        .select(*counts.columns, predicted.alias("predicted"))
    )


def wau_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = defaults.FIRST_WEEK,
    last_week: date = defaults.LAST_WEEK,
) -> DataFrame:
    """Forecast active users per channel for each week in a range, using only prior weeks.

    Return forecasts alongside actuals for the channels seen before ``first_week``.
    """
    channel = "session_channel_2"
    counts = (
        Inputs(spark, data_dir)
        .read(PAGEVIEWS)
        .where(all_not_null("user_id", channel) & (F.col("date") <= last_week))
        .groupBy(channel, week_end("date").alias("week_end"))
        .agg(F.count_distinct("user_id").alias("active_users"))
        .withColumn("first_seen", F.min("week_end").over(Window.partitionBy(channel)))
        .where(F.col("first_seen") < first_week)
        .transform(
            fill_gaps,
            [channel],
            "week_end",
            "active_users",
            step_days=7,
            until=last_week,
        )
    )
    forecast = forecast_one_week_ahead(counts, channel, "active_users")
    forecast = forecast.where(F.col("week_end") >= first_week)
    return forecast.withColumnRenamed("predicted", "predicted_users")
