"""Monthly business scorecard, month-close and forecast variance reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import month_from_parts
from readerpulse.functions.periods import Period
from readerpulse.plans.scorecard.blocks import MONTH_KEY
from readerpulse.plans.scorecard.metrics import (
    METRICS,
    compute_monthly_actuals,
    compute_monthly_metrics,
    unpivot_metrics,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FORECAST
from readerpulse.sources.stored import WriteDistribution, StoredTable


def _get_metric_fields() -> list[StructField]:
    return [FORECAST.schema[name] for name in METRICS]


def _cast_to_forecast_schema(prefix: str = "") -> list[Column]:
    """Return the 13 metric columns, cast and aliased to match the forecast schema."""
    return [
        F.col(prefix + field.name).cast(field.dataType).alias(field.name)
        for field in _get_metric_fields()
    ]


def build_scenario_rows(metrics: DataFrame, year: int) -> DataFrame:
    """Reshape monthly metrics into scenario rows for ``year``, identified by ``metric_type``.

    Months in ``year`` produce actuals and year-to-date rows. Prior-year months are shifted
    forward one year to align with them.
    """

    def build_scenario(label: str, prefix: str = "") -> Column:
        return F.struct(
            F.lit(label).alias("metric_type"), *_cast_to_forecast_schema(prefix)
        )

    scenarios = F.when(
        F.col("year") == year,
        F.array(build_scenario("actuals"), build_scenario("YTD averages", "ytd_")),
    ).when(F.col("year") == year - 1, F.array(build_scenario("prior year")))
    return metrics.select(
        F.lit(year).cast("long").alias("year"), "month", F.inline(scenarios)
    )


def scorecard(metrics: DataFrame, forecast: DataFrame, year: int) -> DataFrame:
    """Union computed scenarios for ``year`` with all forecast scenarios and add ``month_year``."""
    valid_forecast = forecast.where(all_not_null("metric_type"))
    scenarios = build_scenario_rows(metrics, year).unionByName(valid_forecast)
    return scenarios.withColumn("month_year", month_from_parts("year", "month"))


def _publish(
    inputs: Inputs, period: Period, year: int, target: str | None
) -> DataFrame:
    scorecard_df = scorecard(
        compute_monthly_metrics(inputs, period), inputs.read(FORECAST), year
    )
    return StoredTable(
        inputs.spark, target, "month_year", WriteDistribution.SUMMARY
    ).replace(scorecard_df)


def monthly_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    target: str | None = None,
) -> DataFrame:
    """Publish the monthly review scorecard: the previous month's 13 metrics and the forecast.

    Only that month's facts are read, so year-to-date values cover little more than the month,
    and a January run reports December only as ``prior year``. Overwrites the whole table.
    """
    return _publish(
        Inputs(spark, data_dir), Period.month_before(run_date), run_date.year, target
    )


def monthly_scorecard_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    history_start: date = defaults.HISTORY_START,
    target: str | None = None,
) -> DataFrame:
    """Publish the scorecard for every closed month, with full year-to-date and prior-year rows."""
    period = Period(history_start, Period.month_before(run_date).last)
    return _publish(Inputs(spark, data_dir), period, run_date.year, target)


def scorecard_month_close(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.MONTH_CLOSE_RUN_DATES,
    target: str | None = None,
) -> DataFrame:
    """Upsert the month before each run date into a persistent table of actuals.

    Other months are unchanged, and an interrupted run loses no months. Returns the whole table.
    """
    inputs = Inputs(spark, data_dir)
    table = StoredTable(spark, target, "month_year", WriteDistribution.SUMMARY)
    columns = [
        month_from_parts("year", "month").alias("month_year"),
        *_cast_to_forecast_schema(),
    ]
    schema = StructType([StructField("month_year", DateType()), *_get_metric_fields()])
    for run_date in run_dates:
        month = Period.month_before(run_date)
        actuals = compute_monthly_metrics(inputs, month).select(*columns)
        table.replace_where(actuals, month.contains("month_year"), [month.first])
    return table.read(schema)


def forecast_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric's monthly actuals with each forecast scenario.

    If a scenario has multiple rows for a month, their values are averaged before comparison.
    """
    inputs = Inputs(spark, data_dir)
    scenario_keys = [*MONTH_KEY, "metric_type"]
    forecast = (
        unpivot_metrics(
            inputs.read(FORECAST).where(all_not_null(*scenario_keys)),
            scenario_keys,
            "planned",
        )
        .groupBy(*scenario_keys, "metric")
        .agg(F.avg("planned").alias("planned"))
    )
    return forecast.join(
        compute_monthly_actuals(inputs), [*MONTH_KEY, "metric"], "left"
    ).select(
        *scenario_keys,
        "metric",
        "planned",
        "actual",
        (F.col("actual") - F.col("planned")).alias("difference"),
        safe_divide("actual", "planned").alias("attainment"),
    )
