"""Forecast one year of monthly scorecard metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.periods import Period
from readerpulse.plans.scorecard.metrics import METRICS, compute_monthly_actuals
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FORECAST

LEARNED_SCENARIO = "learned forecast"
# Metrics that can be negative. Seasonality is additive for these and multiplicative for the rest.
SIGNED_METRICS = ("net_adds",)
# Rates per view, click or session. Sessions per reader is excluded because it grows with loyalty.
RATE_METRICS = ("search_review_ctr", "epc", "pages_per_session", "total_ctr")
# Each candidate trend is linear in one of these powers of the metric, from steady to fast growth.
TREND_POWERS = (1.0, 0.5, 0.25)
# A seasonal effect seen once is shrunk by half at this multiple of the median absolute residual.
SHRINKAGE_RESIDUAL_SCALE = 3


def _is_signed() -> Column:
    return F.col("metric").isin(*SIGNED_METRICS)


def _trend(time: Column) -> Column:
    line = F.col("origin") + F.col("slope") * time
    return F.when(_is_signed(), line).otherwise(
        F.greatest(line, F.lit(0)) ** (1 / F.col("power"))
    )


def _seasonal_scale(time: Column) -> Column:
    return F.when(_is_signed(), 1.0).otherwise(_trend(time))


def _with_candidate_trends(history: DataFrame) -> DataFrame:
    """Replicate each metric's history per candidate trend: ``power``, ``origin`` and ``slope``.

    The slope is the median year-over-year change, which is robust to seasonality and outlier
    months. With under a year of history it is the median month-over-month change, and only the
    linear trend is fitted, since curvature can't be distinguished from seasonality. In that case
    rate metrics are assumed flat, as they don't grow with the audience.
    """
    candidate_window = Window.partitionBy("metric", "power")
    level, time = F.col("level"), F.col("time")

    def monthly_change(months: int) -> Column:
        lagged_level = F.max(level).over(
            candidate_window.orderBy(time).rangeBetween(-months, -months)
        )
        return (level - lagged_level) / months

    changes = {"on_year": monthly_change(12), "on_month": monthly_change(1)}
    fallback_slope = F.when(~F.col("metric").isin(*RATE_METRICS), F.col("on_month"))
    return (
        history.withColumn("power", F.explode(F.lit(list(TREND_POWERS))))
        .withColumn("level", F.sign("actual") * F.abs("actual") ** F.col("power"))
        .withColumns(changes)
        .withColumns({name: F.median(name).over(candidate_window) for name in changes})
        .where((F.col("power") == 1) | (F.isnotnull("on_year") & ~_is_signed()))
        .withColumn("slope", F.coalesce("on_year", fallback_slope, F.lit(0.0)))
        .withColumn(
            "origin", F.median(level - F.col("slope") * time).over(candidate_window)
        )
    )


def forecast_months(actuals: DataFrame, year: int) -> DataFrame:
    """Forecast a ``value`` per ``metric`` for each month of ``year`` from monthly ``actual`` values.

    Seasonal effects are estimated from each candidate trend's residuals and shrunk where they
    could be noise. The candidates are then averaged, weighted by how well they fit the history.
    """
    time = F.col("time")
    month = F.col("month")
    fit_error = F.col("misfit")
    fit_cols = ["metric", "power", "origin", "slope", "misfit"]
    mean_residual = F.avg("departure")
    shrinkage = (SHRINKAGE_RESIDUAL_SCALE * fit_error) ** 2 / F.count("*")
    candidates = (
        actuals.where(all_not_null("year", "month", "actual"))
        .withColumn("time", 12 * (F.col("year") - year) + month)
        .transform(_with_candidate_trends)
        .withColumn(
            "departure",
            safe_divide(F.col("actual") - _trend(time), _seasonal_scale(time)),
        )
        .withColumn(
            "misfit",
            F.median(F.abs("departure")).over(Window.partitionBy(*fit_cols[:2])),
        )
        .groupBy(*fit_cols, month)
        .agg(
            safe_divide(mean_residual**3, mean_residual**2 + shrinkage).alias("season")
        )
        .groupBy(*fit_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "season"))).alias(
                "seasons"
            )
        )
    )
    value = _trend(month) + _seasonal_scale(month) * F.zeroifnull(
        F.try_element_at("seasons", month)
    )
    weight = F.greatest(fit_error, F.lit(1e-12)) ** -2
    return (
        candidates.withColumn(
            "month", F.explode(F.sequence(F.lit(1), F.lit(12).cast("long")))
        )
        .groupBy("metric", month)
        .agg(safe_divide(F.sum(weight * value), F.sum(weight)).alias("value"))
    )


def scorecard_metric_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    history_start: date = defaults.HISTORY_START,
    year: int | None = None,
) -> DataFrame:
    """Forecast a year of monthly values for the 13 metrics from the closed months to date.

    ``year`` defaults to the year after the run date. The output matches the schema of the manually
    maintained forecast table, so it can be appended to it. The two engagement ratios are derived
    from the forecast counts to keep each row consistent. With a year of history or less, the
    pageview and session slopes diverge, so pageviews are derived from sessions instead.
    """
    year = year or run_date.year + 1
    closed_period = Period(history_start, Period.month_before(run_date).last)
    forecasts = forecast_months(
        compute_monthly_actuals(Inputs(spark, data_dir), closed_period), year
    )

    def pivot_metric(name: str) -> Column:
        value = F.max(F.when(F.col("metric") == name, F.col("value")))
        is_count = FORECAST.schema[name].dataType.typeName() == "long"
        return (F.round(value).cast("long") if is_count else value).alias(name)

    derived = {"sessions_per_reader": safe_divide("sessions", "readers")}
    if (closed_period.last - closed_period.first).days > 365:
        derived["pages_per_session"] = safe_divide("pv", "sessions")
    else:
        derived["pv"] = F.round(F.col("sessions") * F.col("pages_per_session")).cast(
            "long"
        )
    labels = {"year": F.lit(year).cast("long"), "metric_type": F.lit(LEARNED_SCENARIO)}
    pivoted = forecasts.groupBy("month").agg(*map(pivot_metric, METRICS))
    return pivoted.withColumns(derived | labels).select(*FORECAST.schema.names)
