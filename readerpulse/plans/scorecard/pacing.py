"""Daily month-to-date (MTD) pacing for the scorecard's volume metrics.

Each source is first aggregated to change points: a ``metric``, a ``date`` on which its
``mtd_value`` may have changed, and a ``last_date`` up to which the source is known to have rows.
Window functions run only on these change points, whose count is bounded by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.functions.dates import month_from_parts, month_start
from readerpulse.functions.traffic import concat_session_key
from readerpulse.operators.joins import union_by_name
from readerpulse.plans.scorecard.blocks import MONTH_KEY, count_accounts_by_snapshot
from readerpulse.plans.scorecard.metrics import unpivot_metrics
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.workspace import materialize

MTD_COLUMNS = ["metric", "date", "mtd_value", "last_date"]


def _month_to_date_window() -> WindowSpec:
    return Window.partitionBy("metric", month_start("date")).orderBy("date")


def _compute_mtd_totals(daily_df: DataFrame) -> DataFrame:
    running_total = F.sum("added").over(_month_to_date_window()).cast("double")
    return daily_df.withColumn("mtd_value", running_total).select(*MTD_COLUMNS)


def _compute_audience_mtd(pageviews: DataFrame) -> DataFrame:
    """Compute MTD distinct counts as running sums, counting each ID on its first date per month."""
    entity_ids = pageviews.where(all_not_null("date")).select(
        "date",
        F.col("user_id").alias("readers"),
        F.col("pageview_id").alias("pv"),
        concat_session_key("user_id", "session_index").alias("sessions"),
    )
    return _compute_mtd_totals(
        entity_ids.unpivot("date", None, "metric", "member")
        .groupBy("metric", "member", month_start("date"))
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .groupBy("metric", F.col("first_date").alias("date"))
        .agg(F.count("member").alias("added"), F.max("last_date").alias("last_date"))
    )


def _compute_additive_mtd(facts: DataFrame, column: str, metric: str) -> DataFrame:
    daily_df = (
        facts.where(all_not_null("date"))
        .groupBy("date")
        .agg(F.sum(column).alias("added"))
    )
    return _compute_mtd_totals(
        daily_df.withColumns({"metric": F.lit(metric), "last_date": F.col("date")})
    )


def _compute_net_adds_mtd(snapshots: DataFrame) -> DataFrame:
    snapshot_date = F.col("snapshot_date")
    net_adds = F.col("level") - F.first("level").over(_month_to_date_window())
    return (
        count_accounts_by_snapshot(snapshots)
        .withColumns(
            {
                "metric": F.lit("net_adds"),
                "date": snapshot_date,
                "last_date": snapshot_date,
            }
        )
        .withColumn("mtd_value", net_adds.cast("double"))
        .select(*MTD_COLUMNS)
    )


def _forward_fill_daily(change_points: DataFrame) -> DataFrame:
    """Forward-fill change points to daily rows, without carrying values past month end."""
    metric_window = Window.partitionBy("metric")
    day_before_next = F.date_sub(F.lead("date").over(metric_window.orderBy("date")), 1)
    fill_end_date = F.coalesce(day_before_next, F.max("last_date").over(metric_window))
    is_same_month = month_start("day") == month_start("date")
    return (
        change_points.withColumn("days", F.datediff(fill_end_date, "date"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "days")))
        .withColumn("day", F.date_add("date", "offset"))
        .withColumn("mtd_value", F.when(is_same_month, F.col("mtd_value")))
        .select(F.col("day").alias("date"), "metric", "mtd_value")
    )


def month_to_date_pacing(
    spark: SparkSession, data_dir: str, scenario: str = "budget"
) -> DataFrame:
    """Compare daily month-to-date values with the prior year and the budget.

    Covers readers, pageviews, sessions, product clicks, revenue and net adds for every day in each
    source's date range. The month-end value matches the scorecard, and days before a month's
    first row are null. ``scenario`` selects the forecast scenario to use as the budget.
    """
    inputs = Inputs(spark, data_dir)
    change_points = [
        _compute_audience_mtd(inputs.read(schemas.PAGEVIEWS)),
        _compute_additive_mtd(inputs.read(schemas.PAGE_CTR), "num_pclicks", "pclicks"),
        _compute_additive_mtd(
            inputs.read(schemas.PAGE_EARNINGS), "affiliate_earnings", "aff_revenue"
        ),
        _compute_net_adds_mtd(inputs.read(schemas.SUBSCRIBER_SNAPSHOTS)),
    ]
    daily_mtd = materialize(_forward_fill_daily(union_by_name(change_points)))
    prior_year_mtd = daily_mtd.toDF("year_before", "metric", "prior_year_mtd")
    forecast = inputs.read(schemas.FORECAST).where(F.col("metric_type") == scenario)
    budgets = (
        unpivot_metrics(forecast, MONTH_KEY, "budget")
        .groupBy(month_from_parts(*MONTH_KEY).alias("month_start"), "metric")
        .agg(F.avg("budget").alias("budget"))
    )
    return (
        daily_mtd.withColumn("year_before", F.add_months("date", -12))
        .withColumn("month_start", month_start("date"))
        .join(prior_year_mtd, ["year_before", "metric"], "left")
        .join(budgets, ["month_start", "metric"], "left")
        .select(*daily_mtd.columns, "prior_year_mtd", "budget")
        .withColumn("attainment", safe_divide("mtd_value", "budget"))
    )
