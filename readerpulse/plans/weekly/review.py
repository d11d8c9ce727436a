"""Key metrics for the weekly business review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import all_not_null, named, safe_divide
from readerpulse.functions.dates import DAYS_IN_52_WEEKS, week_end
from readerpulse.functions.traffic import concat_session_key
from readerpulse.operators.joins import union_by_name
from readerpulse.operators.series import history_weeks_window, lag_by_days
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs


def _aggregate_weekly_metrics(facts: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate to one row per week and metric, flagging partial weeks and dropping nulls."""
    metric_cols = {name: metric.cast("double") for name, metric in metrics.items()}
    metric_window = Window.partitionBy("metric")
    is_partial = (
        F.min("first_day").over(metric_window) > F.date_sub("week_end", 6)
    ) | (F.max("last_day").over(metric_window) < F.col("week_end"))
    return (
        facts.where(all_not_null("date"))
        .groupBy(week_end("date").alias("week_end"))
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            *named(metric_cols)
        )
        .unpivot(
            ["week_end", "first_day", "last_day"], list(metrics), "metric", "value"
        )
        .select("week_end", "metric", "value", is_partial.alias("is_partial"))
        .where(all_not_null("value"))
    )


def weekly_business_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's traffic and revenue metrics per week, with historical comparisons.

    Each row includes the prior-week and prior-year values and the trailing 13-week floor and
    ceiling, so metrics can be reviewed before month-end close. Weeks only partly covered by the
    source's date range are flagged as partial, get no movement label and are excluded from bands.
    """
    inputs = Inputs(spark, data_dir)
    logged_in_user_id = F.when(
        F.col("reader_type") != vocabulary.ANONYMOUS, F.col("user_id")
    )
    clicks = F.sum("num_pclicks")
    earnings = F.sum("affiliate_earnings")
    reader_count = F.count_distinct("user_id")
    pageview_count = F.count_distinct("pageview_id")
    session_count = F.count_distinct(concat_session_key("user_id", "session_index"))
    is_search_review = (F.col("session_channel_1") == "Search") & (
        F.col("content_type_1") == "Review"
    )
    search_sums = (
        F.sum(F.when(is_search_review, F.col(name)))
        for name in ("num_pclicks", "num_pv")
    )
    weekly_metrics = union_by_name(
        [
            _aggregate_weekly_metrics(
                inputs.read(schemas.PAGEVIEWS),
                readers=reader_count,
                pv=pageview_count,
                sessions=session_count,
                sessions_per_reader=safe_divide(session_count, reader_count),
                pages_per_session=safe_divide(pageview_count, session_count),
            ),
            _aggregate_weekly_metrics(
                inputs.read(schemas.READER_ACTIVITY),
                logged_in_users=F.count_distinct(logged_in_user_id),
            ),
            _aggregate_weekly_metrics(
                inputs.read(schemas.PAGE_CTR),
                pclicks=clicks,
                total_ctr=safe_divide(clicks, F.sum("num_pv")),
                search_review_ctr=safe_divide(*search_sums),
            ),
            _aggregate_weekly_metrics(
                inputs.read(schemas.PAGE_EARNINGS),
                aff_revenue=earnings,
                epc=safe_divide(earnings, F.sum("product_clicks")),
            ),
        ]
    )
    is_complete = ~F.col("is_partial")
    history_window = history_weeks_window(["metric"], "week_end")
    band = Band.of(quartiles(F.when(is_complete, F.col("value"))).over(history_window))
    return weekly_metrics.withColumns(
        {
            "prior_week": lag_by_days("value", ["metric"], "week_end", 7),
            "prior_year": lag_by_days(
                "value", ["metric"], "week_end", DAYS_IN_52_WEEKS
            ),
            "past_90_floor": band.floor,
            "past_90_ceiling": band.ceiling,
            "movement": F.when(is_complete, band.movement("value")),
        }
    )
