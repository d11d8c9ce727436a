"""Approximate quantiles and heavy hitters of the raw events, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import month_start, seconds_between
from readerpulse.functions.traffic import strip_query_and_fragment
from readerpulse.operators.events import filter_site_events
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS

DELAY_PERCENTILES = (50, 95, 99)
# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000

HEAVY_HITTER_MIN_SHARE = 0.001
# A frequent-items sketch of this size has 2**16 slots, and its count error is at most
# 3.5 / 2**16 of the total row count.
MAX_TRACKED_URLS = 49152
COUNT_ERROR = 3.5 / 2**16


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency from device to collector, per month and app.

    The delay can be negative when a device's clock runs ahead.
    """
    delay = seconds_between("event_time", "_pt")
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    percentile_cols = {
        f"p{percentile}_seconds": F.col("delays")[index]
        for index, percentile in enumerate(DELAY_PERCENTILES)
    }
    return (
        Inputs(spark, data_dir)
        .read(PAGE_EVENTS)
        .where(all_not_null("event_time"))
        .groupBy(month_start("_pt").alias("month_start"), "source_app")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(delay, quantiles, PERCENTILE_ACCURACY).alias("delays"),
        )
        .withColumns(percentile_cols)
        .drop("delays")
    )


def frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs with at least 0.1% of a month's requests, with approximate counts.

    The threshold is lowered by the sketch's maximum error to avoid false negatives. Sketches
    are aggregated per day and then merged per month to distribute the work.
    """
    min_share = HEAVY_HITTER_MIN_SHARE - COUNT_ERROR
    top_k = F.lit(int(1 / (min_share - COUNT_ERROR)) + 1)
    max_tracked = F.lit(MAX_TRACKED_URLS)
    daily_sketch = F.call_function(
        "approx_top_k_accumulate", strip_query_and_fragment("url.raw"), max_tracked
    )
    monthly_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_urls = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        filter_site_events(Inputs(spark, data_dir).read(PAGE_EVENTS))
        .where(all_not_null("url.raw"))
        .groupBy("date")
        .agg(daily_sketch.alias("sketch"), F.count("*").alias("day_rows"))
        .groupBy(month_start("date").alias("month_start"))
        .agg(monthly_sketch.alias("sketch"), F.sum("day_rows").alias("month_rows"))
        .select(
            "month_start",
            F.inline(top_urls).alias("address", "approx_rows"),
            "month_rows",
        )
        .where(F.col("approx_rows") >= min_share * F.col("month_rows"))
    )
