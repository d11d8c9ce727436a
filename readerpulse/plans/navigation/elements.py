"""Reader interactions with page elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.dates import month_start
from readerpulse.functions.traffic import is_product_click
from readerpulse.operators.events import (
    each_event_once,
    flat_interactions,
    filter_site_events,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS


def interaction_element_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly interactions by module and element.

    Helps find product links whose names don't match the click pattern, e.g. because of case.
    """
    events = filter_site_events(Inputs(spark, data_dir).read(PAGE_EVENTS))
    interaction_events = events.where(F.array_size("interactions") > 0)
    month = month_start("date").alias("month_start")
    return (
        each_event_once(interaction_events, month, "pageview_id", "interactions")
        .transform(flat_interactions, "month_start", "pageview_id")
        .groupBy("month_start", "module_name", "element_name")
        .agg(
            F.count("*").alias("interaction_count"),
            F.count_distinct("pageview_id").alias("num_pv"),
        )
        .withColumn(
            "is_product_click", is_product_click("element_name").eqNullSafe(True)
        )
    )
