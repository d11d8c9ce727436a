"""Page-to-page transitions and the graph metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null, safe_divide
from readerpulse.operators.events import each_event_once, filter_site_events
from readerpulse.operators.graphs import shortest_path_lengths, page_rank
from readerpulse.operators.joins import join_lookup
from readerpulse.operators.sessions import with_previous_event
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CATALOG, PAGE_EVENTS
from readerpulse.sources.workspace import materialize


def get_page_arrivals(events: DataFrame) -> DataFrame:
    """Return the agent, ``source`` page and ``target`` page of each event.

    ``source`` is the page of the agent's previous event if that was a different page in the
    same visit, in which case the row is a transition. Otherwise ``source`` is null.
    """
    valid_events = filter_site_events(events).where(
        all_not_null("agent_id", "ga_id", "event_time")
    )
    deduplicated = each_event_once(valid_events, "agent_id", "ga_id", "event_time")
    lagged_events = with_previous_event(
        deduplicated, "agent_id", "event_time", "event_id", "ga_id"
    )
    source = F.nullif("previous", "ga_id").alias("source")
    return lagged_events.select("agent_id", source, F.col("ga_id").alias("target"))


def _read_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_page_arrivals(Inputs(spark, data_dir).read(PAGE_EVENTS)).where(
        all_not_null("source")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions per page pair, with each pair's share of its source page's total."""
    transitions = materialize(
        _read_page_transitions(spark, data_dir)
        .groupBy(F.col("source").alias("from_ga_id"), F.col("target").alias("to_ga_id"))
        .agg(F.count("*").alias("moves"), F.count_distinct("agent_id").alias("agents"))
    )
    # Use a join instead of a window to avoid skew: a home page can lead to every other page.
    outbound_totals = transitions.groupBy("from_ga_id").agg(
        F.sum("moves").alias("departures")
    )
    return (
        join_lookup(transitions, outbound_totals, "from_ga_id")
        .withColumn("move_share", safe_divide("moves", "departures"))
        .drop("departures")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the observed transitions. The scores sum to 1."""
    edges = (
        _read_page_transitions(spark, data_dir)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges).toDF("ga_id", "importance")


def click_depth_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest observed transitions from a home page to each page; null if unreachable."""
    inputs = Inputs(spark, data_dir)
    edges = materialize(
        get_page_arrivals(inputs.read(PAGE_EVENTS)).drop("agent_id").distinct()
    )
    home_pages = inputs.read(PAGE_CATALOG).where(
        F.col("page_type") == vocabulary.HOME_PAGE_TYPE
    )
    depths = shortest_path_lengths(
        edges, home_pages.select(F.col("ga_id").alias("node"))
    )
    pages = edges.select(F.col("target").alias("ga_id")).distinct()
    return pages.join(depths.toDF("ga_id", "depth"), "ga_id", "left")
