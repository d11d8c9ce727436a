"""Identity resolution: group user ids into people or households by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null
from readerpulse.operators.graphs import connected_components
from readerpulse.operators.joins import join_lookup
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS, PAGEVIEWS
from readerpulse.sources.workspace import materialize

# An agent with more users than this is a placeholder id or a public device.
MAX_USERS_PER_AGENT = 50


def build_shared_device_edges(
    pageviews: DataFrame, events: DataFrame, max_users: int
) -> DataFrame:
    """Build an edge from each user of a shared private agent to that agent's minimum user id.

    A pageview id with more than ``max_users`` users is enough to classify all its agents as
    public, so its users are excluded from the join and a null user id flags those agents instead.
    """
    viewers = pageviews.where(all_not_null("pageview_id", "user_id"))
    viewers = viewers.select("pageview_id", "user_id").distinct()
    devices = events.where(all_not_null("pageview_id", "agent_id"))
    devices = devices.select("pageview_id", "agent_id").distinct()
    hot_keys = (
        viewers.groupBy("pageview_id")
        .count()
        .where(F.col("count") > max_users)
        .drop("count")
    )
    filtered_viewers = join_lookup(viewers, hot_keys, "pageview_id", "left_anti")
    agent_users = materialize(
        devices.join(
            filtered_viewers.unionByName(hot_keys, allowMissingColumns=True),
            "pageview_id",
        )
        .select("agent_id", "user_id")
        .distinct()
    )
    shared_private_agents = (
        agent_users.groupBy("agent_id")
        .agg(
            F.min("user_id").alias("target"),
            F.count("user_id").alias("users"),
            F.bool_or(F.isnull("user_id")).alias("crowded"),
        )
        .where(F.col("users").between(2, max_users) & ~F.col("crowded"))
    )
    edges = join_lookup(agent_users, shared_private_agents, "agent_id", "inner")
    return edges.select(F.col("user_id").alias("source"), "target")


def identity_stitching(
    spark: SparkSession, data_dir: str, max_users_per_agent: int = MAX_USERS_PER_AGENT
) -> DataFrame:
    """Group user ids into connected components linked by shared private devices.

    The group id is the group's minimum user id. A user with no shared device is a singleton group.
    """
    inputs = Inputs(spark, data_dir)
    pageviews = inputs.read(PAGEVIEWS)
    edges = build_shared_device_edges(
        pageviews, inputs.read(PAGE_EVENTS), max_users_per_agent
    )
    members = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_users"))
    users = pageviews.where(all_not_null("user_id")).select("user_id").distinct()
    return users.join(
        join_lookup(members, group_sizes, "group_id"), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_users", F.lit(1)).alias("group_users"),
    )
