"""Data quality checks for the source tables, and reconciliation between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse.functions.bands import Band, quartiles
from readerpulse.functions.columns import all_not_null, safe_divide, total
from readerpulse.functions.dates import month_start, week_end
from readerpulse.functions.rules import first_match
from readerpulse.operators.events import filter_site_events
from readerpulse.operators.joins import union_by_name
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.workspace import materialize

# Two user counts agree when their relative difference is below 1 / AGREEMENT_DIVISOR.
AGREEMENT_DIVISOR = 1000


def _profile_keys(df: DataFrame, table: schemas.SourceTable) -> DataFrame:
    """Return the row count (``rows``) and distinct row count (``versions``) for each key."""
    if table is schemas.PAGE_EVENTS:
        # Hash long URLs and interaction lists to compare them in full while shuffling only a digest.
        nested_json = F.to_json(
            F.struct("url", "interactions"), {"ignoreNullFields": "false"}
        )
        df = df.withColumn("nested", F.unhex(F.sha2(nested_json, 256))).drop(
            "url", "interactions"
        )
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*table.key)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .select(
            F.lit(table.name).alias("table_name"),
            all_not_null(*table.key).alias("keyed"),
            "rows",
            "versions",
        )
    )


def source_tables_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source table for null keys, duplicate rows and keys with conflicting rows.

    A missing or mistyped column raises ``SchemaError``; other issues are reported as counts.
    """
    inputs = Inputs(spark, data_dir)
    inputs.check(*schemas.SOURCE_TABLES)
    key_stats = union_by_name(
        _profile_keys(inputs.read(table), table) for table in schemas.SOURCE_TABLES
    )
    table_names = F.lit([table.name for table in schemas.SOURCE_TABLES])
    all_tables = spark.range(1, numPartitions=1).select(
        F.explode(table_names).alias("table_name")
    )
    has_key = F.col("keyed")
    row_count = F.col("rows")
    version_count = F.col("versions")
    return (
        key_stats.unionByName(all_tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(~has_key, row_count)).alias("null_key_rows"),
            total(row_count - version_count).alias("repeated_rows"),
            F.count_if(has_key & (version_count > 1)).alias("conflicting_keys"),
        )
    )


def _union_with_source_flags(sources: dict[str, DataFrame], *columns: str) -> DataFrame:
    """Union ``columns`` across sources, dropping rows with nulls and adding a flag per source."""
    return union_by_name(
        df.where(all_not_null(*columns)).select(
            *columns, *(F.lit(flag == source_name).alias(flag) for flag in sources)
        )
        for source_name, df in sources.items()
    )


def wau_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly user counts between pageviews and reader activity, with a 0.1% tolerance."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "viewed": inputs.read(schemas.PAGEVIEWS),
        "active": inputs.read(schemas.READER_ACTIVITY),
    }
    in_pageviews = F.col("viewed")
    in_activity = F.col("active")
    weekly_counts = (
        _union_with_source_flags(sources, "user_id", "date")
        .groupBy(week_end("date").alias("week_end"), "user_id")
        .agg(*(F.bool_or(flag).alias(flag) for flag in sources))
        .groupBy("week_end")
        .agg(
            F.count_if(in_pageviews).alias("pageview_users"),
            F.count_if(in_activity).alias("activity_users"),
            F.count_if(in_pageviews & ~in_activity).alias("only_pageviews"),
            F.count_if(in_activity & ~in_pageviews).alias("only_activity"),
        )
    )
    difference = F.col("activity_users") - F.col("pageview_users")
    return weekly_counts.withColumns(
        {
            "relative_difference": safe_divide(difference, "pageview_users"),
            "agrees": AGREEMENT_DIVISOR * F.abs(difference) < F.col("pageview_users"),
        }
    )


def pageview_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's pageview IDs by which of the three sources contain them.

    This exposes the unmatched rows that report joins drop or assign to a null week.
    """
    inputs = Inputs(spark, data_dir)
    sources = {
        "in_pageviews": inputs.read(schemas.PAGEVIEWS),
        "in_user_types": inputs.read(schemas.USER_TYPES),
        "in_events": filter_site_events(inputs.read(schemas.PAGE_EVENTS)),
    }
    return (
        _union_with_source_flags(sources, "pageview_id", "date")
        .groupBy("pageview_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *(F.bool_or(flag).alias(flag) for flag in sources),
        )
        .groupBy(week_end("first_date").alias("week_end"), *sources)
        .agg(
            F.count("*").alias("num_pv"),
            F.count_if(F.col("first_date") < F.col("last_date")).alias("several_dates"),
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly page counts and pageviews by catalog match status."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.read(schemas.PAGE_CATALOG).groupBy("ga_id")
    pages = pages.agg(F.count_distinct("page_type").alias("types"))
    traffic = (
        inputs.read(schemas.PAGE_CTR)
        .where(all_not_null("date"))
        .groupBy("ga_id", month_start("date").alias("month_start"))
        .agg(total("num_pv").alias("num_pv"))
    )
    status_rules = [
        (F.isnull("ga_id"), "no_id"),
        (F.isnull("types"), "unlisted"),
        (F.col("types") == 0, "untyped"),
        (F.col("types") > 1, "ambiguous"),
    ]
    return (
        traffic.join(pages, "ga_id", "left")
        .groupBy(
            "month_start", first_match(status_rules, F.lit("typed")).alias("status")
        )
        .agg(F.count("ga_id").alias("page_count"), F.sum("num_pv").alias("num_pv"))
    )


def heavy_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return agents (devices) whose weekly pageview count exceeds that week's upper outlier fence.

    These are mostly crawlers and IDs shared by many devices. Exact quartiles are computed from
    each week's histogram of pageview counts, which avoids sorting the agents.
    """
    agent_counts = materialize(
        filter_site_events(Inputs(spark, data_dir).read(schemas.PAGE_EVENTS))
        .where(all_not_null("agent_id", "pageview_id"))
        .groupBy(week_end("date").alias("week_end"), "agent_id")
        .agg(F.count_distinct("pageview_id").alias("num_pv"))
    )
    histogram = agent_counts.groupBy("week_end", "num_pv").agg(
        F.count("*").alias("agents")
    )
    weekly_stats = histogram.groupBy("week_end").agg(
        Band.of(quartiles("num_pv", F.col("agents"))).upper_fence.alias("upper_fence"),
        F.sum(F.col("num_pv") * F.col("agents")).alias("week_pv"),
    )
    return (
        agent_counts.join(F.broadcast(weekly_stats), "week_end")
        .where(F.col("num_pv") > F.col("upper_fence"))
        .withColumn("traffic_share", safe_divide("num_pv", "week_pv"))
        .drop("week_pv")
    )
