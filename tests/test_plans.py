"""Test the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.periods import Period
from readerpulse.operators.joins import (
    join_lookup,
    join_salted,
    bloom_semi_join,
    salt_skewed_keys,
)
from readerpulse.operators.sessions import with_first_touch, with_previous_event
from readerpulse.plans import (
    attribution,
    estimates,
    ingest,
    quality,
    revenue,
    scorecard,
    weekly,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_EVENTS, PAGEVIEWS
from tests.support.tables import event, view

NO_BROADCAST_OR_COALESCE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, settings) -> DataFrame:
    """Return events spaced one minute apart, half of which share a single hot key."""
    settings(NO_BROADCAST_OR_COALESCE_SETTINGS)
    row_id = F.col("id")
    event_time = F.lit("2022-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        mins=row_id.cast("int")
    )
    key = F.when(row_id % 2 == 0, 0).otherwise(row_id % 5000)
    return spark.range(60_000, numPartitions=12).withColumns(
        {"key": key, "at": event_time}
    )


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_ids = (
        df.select(column, F.spark_partition_id().alias("task")).toPandas().task
    )
    return partition_ids.value_counts(normalize=True).max()


def test_weekly_report_scans_each_input_once_with_date_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(weekly.subscriber_wau_exact(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert "GreaterThanOrEqual(date,2022-09-26)" in plan
    assert "GreaterThanOrEqual(ingest_time,2022-09-26T00:00)" in plan
    assert "LessThan(ingest_time,2022-12-26T00:00)" in plan


def test_inputs_bucketed_by_pageview_join_without_shuffle(
    spark, odd_dir, plan_of, settings
):
    spark.sql("CREATE DATABASE bucketed")
    for name in ("pageviews", "user_types", "entitlements"):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        df.write.bucketBy(8, "pageview_id").saveAsTable(f"bucketed.{name}")
    settings(
        NO_BROADCAST_OR_COALESCE_SETTINGS
        | {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
    shuffle = "Exchange hashpartitioning(pageview_id"
    for job in (weekly.weekly_active_users_report, weekly.subscriber_wau_exact):
        assert shuffle in plan_of(job(spark, odd_dir))
        assert shuffle not in plan_of(job(spark, "catalog:bucketed"))


def test_click_counts_use_nested_schema_pruning(spark, sample_dir, plan_of):
    plan = plan_of(quality.attribution_fanout_check(spark, sample_dir))
    [schema] = re.findall(r"ReadSchema: (struct<event_id.*)", plan)
    assert (
        "interactions:array<struct<module:struct<element:struct<name:string>>>>"
        in schema
    )
    assert "url" not in schema


def test_top_pages_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(revenue.top_earning_pages(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        weekly.weekly_active_users_report,
        weekly.weekly_segment_cube,
        weekly.subscribers_onsite_share,
        scorecard.forecast_variance,
        attribution.channel_attribution,
        attribution.pageview_first_touch,
        estimates.approx_audience_carryover,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_first_touch_spreads_skewed_session_across_partitions(skewed):
    first_touch_df = with_first_touch(
        skewed, ["key"], ["id"], {"id": "first"}, spread_by="id"
    )
    assert largest_task_share(first_touch_df, "first") < 0.15


def test_previous_event_spreads_hot_key_across_partitions(skewed):
    lagged_df = with_previous_event(skewed, "key", "at", "id", "id")
    assert largest_task_share(lagged_df, "previous") < 0.2
    assert lagged_df.where("key = 0 AND previous = id - 2").count() == 29_999


def test_lookup_join_splits_hot_key(skewed, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(lookup_df, "key"), "id") > 0.5
    assert (
        largest_task_share(join_lookup(skewed, lookup_df, "key", "inner"), "id") < 0.2
    )


def test_salted_join_spreads_fanout_across_partitions(spark, skewed):
    lookup_df = spark.range(10).select(
        (F.col("id") % 2).alias("key"), F.col("id").alias("match")
    )
    joined_df = join_salted(skewed, lookup_df, "key", spread_by="id")
    assert largest_task_share(joined_df, "match") < 0.2
    assert joined_df.count() == skewed.join(lookup_df, "key", "left").count()


def test_previous_event_spreads_hot_key_with_identical_timestamps(skewed):
    same_timestamp_df = skewed.withColumn(
        "at", F.lit("2022-01-01").cast("timestamp_ntz")
    )
    lagged_df = with_previous_event(same_timestamp_df, "key", "at", "id", "id")
    assert largest_task_share(lagged_df, "previous") < 0.2
    assert lagged_df.where("key = 0 AND previous = id - 2").count() == 29_999


def test_salting_replicates_lookup_rows_only_for_hot_key(skewed):
    key_counts_df = skewed.groupBy("key").count()
    _, salted_lookup_df = salt_skewed_keys(
        skewed, key_counts_df.select("key"), key_counts_df, ["key"], "id"
    )
    assert dict(
        salted_lookup_df.groupBy("key").count().where("count > 1").collect()
    ) == {0: 3000}


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = bloom_semi_join(spark.range(100_000), spark.range(1000), "id")
    assert filtered_df.where("id < 1000").count() == 1000 and filtered_df.count() < 1100


def test_loaded_tables_are_read_with_partition_pruning(
    spark, tables, tmp_path, plan_of
):
    data_dir = tables(
        page_events=[event(day, datetime(2022, 1, day)) for day in (3, 4)],
        pageviews=[view("a", date(2022, 1, day), "1") for day in (3, 4)],
    )
    ingest.page_events_load(spark, data_dir, f"{tmp_path}/page_events.parquet")
    ingest.pageviews_upsert(
        spark, data_dir, [(None, None)], f"{tmp_path}/pageviews.parquet"
    )
    for table in (PAGE_EVENTS, PAGEVIEWS):
        df = Inputs(spark, tmp_path).read(
            table, Period(date(2022, 1, 4), date(2022, 1, 4))
        )
        assert re.search(r"PartitionFilters: \[[^]]*>= 2022-01-04", plan_of(df))
        assert df.count() == 1
