"""Resumable pipeline that writes all six recurring reports and helper tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.periods import Period, follows_complete_week
from readerpulse.plans import attribution, helper_tables, scorecard, weekly
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import SOURCE_TABLES
from readerpulse.sources.stored import StoredTable
from readerpulse.sources.workspace import make_scratch_path

__all__ = ["publish_all_reports"]

RUN_LOG_SCHEMA = "job string, run_date date, status string, stored_rows bigint"


def _build_pipeline_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_date: date,
    attributed: Period,
) -> dict[str, Callable[[str], DataFrame]]:
    """Return the jobs in dependency order, each as a callable that takes its target path."""
    history_path = f"{output_dir}/subscriber_wau_report"

    def write_channel_attribution(target: str) -> DataFrame:
        df = attribution.channel_attribution(
            spark, data_dir, attributed.first, attributed.last
        )
        return StoredTable(spark, target).replace(df)

    def write_weekly_active_users(target: str) -> DataFrame:
        df = weekly.weekly_active_users_report(spark, data_dir, run_date)
        # The report is empty except on Mondays, so keep last Monday's table on other days.
        return (
            StoredTable(spark, target).replace(df)
            if follows_complete_week(run_date)
            else df
        )

    return {
        "content_taxonomy": lambda target: helper_tables.content_taxonomy(
            spark, data_dir, target
        ),
        "channel_attribution": write_channel_attribution,
        "weekly_active_users_report": write_weekly_active_users,
        "subscriber_wau_report": lambda target: weekly.subscriber_wau_report(
            spark, data_dir, run_date, target
        ),
        "subscriber_trend_bands": lambda target: weekly.subscriber_trend_bands(
            spark, data_dir, run_date, history_path, target
        ),
        "monthly_scorecard": lambda target: scorecard.monthly_scorecard(
            spark, data_dir, run_date, target
        ),
    }


def publish_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    first_date: date = defaults.DEALS_FIRST_DAY,
    last_date: date = defaults.DEALS_LAST_DAY,
) -> DataFrame:
    """Write the six report and helper tables under ``output_dir`` and return the run log.

    All inputs are validated before anything is written. A job is logged once its table is
    complete, and a restart skips the jobs logged for the run date. ``first_date`` and
    ``last_date`` set the date range for channel attribution.
    """
    Inputs(spark, data_dir).check(*SOURCE_TABLES)
    output_dir = output_dir or make_scratch_path(spark, "reports")
    log_table = StoredTable(spark, f"{output_dir}/run_log")

    def read_run_log() -> DataFrame:
        return log_table.read(RUN_LOG_SCHEMA).where(F.col("run_date") == run_date)

    completed_jobs = {row.job for row in read_run_log().collect()}
    steps = _build_pipeline_steps(
        spark, data_dir, output_dir, run_date, Period(first_date, last_date)
    )
    for job, run_job in steps.items():
        if job in completed_jobs:
            continue
        table = StoredTable(spark, f"{output_dir}/{job}")
        job_output = table.read(run_job(table.path).schema)
        log_table.append(
            job_output.agg(
                F.lit(job).alias("job"),
                F.lit(run_date).alias("run_date"),
                F.lit("done").alias("status"),
                F.count("*").alias("stored_rows"),
            )
        )
    return read_run_log()
