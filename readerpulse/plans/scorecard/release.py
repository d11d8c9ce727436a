"""Release gate that validates a monthly scorecard before it replaces the live table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import defaults
from readerpulse.functions.periods import Period
from readerpulse.plans.scorecard.metrics import METRICS, compute_monthly_metrics
from readerpulse.plans.scorecard.reports import build_scenario_rows, scorecard
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FORECAST
from readerpulse.sources.stored import WriteDistribution, StoredTable
from readerpulse.sources.workspace import materialize

LOG_SCHEMA = """
    run_date date, status string, missing_metrics int, live_run_date date, live_rows bigint,
    live_pv bigint
"""


def count_missing_actuals(metrics: DataFrame, year: int, month: int) -> int:
    """Count null metrics in the month's actuals row. If there is no row, all count as missing."""
    is_month_actuals = (F.col("metric_type") == "actuals") & (F.col("month") == month)
    actuals = (
        build_scenario_rows(metrics, year)
        .where(is_month_actuals)
        .select(*METRICS)
        .first()
    )
    return len(METRICS) if actuals is None else sum(value is None for value in actuals)


def release_scorecard(
    inputs: Inputs, run_date: date, live_table: StoredTable, log_table: StoredTable
) -> None:
    """Publish the run's scorecard if it is complete, then log the state of the live table.

    Metrics are materialized once, so the published values are the ones that were validated. Live
    rows include their ``run_date``, so the log stays accurate even if a run fails between
    publishing and logging. Any interrupted replacement of validated files is completed first, so
    even a held run leaves a complete table.
    """
    month = Period.month_before(run_date)
    metrics = materialize(compute_monthly_metrics(inputs, month))
    missing_count = count_missing_actuals(metrics, run_date.year, month.first.month)
    candidate = scorecard(metrics, inputs.read(FORECAST), run_date.year)
    candidate = candidate.withColumn("run_date", F.lit(run_date))
    live_table.finish_replacement(candidate.schema)
    live_df = (
        live_table.read(candidate.schema)
        if missing_count
        else live_table.replace(candidate)
    )
    log_entry = live_df.agg(
        F.lit(run_date).alias("run_date"),
        F.lit("held" if missing_count else "published").alias("status"),
        F.lit(missing_count).alias("missing_metrics"),
        F.max(live_df["run_date"]).alias("live_run_date"),
        F.nullifzero(F.count("*")).alias("live_rows"),
        F.sum("pv").alias("live_pv"),
    )
    log_table.replace_partitions(log_entry, [run_date])


def scorecard_release_gate(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.RELEASE_RUN_DATES,
    target: str | None = None,
) -> DataFrame:
    """Replace the live scorecard only when the reporting month has all 13 metrics.

    A run with missing metrics is held. Held runs and failed writes leave the last good table at
    ``target``. January runs produce prior-year rows but no actuals, so they are always held.
    Returns the log stored next to the target: one row per run date, with the resulting state of
    the live table.
    """
    inputs = Inputs(spark, data_dir)
    live_table = StoredTable(spark, target, "month_year", WriteDistribution.SUMMARY)
    log_table = StoredTable(
        spark, f"{live_table.path}_log", "run_date", WriteDistribution.AS_GIVEN
    )
    for run_date in run_dates:
        release_scorecard(inputs, run_date, live_table, log_table)
    return log_table.read(LOG_SCHEMA)
