"""Trend bands and outlier labels for subscriber segments, refreshed every Monday."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window

from readerpulse import defaults
from readerpulse.functions.bands import Band, quartiles
from readerpulse.plans.weekly.history import HISTORY_SCHEMA, SEGMENT_KEY
from readerpulse.plans.weekly.subscribers import (
    get_weeks_to_publish,
    store_subscriber_history,
    get_weekly_table,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.stored import StoredTable

# Bands are published for weeks that end in this year or later.
FIRST_BANDED_YEAR = 2022

BANDS_SCHEMA = """
    week_end date, user_type string, session_channel_2 string, sub_count bigint,
    last_wk_sub_count bigint, last_wk_percent_change double, last_wk_change bigint,
    past_90_week_end date, past_90_floor double, past_90_ceiling double, iqr double,
    past_90_lower_outlier_range double, past_90_upper_outlier_range double,
    past_90_movement string
"""


def band_columns(band: Band) -> dict[str, Column]:
    """Return the report columns for the band's bounds, IQR and ``sub_count`` movement label."""
    return {
        "past_90_floor": band.floor,
        "past_90_ceiling": band.ceiling,
        "iqr": band.width,
        "past_90_lower_outlier_range": band.lower_fence,
        "past_90_upper_outlier_range": band.upper_fence,
        "past_90_movement": band.movement("sub_count"),
    }


def compute_trend_bands(history: DataFrame) -> DataFrame:
    """Compute bands per week and segment from its trailing history, including the current week."""
    segment_week_window = Window.partitionBy("week_end", *SEGMENT_KEY)
    return (
        history.withColumn(
            "quartiles", quartiles("moving_sub_count").over(segment_week_window)
        )
        .withColumns(band_columns(Band.of("quartiles")))
        .drop("row_start", "row_end", "row_num", "moving_sub_count", "quartiles")
    )


def store_trend_bands(
    run_date: date,
    history: StoredTable,
    bands_table: StoredTable,
    first_year: int = FIRST_BANDED_YEAR,
) -> None:
    """Rebuild the run's partition of the bands table from the matching history partition."""
    if weeks := [
        week for week in get_weeks_to_publish(run_date) if week.year >= first_year
    ]:
        if not history.exists():
            raise FileNotFoundError(
                f"no subscriber history is stored at {history.path}"
            )
        bands_table.replace_partitions(
            compute_trend_bands(history.read_partitions(HISTORY_SCHEMA, weeks)), weeks
        )


def subscriber_trend_bands(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    history: str | None = None,
    target: str | None = None,
    first_year: int = FIRST_BANDED_YEAR,
    collapse: bool = False,
) -> DataFrame:
    """Flag outliers in last week's subscriber counts based on their stored history.

    ``history`` is the path of the table written by ``subscriber_wau_report``. If omitted, the
    run's history is first built from the source tables with exact counts and stored. A segment's
    bands are repeated for each trailing week; set ``collapse`` to return one row per segment.
    """
    history_table = get_weekly_table(spark, history)
    bands_table = get_weekly_table(spark, target)
    if history is None:
        store_subscriber_history(
            Inputs(spark, data_dir), run_date, history_table, exact=True
        )
    store_trend_bands(run_date, history_table, bands_table, first_year)
    bands = bands_table.read_partitions(BANDS_SCHEMA, get_weeks_to_publish(run_date))
    return bands.drop("past_90_week_end").distinct() if collapse else bands


def weekly_trends_refresh(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = defaults.WEEKLY_RUN_DATES,
    history: str | None = None,
    target: str | None = None,
    exact: bool = True,
) -> DataFrame:
    """Run the Monday refresh for each run date, writing the week's history and then its bands.

    Each write overwrites only that week's partition, so runs can execute in any order and a run
    that fails between the two writes is safe to retry. Returns the full bands table.
    """
    inputs = Inputs(spark, data_dir)
    history_table = get_weekly_table(spark, history)
    bands_table = get_weekly_table(spark, target)
    for run_date in run_dates:
        store_subscriber_history(inputs, run_date, history_table, exact)
        store_trend_bands(run_date, history_table, bands_table)
    return bands_table.read(BANDS_SCHEMA)
