"""Checks for feed issues that silently drop rows from the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null, max_struct
from readerpulse.operators.joins import union_by_name
from readerpulse.operators.series import trailing_days_window, fill_gaps
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.workspace import materialize

# Categorical columns that the reports compare with fixed labels or group by.
LABEL_COLUMNS = {
    schemas.PAGEVIEWS: ["session_channel_2", "session_channel_3"],
    schemas.USER_TYPES: ["user_type_2"],
    schemas.ENTITLEMENTS: [
        "financial_entitlements_category",
        "financial_entitlement_group",
    ],
    schemas.READER_ACTIVITY: ["reader_type"],
    schemas.PAGE_CATALOG: ["page_type"],
    schemas.PAGE_CTR: ["session_channel_1", "content_type_1"],
    schemas.SUBSCRIBER_SNAPSHOTS: ["financial_entitlement", "subscriber_type"],
}

BASELINE_WEEKS = 8
# Flag days below this fraction of the baseline row count, if the drop also exceeds Poisson noise.
LOW_VOLUME_RATIO = 0.5
NOISE_DEVIATIONS = 5


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels that differ from a more common one only by case or surrounding whitespace.

    The reports match labels exactly, so these rows are excluded from their metric or form a
    separate segment. A month whose search traffic is all mislabelled even loses its scorecard row.
    """
    inputs = Inputs(spark, data_dir)
    labels = union_by_name(
        inputs.read(table)
        .withColumn("day", F.to_date(table.dated_by or F.lit(None)))
        .unpivot("day", columns, "column_name", "label")
        .withColumn("table_name", F.lit(table.name))
        for table, columns in LABEL_COLUMNS.items()
    )
    column_key = ["table_name", "column_name"]
    variant_window = Window.partitionBy(
        *column_key, F.lower(F.btrim("label", F.lit(" \t\r\n")))
    )
    return (
        labels.where(all_not_null("label"))
        .groupBy(*column_key, "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .withColumn(
            "usual_label",
            max_struct("row_count", "label").over(variant_window)["label"],
        )
        .where(F.col("label") != F.col("usual_label"))
    )


def daily_source_volumes(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count daily rows for each source with a date column, and flag abnormally low volumes.

    The baseline is the median for the same weekday over the previous eight weeks. Low volume
    in one source suggests a missed load; low volume in all of them suggests a site outage.
    Every source is gap-filled through ``as_of``, by default the latest date in any of them, so a
    stalled feed shows up as days with zero rows.
    """
    inputs = Inputs(spark, data_dir)
    source_dates = union_by_name(
        inputs.read(table)
        .where(all_not_null(table.dated_by))
        .select(
            F.lit(table.name).alias("table_name"),
            F.to_date(table.dated_by).alias("date"),
        )
        for table in schemas.SOURCE_TABLES
        if table.dated_by
    )
    baseline_window = trailing_days_window(
        ["table_name", F.dayofweek("date")], "date", 7 * BASELINE_WEEKS, 7
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    threshold = F.least(
        LOW_VOLUME_RATIO * baseline, baseline - NOISE_DEVIATIONS * F.sqrt(baseline)
    )
    counts = materialize(
        source_dates.groupBy("table_name", "date").agg(F.count("*").alias("row_count"))
    )
    as_of = as_of or counts.agg(F.max("date")).first()[0]
    return (
        counts.where(F.col("date") <= F.lit(as_of))
        .transform(fill_gaps, ["table_name"], "date", "row_count", until=as_of)
        .withColumn("usual_rows", F.percentile(row_count, 0.5).over(baseline_window))
        .withColumn("is_short", (row_count < threshold).eqNullSafe(True))
    )
