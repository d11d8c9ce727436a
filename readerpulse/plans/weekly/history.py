"""Output schema and trailing history logic shared by both weekly reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.operators.series import (
    with_period_change,
    with_row_bounds,
    with_trailing_history,
)

SEGMENT_TOTAL_LABELS = {
    "user_type": vocabulary.ALL_USER_TYPES,
    "session_channel_2": vocabulary.ALL_CHANNELS,
}
SEGMENT_KEY = list(SEGMENT_TOTAL_LABELS)

HISTORY_SCHEMA = """
    week_end date, user_type string, session_channel_2 string, sub_count bigint,
    last_wk_sub_count bigint, row_start bigint, row_end bigint, last_wk_percent_change double,
    last_wk_change bigint, past_90_week_end date, row_num bigint, moving_sub_count bigint
"""


def build_weekly_history(counts: DataFrame) -> DataFrame:
    """Expand each segment's week into one row for itself and each of up to 12 preceding weeks.

    ``counts`` holds ``users`` per ``week_end`` and segment. The window is row-based, so for a
    sparse segment "last week" may be earlier than the previous calendar week.
    """
    history_cols = [
        F.col("week_end").alias("past_90_week_end"),
        F.col("row_end").alias("row_num"),
        F.col("users").alias("moving_sub_count"),
    ]
    return (
        counts.transform(with_row_bounds, SEGMENT_KEY, "week_end")
        .transform(with_period_change, SEGMENT_KEY, "week_end", "users")
        .transform(with_trailing_history, SEGMENT_KEY, "week_end", history_cols)
        .select(
            "week_end",
            *SEGMENT_KEY,
            F.col("users").alias("sub_count"),
            F.col("previous").alias("last_wk_sub_count"),
            "row_start",
            "row_end",
            F.col("relative_change").alias("last_wk_percent_change"),
            F.col("change").alias("last_wk_change"),
            "past_90_week_end",
            "row_num",
            "moving_sub_count",
        )
    )
