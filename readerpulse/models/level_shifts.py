"""Detect persistent level shifts in weekly time series."""

from collections.abc import Sequence
from math import pi, sqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from readerpulse.functions.columns import all_not_null
from readerpulse.functions.dates import WEEKS_PER_YEAR, week_end
from readerpulse.operators.segments import count_segment_users
from readerpulse.operators.series import fill_gaps
from readerpulse.plans.weekly.active_users import join_user_types_to_channels
from readerpulse.plans.weekly.history import SEGMENT_KEY, SEGMENT_TOTAL_LABELS
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGEVIEWS, USER_TYPES

# A new level must persist this long, and is compared with the same number of preceding weeks.
PERSISTENCE_WEEKS = 8
# Growth is measured over short spans so that a step affects only a few of them.
GROWTH_SPAN_WEEKS = 4
# Growth cancels out relative to the rest of the site, so longer windows can be compared.
COMPARED_WEEKS = 13
# Thresholds in standard errors: to flag a shift, and to corroborate one or mark it as seasonal.
MIN_SCORE = 4.0
MIN_SUPPORT = 2.0
MIN_LOG_STEP = 0.1
# 75th percentile of absolute weekly changes under Gaussian noise, in standard deviations.
UPPER_QUARTILE_CHANGE = 1.627


def _with_steps(
    series: DataFrame,
    window: WindowSpec,
    log_value: Column,
    users: Column,
    weeks: int,
    growing: bool,
) -> DataFrame:
    """Add each week's ``step`` in ``log_value``, its ``unseasonal`` size, and that size's ``score``.

    Compares up to ``weeks`` weeks on either side. The noise estimate is floored at the Poisson
    noise of the ``users`` count.
    """
    year_window = window.rowsBetween(-WEEKS_PER_YEAR // 2, WEEKS_PER_YEAR // 2)
    frames = before, after = window.rowsBetween(-weeks, -1), window.rowsBetween(
        0, weeks - 1
    )
    lengths = [F.count("smooth").over(frame) for frame in frames]
    n_before, n_after = (
        F.when(length >= PERSISTENCE_WEEKS, length) for length in lengths
    )

    raw_step = F.avg("smooth").over(after) - F.avg("smooth").over(before)
    recent_change = F.col("smooth") - F.lag("smooth", GROWTH_SPAN_WEEKS).over(window)
    weekly_growth = (
        F.percentile("change", 0.5).over(year_window) / GROWTH_SPAN_WEEKS
        if growing
        else 0
    )

    poisson_noise = 1 / F.sqrt(
        F.least(*(F.avg(users).over(frame) for frame in frames)) + 1
    )
    jitter_p75 = F.percentile("jitter", 0.75).over(year_window)
    noise = F.greatest(jitter_p75 / UPPER_QUARTILE_CHANGE, poisson_noise)

    step = F.col("step")
    significant_step = F.when(F.abs(step) >= MIN_SUPPORT * F.col("step_noise"), step)
    seasonal_steps = [
        F.sign(step) * offset_fn(significant_step, WEEKS_PER_YEAR).over(window)
        for offset_fn in (F.lag, F.lead)
    ]
    return (
        series.withColumn("log", log_value)
        .withColumn("smooth", F.percentile("log", 0.5).over(window.rowsBetween(-2, 2)))
        .withColumn("jitter", F.abs(F.col("log") - F.lag("log").over(window)))
        .withColumn("change", recent_change)
        .withColumn("step", raw_step - weekly_growth * (n_before + n_after) / 2)
        .withColumn("step_noise", noise * F.sqrt(pi / 2 * (1 / n_before + 1 / n_after)))
        .withColumn("unseasonal", F.abs(step) - F.greatest(*seasonal_steps, F.lit(0.0)))
        .withColumn("score", F.col("unseasonal") / F.col("step_noise"))
        .select(*series.columns, "step", "unseasonal", "score")
    )


def with_level_shifts(
    counts: DataFrame, keys: Sequence[str], value: str, whole: str | None = None
) -> DataFrame:
    """Add ``relative_shift`` and its ``shift_score`` to the weeks that start a new level.

    ``counts`` must contain weekly series without gaps. On a log scale:

    - a five-week rolling median removes deals days and other outliers but preserves steps;
    - a week's step is the mean from that week onward minus the mean before it;
    - growth, estimated as the median change over the surrounding year, is subtracted;
    - a significant step that also occurs a year earlier or later is subtracted as seasonal;
    - the remainder must be significant relative to the noise, and the step a local maximum.

    If ``whole`` names a total that includes the series, the series is also compared with the rest
    of that total. Shared growth and seasonality cancel, which allows longer windows and detects
    smaller steps. That score applies only where the series itself moves in the same direction,
    so a change in the rest alone is not flagged.
    """
    window = Window.partitionBy(*keys).orderBy("week_end")
    users = F.col(value)
    other_users = F.nullifzero(F.col(whole or value) - users)
    log_ratio = F.log1p(users) - F.log1p(other_users)
    min_users = F.least(users, other_users)
    relative_steps = _with_steps(
        counts, window, log_ratio, min_users, COMPARED_WEEKS, growing=False
    )
    relative_steps = relative_steps.select(
        *counts.columns, F.struct("step", "score").alias("against_rest")
    )

    step, series_score = F.col("step"), F.col("score")
    is_supported = (step * F.col("against_rest.step") > 0) & (
        series_score >= MIN_SUPPORT
    )
    score = F.greatest(series_score, F.when(is_supported, F.col("against_rest.score")))
    rank_key = F.struct(F.abs(step).alias("size"), "week_end")
    local_window = window.rowsBetween(1 - PERSISTENCE_WEEKS, PERSISTENCE_WEEKS - 1)
    is_shift = (
        (score >= MIN_SCORE)
        & (F.col("unseasonal") >= MIN_LOG_STEP)
        & (rank_key == F.max(rank_key).over(local_window))
    )
    series_steps = _with_steps(
        relative_steps, window, F.log1p(users), users, PERSISTENCE_WEEKS, growing=True
    )
    return series_steps.select(
        *counts.columns,
        F.when(is_shift, F.expm1(step)).alias("relative_shift"),
        F.when(is_shift, score).alias("shift_score"),
    )


def wau_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each segment's weekly active users into periods separated by persistent level shifts.

    A segment without shifts has one row. Each later period includes the ``relative_shift`` that
    started it, net of growth, and its ``shift_score`` in standard errors. Partial weeks at
    either end of the data are excluded.
    """
    inputs = Inputs(spark, data_dir)
    user_types = inputs.read(USER_TYPES).where(all_not_null("date", "user_id"))
    first_week, last_week = user_types.agg(
        week_end(F.date_add(F.min("date"), 6)), week_end(F.date_sub(F.max("date"), 6))
    ).first()
    views = join_user_types_to_channels(
        user_types, inputs.read(PAGEVIEWS), own_dates=True
    )
    complete_weeks = views.where(F.col("week_end").between(first_week, last_week))
    counts = count_segment_users(
        complete_weeks, ["week_end"], SEGMENT_TOTAL_LABELS, exact=True
    )
    cumulative_shifts = F.count("shift_score").over(
        Window.partitionBy(*SEGMENT_KEY).orderBy("week_end")
    )
    return (
        fill_gaps(
            counts, SEGMENT_KEY, "week_end", "users", step_days=7, until=last_week
        )
        .withColumn("site_users", F.max("users").over(Window.partitionBy("week_end")))
        .transform(with_level_shifts, SEGMENT_KEY, "users", whole="site_users")
        .withColumn("period", cumulative_shifts)
        .groupBy(*SEGMENT_KEY, "period")
        .agg(
            F.min("week_end").alias("first_week"),
            F.max("week_end").alias("last_week"),
            F.median("users").alias("median_users"),
            F.max("relative_shift").alias("relative_shift"),
            F.max("shift_score").alias("shift_score"),
        )
    )
