"""The 13 monthly scorecard metrics, in wide or long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.periods import Period
from readerpulse.plans.scorecard import blocks
from readerpulse.plans.scorecard.blocks import MONTH_KEY
from readerpulse.sources import schemas
from readerpulse.sources.inputs import Inputs

METRICS = (
    "search_review_ctr",
    "wau",
    "logged_in_users",
    "aff_revenue",
    "epc",
    "net_adds",
    "readers",
    "pv",
    "sessions",
    "sessions_per_reader",
    "pages_per_session",
    "pclicks",
    "total_ctr",
)


def _build_metric_blocks(
    inputs: Inputs, period: Period | None
) -> list[blocks.MetricBlock]:
    calendar = inputs.read(schemas.FISCAL_CALENDAR)
    page_ctr = inputs.read(schemas.PAGE_CTR, period)
    pageviews = inputs.read(schemas.PAGEVIEWS, period)
    return [
        blocks.build_search_ctr_block(page_ctr),
        blocks.build_weekly_users_block(pageviews, calendar),
        blocks.build_logged_in_users_block(
            inputs.read(schemas.READER_ACTIVITY, period), calendar
        ),
        blocks.build_affiliate_revenue_block(
            inputs.read(schemas.PAGE_EARNINGS, period)
        ),
        blocks.build_net_adds_block(inputs.read(schemas.SUBSCRIBER_SNAPSHOTS, period)),
        blocks.build_engagement_block(pageviews),
        blocks.build_ctr_block(page_ctr),
    ]


def compute_monthly_metrics(inputs: Inputs, period: Period | None = None) -> DataFrame:
    """Compute all monthly and year-to-date metrics for months with search traffic on reviews.

    Fiscal and calendar months are matched by number. Facts are filtered to ``period``, so a
    fiscal week that crosses the period boundary is truncated.
    """
    return blocks.combine_blocks(_build_metric_blocks(inputs, period))


def unpivot_metrics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot the 13 metric columns into ``metric`` and a double column named by ``value_col``."""
    cast_df = df.withColumns({name: F.col(name).cast("double") for name in METRICS})
    return cast_df.unpivot(list(keys), list(METRICS), "metric", value_col)


def compute_monthly_actuals(inputs: Inputs, period: Period | None = None) -> DataFrame:
    """Return one ``actual`` per metric for every month present in any block.

    The value is null when the metric's own block has no data for that month.
    """
    monthly_metrics = blocks.combine_blocks(
        _build_metric_blocks(inputs, period), all_months=True
    )
    return unpivot_metrics(monthly_metrics, MONTH_KEY, "actual")
