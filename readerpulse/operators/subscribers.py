"""Subscriber pageviews and conversion dates derived from subscription records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import all_not_null
from readerpulse.functions.rules import includes_product, entitlement_tier

PAGEVIEW_KEY = ["pageview_id", "date"]


def get_entitled_pageviews(
    entitlements: DataFrame, *columns: Column, product: str = vocabulary.PRODUCT
) -> DataFrame:
    """Return distinct pageview ids, dates and ``columns`` for entitlements to ``product``."""
    entitled = entitlements.where(
        includes_product("financial_entitlement_group", product)
    )
    return entitled.select(
        "pageview_id", F.col("dt").alias("date"), *columns
    ).distinct()


def tier_column(
    name: str = "tier", tiers: Mapping[str, str] = vocabulary.ENTITLEMENT_TIERS
) -> Column:
    """Return an entitlement row's subscription tier as a column aliased to ``name``."""
    return entitlement_tier("financial_entitlements_category", tiers).alias(name)


def get_subscriber_pageviews(
    pageviews: DataFrame,
    entitlements: DataFrame,
    *columns: Column,
    by: Sequence[str] = (),
    product: str = vocabulary.PRODUCT,
) -> DataFrame:
    """Return pageviews that have a matching entitlement, with their user and ``by`` columns.

    Each pageview appears once per distinct value of the entitlement ``columns``. Both sides are
    deduplicated before the join, so duplicates cause neither fan-out nor skew.
    """
    views = pageviews.select(*PAGEVIEW_KEY, "user_id", *by).distinct()
    return views.join(
        get_entitled_pageviews(entitlements, *columns, product=product), PAGEVIEW_KEY
    )


def get_conversion_dates(reader_activity: DataFrame) -> DataFrame:
    """Return the date each user was first seen as a subscriber, as ``converted_on``."""
    return (
        reader_activity.where(all_not_null("user_id", "date"))
        .where(F.col("reader_type") == vocabulary.SUBSCRIBER)
        .groupBy("user_id")
        .agg(F.min("date").alias("converted_on"))
    )
