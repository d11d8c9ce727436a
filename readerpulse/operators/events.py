"""Filters and projections of the raw page events, by far the widest and largest table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import ColumnOrName
from readerpulse.functions.traffic import is_site_event, product_clicks


def filter_site_events(
    events: DataFrame, app_pattern: str = vocabulary.SITE_APP_PATTERN
) -> DataFrame:
    """Filter to the site's own apps and add the ingestion ``date``. Duplicates are retained."""
    return events.where(is_site_event(app_pattern)).withColumn("date", F.to_date("_pt"))


def each_event_once(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``event_id`` and ``columns``, and deduplicate redelivered events.

    Duplicates are identical in every column, so they can be dropped after the projection. This
    keeps URLs and interaction lists that the caller doesn't need out of the shuffle.
    """
    return events.select("event_id", *columns).distinct()


def count_clicks(events: DataFrame, *keys: str, copies: bool) -> DataFrame:
    """Count product clicks per key as ``num_pclicks``, omitting keys with no clicks.

    Duplicate events are counted only if ``copies`` is true.
    """
    clicks = events.withColumn("num_pclicks", product_clicks()).where(
        F.col("num_pclicks") > 0
    )
    if not copies:
        clicks = each_event_once(clicks, *keys, "num_pclicks")
    return clicks.groupBy(*keys).agg(F.sum("num_pclicks").alias("num_pclicks"))


def flat_interactions(events: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Explode interactions, including nulls, into a 1-based position, module and element name."""
    exploded = events.select(
        *columns, F.posexplode("interactions").alias("_index", "_entry")
    )
    interaction_cols = {
        "position": F.col("_index") + 1,
        "module_name": F.col("_entry.module.name"),
        "element_name": F.col("_entry.module.element.name"),
    }
    return exploded.withColumns(interaction_cols).drop("_index", "_entry")
