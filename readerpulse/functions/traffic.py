"""Expressions on page events and pageviews: apps, product clicks, URLs and session keys."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import ColumnOrName, as_column, matches_like

# A session ends when the gap between an agent's consecutive events exceeds this timeout.
SESSION_TIMEOUT = timedelta(minutes=30)


def is_site_event(pattern: str = vocabulary.SITE_APP_PATTERN) -> Column:
    """Check whether an event came from one of the site's apps rather than a sister product."""
    return F.col("source_app").like(pattern)


def element_names() -> Column:
    """Select each interaction's element name. Using the leaf field allows nested schema pruning."""
    return F.col("interactions.module.element.name")


def is_product_click(element_name: ColumnOrName) -> Column:
    return matches_like(element_name, vocabulary.PRODUCT_CLICK_PATTERN)


def product_clicks() -> Column:
    """Count an event's product clicks without exploding its interactions."""
    return F.zeroifnull(F.array_size(F.filter(element_names(), is_product_click))).cast(
        "long"
    )


def strip_query_and_fragment(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract a query parameter's first value without decoding it, or null if absent or empty.

    Uses string matching because tracked URLs are often malformed and ``parse_url`` rejects them.
    """
    before_fragment = F.substring_index(url, "#", 1)
    separator_pos = F.instr(before_fragment, "?")
    query = F.when(separator_pos > 0, F.substr(before_fragment, separator_pos + 1))
    return F.nullif(
        F.regexp_extract(query, rf"(?:^|&)\Q{name}\E=([^&]*)", 1), F.lit("")
    )


def concat_session_key(user_id: ColumnOrName, session_index: ColumnOrName) -> Column:
    """Build the scorecard's session key by concatenating the user id and session index.

    Returns null if either input is null. There is no separator, so user 1 in session 23 collides
    with user 12 in session 3; ``session_key_collisions`` measures the resulting undercount.
    """
    return F.concat(user_id, as_column(session_index).cast("string"))
