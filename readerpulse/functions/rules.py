"""Ordered classification rules for subscription tiers, content types and landing channels."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.columns import ColumnOrName, as_column, matches_like


def first_match(
    rules: Iterable[tuple[Column, str]], otherwise: Column | None = None
) -> Column:
    """Return the label of the first matching rule, falling back to ``otherwise`` or null."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    fallback = F.lit(otherwise).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def includes_product(group: ColumnOrName, product: str = vocabulary.PRODUCT) -> Column:
    """Check whether an entitlement group (a string listing products) contains the product."""
    return as_column(group).contains(product)


def entitlement_tier(
    category: ColumnOrName, tiers: Mapping[str, str] = vocabulary.ENTITLEMENT_TIERS
) -> Column:
    """Map an entitlement category to its subscription tier, or null if unmapped."""
    return first_match(
        (as_column(category) == name, tier) for name, tier in tiers.items()
    )


def landing_channel(
    url: ColumnOrName,
    otherwise: Column | None = None,
    campaigns: Mapping[str, str] = vocabulary.CAMPAIGN_CHANNELS,
) -> Column:
    """Map a landing URL to its campaign channel, falling back to ``otherwise``."""
    rules = (
        (matches_like(url, pattern), label) for pattern, label in campaigns.items()
    )
    return first_match(rules, otherwise)


def id_prefix(page_id: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII letters from a page id, or null if there is none."""
    return F.regexp_substr(page_id, F.lit("[A-Za-z]+"))


def leaf_content_type(
    prefix: ColumnOrName,
    page_type: ColumnOrName,
    overrides: Mapping[str, str] = vocabulary.LEAF_OVERRIDES,
) -> Column:
    """Return the leaf content type: the catalog's page type unless the id prefix overrides it."""
    rules = (
        (as_column(prefix) == key, leaf_type) for key, leaf_type in overrides.items()
    )
    return first_match(rules, as_column(page_type))


def parent_label(
    child: ColumnOrName, hierarchy: Mapping[str, Sequence[str]], otherwise: Column
) -> Column:
    """Look up a label's parent in a parent -> children mapping, falling back to ``otherwise``."""
    rules = (
        (as_column(child).isin(*children), parent)
        for parent, children in hierarchy.items()
    )
    return first_match(rules, otherwise)
