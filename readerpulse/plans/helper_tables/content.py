"""Lookup tables that map pages to content types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from readerpulse import vocabulary
from readerpulse.operators.content import (
    build_page_leaf_lookup,
    with_content_leaf,
    with_content_parents,
)
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import PAGE_CATALOG
from readerpulse.sources.stored import StoredTable


def content_taxonomy(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    overrides: Mapping[str, str] = vocabulary.LEAF_OVERRIDES,
    groups: Mapping[str, Sequence[str]] = vocabulary.CONTENT_GROUPS,
    families: Mapping[str, Sequence[str]] = vocabulary.CONTENT_FAMILIES,
) -> DataFrame:
    """Build the three-level content type table, one row per id prefix and leaf type.

    A prefix can have several leaves, so join fact tables to ``page_content_types`` instead.
    ``overrides`` maps id prefixes to leaves; ``groups`` and ``families`` map parents to children.
    """
    pages = with_content_leaf(Inputs(spark, data_dir).read(PAGE_CATALOG), overrides)
    leaves = pages.select("cms_id", "content_type_3").distinct()
    taxonomy = with_content_parents(leaves, groups, families)
    return (
        StoredTable(spark, target)
        .replace(taxonomy)
        .orderBy("content_type_1", "content_type_2")
    )


def page_content_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a content type lookup with exactly one row per page.

    A page with several leaf types is assigned the minimum, and ``leaf_count`` shows the ambiguity.
    """
    leaves = build_page_leaf_lookup(Inputs(spark, data_dir).read(PAGE_CATALOG))
    return StoredTable(spark, target).replace(with_content_parents(leaves))
