"""The three-level content taxonomy: leaf types (3), groups (2) and families (1)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse import vocabulary
from readerpulse.functions.rules import leaf_content_type, id_prefix, parent_label


def with_content_leaf(
    pages: DataFrame, overrides: Mapping[str, str] = vocabulary.LEAF_OVERRIDES
) -> DataFrame:
    """Add the id prefix ``cms_id`` and the leaf ``content_type_3`` to catalog rows."""
    prefixed = pages.withColumn("cms_id", id_prefix("ga_id"))
    return prefixed.withColumn(
        "content_type_3", leaf_content_type("cms_id", "page_type", overrides)
    )


def with_content_parents(
    df: DataFrame,
    groups: Mapping[str, Sequence[str]] = vocabulary.CONTENT_GROUPS,
    families: Mapping[str, Sequence[str]] = vocabulary.CONTENT_FAMILIES,
) -> DataFrame:
    """Add ``content_type_2`` and ``content_type_1``, derived from ``content_type_3``."""
    group = parent_label("content_type_3", groups, F.lit(vocabulary.OTHER_CONTENT))
    family = parent_label("content_type_2", families, F.col("content_type_2"))
    return df.withColumn("content_type_2", group).withColumn("content_type_1", family)


def build_page_leaf_lookup(
    catalog: DataFrame, overrides: Mapping[str, str] = vocabulary.LEAF_OVERRIDES
) -> DataFrame:
    """Return each page's minimum ``content_type_3`` and distinct leaf count, ``leaf_count``."""
    pages = with_content_leaf(catalog.where(F.col("ga_id").isNotNull()), overrides)
    return pages.groupBy("ga_id", "cms_id").agg(
        F.count_distinct("content_type_3").alias("leaf_count"),
        F.min("content_type_3").alias("content_type_3"),
    )


def build_page_type_lookup(catalog: DataFrame) -> DataFrame:
    """Return one row per page with its minimum ``page_type``, to avoid join fan-out."""
    pages = catalog.where(F.col("ga_id").isNotNull())
    return pages.groupBy("ga_id").agg(F.min("page_type").alias("page_type"))
