from datetime import date
from pathlib import Path

import pytest

from readerpulse.operators.keys import DuplicateKeyError, require_unique
from readerpulse.plans import helper_tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df, view, make_activity_row


def test_taxonomy_applies_overrides_and_sorts_by_parent_levels(spark, tables):
    page_types = {
        "CL1": "Review",
        "PO2": "Post",
        "9RE3": "Single",
        "44": None,
        "RE5": "Single",
    }
    data_dir = tables(
        page_catalog=[
            {"ga_id": ga_id, "page_type": page_types[ga_id]} for ga_id in page_types
        ]
    )
    assert list(
        map(tuple, helper_tables.content_taxonomy(spark, data_dir).collect())
    ) == [
        ("PO", "Blog", "Blog", "Blog"),
        (None, None, "Other", "Other"),
        ("RE", "Single", "Core Review", "Review"),
        ("CL", "Collective", "Non-Core Review", "Review"),
    ]


def test_reader_history_uses_highest_priority_type_and_spans_inactive_days(
    spark, tables
):
    activity = [
        (1, "anon"),
        (9, "anon"),
        (10, "anon"),
        (10, "subscriber"),
        (11, "Anon"),
        (20, "anon"),
    ]
    data_dir = tables(
        reader_activity=[
            make_activity_row("1", date(2022, 1, day), reader_type)
            for day, reader_type in activity
        ]
    )
    assert collect_sorted_rows(helper_tables.reader_type_history(spark, data_dir)) == [
        ("1", date(2022, 1, 1), date(2022, 1, 10), "anon", 2),
        ("1", date(2022, 1, 10), date(2022, 1, 20), "subscriber", 1),
        ("1", date(2022, 1, 20), None, "anon", 1),
    ]


def test_fact_table_is_fully_overwritten_and_partitioned_by_month(
    spark, tables, tmp_path
):
    target = str(tmp_path / "facts")
    for day in (date(2022, 1, 5), date(2022, 2, 5)):
        helper_tables.pageview_facts(
            spark, tables(pageviews=[view("v", day, "1")]), target
        )
    assert [path.name for path in Path(target).glob("*=*")] == [
        "month_start=2022-02-01"
    ]


def test_require_unique_raises_on_duplicate_key(spark):
    df = make_df(spark, [("a", 1), ("a", 2)], "name string, amount long")
    require_unique(df, ["name", "amount"])
    with pytest.raises(DuplicateKeyError, match="'name': 'a'"):
        require_unique(df, ["name"])
