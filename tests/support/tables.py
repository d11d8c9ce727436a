"""Helpers for writing small source tables. Rows are dicts; omitted columns default to null."""

from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readerpulse.sources.schemas import SOURCE_TABLES

TABLES = {table.name: table for table in SOURCE_TABLES}


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(TABLES[table_name].schema)
    assert {name for row in rows for name in row} <= set(schema.names)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    assert rows_by_table.keys() <= TABLES.keys()
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def view(pageview_id, day: date | None, user_id, channel="Direct", **overrides) -> dict:
    """Build a ``pageviews`` row."""
    return {
        "pageview_id": pageview_id,
        "date": day,
        "user_id": user_id,
        "session_index": 1,
        "agent_day_session_pageview_index": 1,
        "session_channel_2": channel,
        "session_channel_3": channel,
        "loaded_at": datetime(2022, 1, 1),
    } | overrides


def status(of: dict, user_type="anon") -> dict:
    """Build the ``user_types`` row for a pageview."""
    return {name: of[name] for name in ("pageview_id", "date", "user_id")} | {
        "user_type_2": user_type
    }


def entitlement(of: dict, ingested: date | None = None, category="Guide") -> dict:
    """Build an ``entitlements`` row for a pageview. ``ingested`` defaults to the pageview date."""
    return {
        "pageview_id": of["pageview_id"],
        "dt": of["date"],
        "ingest_time": datetime.combine(ingested or of["date"], time(12)),
        "financial_entitlements_category": category,
        "financial_entitlement_group": "News, Guide",
    }


def make_interaction(element, module="picks") -> dict:
    return {"module": {"name": module, "element": {"name": element}}}


def event(event_id: int, timestamp: datetime, url=None, clicks=0, **overrides) -> dict:
    """Build a ``page_events`` row for the site's web app."""
    return {
        "event_id": event_id,
        "_pt": timestamp,
        "event_time": timestamp,
        "pageview_id": f"view-{event_id}",
        "agent_id": "agent",
        "source_app": "guide-web",
        "ga_id": "RE1",
        "url": {"raw": url},
        "interactions": [make_interaction("outbound_product_link")] * clicks,
    } | overrides


def make_activity_row(user_id, day: date, reader_type="anon") -> dict:
    """Build a ``reader_activity`` row."""
    return {"user_id": user_id, "date": day, "reader_type": reader_type}
