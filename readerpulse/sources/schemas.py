"""Schema definitions and validation for the eleven source tables."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import ArrayType, DataType, StructType


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


@dataclass(frozen=True)
class SourceTable:
    """A source table definition: its schema, expected key, and date or timestamp column.

    Key uniqueness is not enforced, so duplicate rows and keys may occur. If ``dated_by`` is a
    timestamp, the table may also be partitioned by its date, in the ``day_partition`` column.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    dated_by: str | None = None
    day_partition: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def check(self, actual: StructType) -> None:
        """Raise ``SchemaError`` listing every missing field and type mismatch in ``actual``.

        Nested fields are validated too. Extra fields, field order and nullability are ignored.
        """
        mismatches = list(_find_schema_mismatches(self.schema, actual, ()))
        if mismatches:
            raise SchemaError(f"table {self.name}: {'; '.join(mismatches)}")


def _find_schema_mismatches(
    expected: DataType, actual: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    field.dataType, actual[field.name].dataType, field_path
                )
            else:
                yield f"column {'.'.join(field_path)} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _find_schema_mismatches(
            expected.elementType, actual.elementType, path
        )
    elif expected != actual:
        yield f"column {'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"


PAGE_EVENTS = SourceTable(
    "page_events",
    """event_id bigint, _pt timestamp_ntz, event_time timestamp_ntz, pageview_id string,
    agent_id string, source_app string, ga_id string, url struct<raw: string>,
    interactions array<struct<module: struct<name: string, element: struct<name: string>>>>""",
    key=("pageview_id",),
    dated_by="_pt",
    day_partition="date",
)
PAGEVIEWS = SourceTable(
    "pageviews",
    """pageview_id string, date date, user_id string, session_index bigint,
    agent_day_session_pageview_index bigint, session_channel_2 string, session_channel_3 string,
    loaded_at timestamp_ntz""",
    key=("pageview_id",),
    dated_by="date",
)
USER_TYPES = SourceTable(
    "user_types",
    "pageview_id string, date date, user_id string, user_type_2 string",
    key=("pageview_id",),
    dated_by="date",
)
ENTITLEMENTS = SourceTable(
    "entitlements",
    """pageview_id string, dt date, ingest_time timestamp_ntz,
    financial_entitlements_category string, financial_entitlement_group string,
    subscription_id bigint""",
    key=("pageview_id", "subscription_id"),
    dated_by="ingest_time",
    day_partition="ingest_date",
)
READER_ACTIVITY = SourceTable(
    "reader_activity",
    "user_id string, date date, reader_type string",
    key=("user_id", "date"),
    dated_by="date",
)
PAGE_CATALOG = SourceTable(
    "page_catalog", "ga_id string, page_type string", key=("ga_id",)
)
PAGE_CTR = SourceTable(
    "page_ctr",
    """ga_id string, date date, session_channel_1 string, content_type_1 string,
    num_pclicks bigint, num_pv bigint""",
    key=("ga_id", "date", "session_channel_1"),
    dated_by="date",
)
PAGE_EARNINGS = SourceTable(
    "page_earnings",
    "ga_id string, date date, affiliate_earnings decimal(18,2), product_clicks bigint",
    key=("ga_id", "date"),
    dated_by="date",
)
SUBSCRIBER_SNAPSHOTS = SourceTable(
    "subscriber_snapshots",
    """snapshot_date date, financial_entitlement string, subscriber_type string,
    subscriber_accounts bigint, market string""",
    key=("snapshot_date", "financial_entitlement", "subscriber_type", "market"),
    dated_by="snapshot_date",
)
FISCAL_CALENDAR = SourceTable(
    "fiscal_calendar",
    """calendar_date date, fiscal_week_end_date date, fiscal_year bigint, fiscal_month bigint,
    fiscal_week bigint""",
    key=("calendar_date",),
)
FORECAST = SourceTable(
    "forecast",
    """year bigint, month bigint, metric_type string, search_review_ctr double, wau double,
    logged_in_users double, aff_revenue double, epc double, net_adds bigint, readers double,
    pv bigint, sessions bigint, sessions_per_reader double, pages_per_session double,
    pclicks bigint, total_ctr double""",
    key=("year", "month", "metric_type"),
)

SOURCE_TABLES = (
    PAGE_EVENTS,
    PAGEVIEWS,
    USER_TYPES,
    ENTITLEMENTS,
    READER_ACTIVITY,
    PAGE_CATALOG,
    PAGE_CTR,
    PAGE_EARNINGS,
    SUBSCRIBER_SNAPSHOTS,
    FISCAL_CALENDAR,
    FORECAST,
)
