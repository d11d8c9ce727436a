"""Generators for small source tables of schema-valid edge cases.

All values, including the malformed URLs and labels, are synthetic. IDs are drawn from small
pools to force key collisions, and each pool is skewed so one value covers about a third of rows.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from tests.support.tables import TABLES, make_interaction

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "é", "～", "\U0001f600"]
USERS = ["0"] * 40 + EDGE_CASE_STRINGS + [str(number) for number in range(1, 80)]
AGENTS = (
    ["blocked"] * 40 + EDGE_CASE_STRINGS + [f"device{number}" for number in range(75)]
)
PAGES = ["RE1"] * 20 + ["CL2", "PO3", "9RE4", "55", "cl6", "ÉPO-7", ""]
PAGES += [f"RE{number}" for number in range(10, 45)]
CHANNELS = ["Direct"] * 5 + [
    "Organic Search",
    "Paid Search",
    "Referral",
    "Email",
    "Social",
]
CHANNELS += ["Email ", "direct", "All Channels", "", "～", "\U0001f600"]
READER_TYPES = (
    ["anon"] * 12 + ["registered"] * 4 + ["subscriber", "Anon", "subscriber ", ""]
)
PAGE_TYPES = [
    "Review",
    "Review ",
    "Home",
    "Post",
    "List",
    "How To",
    "Special Event",
    "404",
    "",
]
APPS = ["guide-web"] * 6 + ["phone-guide-app", "Guide-Legacy", "news-web", ""]
CATEGORIES = [
    "Guide",
    "Multi Products - Single Entitlement",
    "Multi Products - Multi Entitlement",
    "HD",
    "hd",
]
GROUPS = ["Guide", "News, Guide"] * 3 + ["guide trial"]
AMOUNTS = ["0", "0.10", "10", "10", "-10", "987654321.99"]
ELEMENTS = [
    "outbound_product_link",
    "outbound\nproduct",
    "Outbound_Product",
    "outboundproduct",
    "",
]
URLS = [
    "",
    "?",
    "https://guide.example/a",
    "https://guide.example/a?utm_campaign=daily-brief&utm_campaign=second",
    "https://guide.example/a?utm_campaign=&utm_campaign=after-empty",
    "https://guide.example/b?x=1&utm_campaign=edit-promo-1#utm_campaign=fragment",
    "https://guide.example/b#top?utm_campaign=hidden",
    "https://guide.example/c?next=/d?utm_campaign=inner&utm_source=ads",
    "https://guide.example/é?xutm_campaign=no&utm_campaign=a=b?c%20 ",
    "no question mark&utm_campaign=path",
    "::broken\nline?utm_campaign=edit_promo_\ndaily-brief",
]
SESSIONS = [1, 1, 1, 2, 3, 11, 23, 0, -1]
ACTIVITY_PERIODS = [
    (date(2022, 11, 23), 7),
    (date(2022, 12, 17), 19),
    (date(2022, 9, 20), 100),
    (date(2021, 11, 24), 45),
    (date(2022, 3, 12), 3),
    (date(2020, 12, 20), 20),
]


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def day(self) -> date:
        start_date, num_days = self.pick(ACTIVITY_PERIODS)
        return start_date + timedelta(self.random.randrange(num_days))

    def moment(self, day: date) -> datetime:
        """Return a coarse-grained timestamp, so ties and gaps of exactly 30 minutes are common."""
        minutes = self.pick([0, 120, 210, 1380]) + 15 * self.random.randrange(4)
        offset = timedelta(minutes=minutes, microseconds=self.pick([0, 0, 0, 1]))
        return datetime.combine(day, time()) + offset

    def near(self, day: date, *day_offsets: int) -> date:
        return day + timedelta(self.pick([0] * 8 + list(day_offsets)))

    def spoiled(self, rows: list[dict], *non_null_columns: str) -> list[dict]:
        """Return the rows shuffled, with random nulls, duplicates and one heavily repeated row."""
        rows = [
            {
                name: (
                    value
                    if name in non_null_columns or self.random.random() > 0.05
                    else None
                )
                for name, value in row.items()
            }
            for row in rows
        ]
        rows += self.random.sample(rows, len(rows) // 8) + rows[:1] * 20
        self.random.shuffle(rows)
        return rows

    def pageview(self, index: int) -> dict:
        day = self.day()
        return {
            "pageview_id": self.pick(
                [f"v{index}"] * 12 + ["shared"] * 3 + [f"v{index // 2}"]
            ),
            "date": day,
            "user_id": self.pick(USERS),
            "session_index": self.pick(SESSIONS),
            "agent_day_session_pageview_index": self.pick([1, 2, 3]),
            "session_channel_2": self.pick(CHANNELS),
            "session_channel_3": self.pick(CHANNELS),
            "loaded_at": datetime.combine(self.near(day, 1, 9, 20), time()),
        }

    def event(self, event_id: int, pageview: dict) -> dict:
        interactions = [
            None,
            {"module": None},
            {"module": {"name": "bare", "element": None}},
        ]
        interactions += [
            make_interaction(name, self.pick(["picks", "", None]))
            for name in [*ELEMENTS, None]
        ]
        primary_agent_id = AGENTS[
            USERS.index(pageview["user_id"]) // 2 * 2 % len(AGENTS)
        ]
        agent_id = self.pick([primary_agent_id] * 20 + [self.pick(AGENTS)])
        return {
            "event_id": event_id,
            "_pt": self.moment(self.near(pageview["date"], 1, 10)),
            "event_time": self.moment(pageview["date"]),
            "pageview_id": self.pick([pageview["pageview_id"]] * 30 + [""]),
            "agent_id": "blocked" if pageview["pageview_id"] == "shared" else agent_id,
            "source_app": self.pick(APPS),
            "ga_id": self.pick(PAGES),
            "url": {"raw": self.pick([*URLS, None])},
            "interactions": self.random.choices(
                interactions, k=self.random.randrange(5)
            ),
        }

    def entitlement(self, pageview: dict) -> dict:
        return {
            "pageview_id": pageview["pageview_id"],
            "dt": self.near(pageview["date"], -1),
            "ingest_time": self.moment(
                self.near(pageview["date"], -100, -85, -8, 1, 7, 15, 88, 120)
            ),
            "financial_entitlements_category": self.pick(CATEGORIES),
            "financial_entitlement_group": self.pick(GROUPS),
            "subscription_id": self.random.randrange(3),
        }

    def status(self, pageview: dict) -> dict:
        return {
            "pageview_id": self.pick([pageview["pageview_id"]] * 9 + ["unknown"]),
            "date": self.near(pageview["date"], -1),
            "user_id": pageview["user_id"],
            "user_type_2": self.pick(READER_TYPES),
        }

    def activity(self, pageview: dict) -> dict:
        day = self.near(pageview["date"], 7)
        return {
            "user_id": pageview["user_id"],
            "date": day,
            "reader_type": self.pick(READER_TYPES),
        }

    def clicks(self) -> dict:
        return {
            "ga_id": self.pick(PAGES),
            "date": self.day(),
            "session_channel_1": self.pick(
                ["Search", "Search", "search", "Direct", "Unallocated"]
            ),
            "content_type_1": self.pick(["Review", "Review", "Blog", ""]),
            "num_pclicks": self.pick([0, 1, 5, 40, -2]),
            "num_pv": self.pick([0, 3, 10, 100, -3]),
        }

    def earnings(self) -> dict:
        return {
            "ga_id": self.pick(PAGES),
            "date": self.day(),
            "affiliate_earnings": Decimal(self.pick(AMOUNTS)),
            "product_clicks": self.pick([0, 0, 1, 7]),
        }

    def snapshot(self) -> dict:
        return {
            "snapshot_date": self.day(),
            "financial_entitlement": self.pick(["Guide", "Guide", "guide", "News"]),
            "subscriber_type": self.pick(
                ["Guide_Only", "Digital_Multi-product", "Bundle"]
            ),
            "subscriber_accounts": self.pick([0, 10, 25, 3_000_000_000, None]),
            "market": self.pick(["domestic", "international"]),
        }

    def plan(self) -> dict:
        return {
            name: self.pick([0, 1, 20]) for name in TABLES["forecast"].schema.names
        } | {
            "year": self.pick([2022, 2022, 2022, 2023, 10**12]),
            "month": self.pick([1, 11, 11, 12, 13, 0]),
            "metric_type": self.pick(["budget", "actuals", ""]),
        }


def fiscal_calendar(
    start_date: date = date(2020, 12, 28), end_date: date = date(2023, 1, 1)
) -> list[dict]:
    """Return one row per day, assigning each week to the year and month of its Thursday."""
    rows = []
    for offset in range((end_date - start_date).days + 1):
        day = start_date + timedelta(offset)
        thursday = day + timedelta(3 - day.weekday())
        rows.append(
            {
                "calendar_date": day,
                "fiscal_week_end_date": thursday + timedelta(3),
                "fiscal_year": thursday.year,
                "fiscal_month": thursday.month,
                "fiscal_week": thursday.isocalendar().week,
            }
        )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    pageviews = [factory.pageview(i) for i in range(900)]
    events = [factory.event(i, factory.pick(pageviews)) for i in range(1200)]
    pages = [
        {"ga_id": factory.pick(PAGES), "page_type": factory.pick(PAGE_TYPES)}
        for _ in range(70)
    ]
    # Make two weeks ambiguous: one maps to two fiscal months, the other to two week numbers.
    calendar_overrides = {
        date(2022, 11, 28): {"fiscal_month": 11},
        date(2022, 11, 23): {"fiscal_week": 46},
    }
    calendar = [
        row | calendar_overrides.get(row["calendar_date"], {})
        for row in fiscal_calendar()
    ]
    return {
        "pageviews": factory.spoiled(pageviews, "loaded_at"),
        "page_events": factory.spoiled(events, "event_id", "_pt"),
        "user_types": factory.spoiled(
            [factory.status(factory.pick(pageviews)) for _ in pageviews]
        ),
        "entitlements": factory.spoiled(
            [factory.entitlement(factory.pick(pageviews)) for _ in pageviews],
            "ingest_time",
        ),
        "reader_activity": factory.spoiled(
            [factory.activity(pageview) for pageview in pageviews]
        ),
        "page_catalog": factory.spoiled(pages),
        "page_ctr": factory.spoiled([factory.clicks() for _ in range(500)]),
        "page_earnings": factory.spoiled([factory.earnings() for _ in range(500)]),
        "subscriber_snapshots": factory.spoiled(
            [factory.snapshot() for _ in range(300)]
        ),
        "fiscal_calendar": calendar,
        "forecast": factory.spoiled([factory.plan() for _ in range(25)]),
    }
