"""Test detection of level shifts injected by dropping a share of one channel's sample readers."""

from datetime import date
from itertools import product
from zlib import crc32

from readerpulse.models.level_shifts import with_level_shifts
from tests.support.compare import connect, collect_sorted_rows
from tests.support.tables import make_df

CHANNELS = ("Organic Search", "Direct", "Email", "Referral")
FIRST_WEEKS = (date(2022, 3, 6), date(2022, 5, 8), date(2022, 8, 21))
WEEKLY_READERS_SQL = """
    SELECT DISTINCT u.date + (7 - isodow(u.date))::INTEGER AS week_end, u.user_id,
        session_channel_2 AS channel
    FROM user_types u
    LEFT JOIN pageviews USING (pageview_id)
    WHERE u.date BETWEEN '2021-01-04' AND '2023-01-01' AND u.user_id IS NOT NULL
"""


def test_detects_injected_drops_without_false_positives(spark, large_sample_dir):
    with connect(large_sample_dir) as conn:
        readers = conn.sql(WEEKLY_READERS_SQL).df(date_as_object=True)
    hash_bucket = readers.user_id.map(lambda user_id: crc32(user_id.encode()) % 100)
    cases = [(None, FIRST_WEEKS[0], 0), *product(CHANNELS, FIRST_WEEKS, (35, 50))]
    rows = []
    for case_id, (channel, first_week, drop_pct) in enumerate(cases):
        is_dropped = (
            (readers.channel == channel)
            & (readers.week_end >= first_week)
            & (hash_bucket < drop_pct)
        )
        site_totals = (
            readers[~is_dropped].groupby("week_end").user_id.nunique().to_dict()
        )
        counts = (
            readers[~is_dropped]
            .groupby(["channel", "week_end"])
            .user_id.nunique()[list(CHANNELS)]
        )
        rows += [
            (case_id, name, week, users, site_totals[week])
            for (name, week), users in counts.items()
        ]
    series_df = make_df(
        spark, rows, "id int, channel string, week_end date, users long, site long"
    )

    shifts_df = with_level_shifts(
        series_df, ["id", "channel"], "users", whole="site"
    ).dropna()
    detected_drops = []
    for case_id, name, week in collect_sorted_rows(
        shifts_df, "id", "channel", "week_end"
    ):
        channel, first_week, drop_pct = cases[case_id]
        assert name == channel and abs((week - first_week).days) <= 14
        detected_drops.append(drop_pct)
    assert detected_drops.count(50) == 12 and detected_drops.count(35) >= 10
