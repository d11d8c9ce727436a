from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import pairwise

import pytest

from readerpulse.operators.markov import expected_visits
from readerpulse.plans import attribution
from tests.support.compare import (
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.tables import event, make_df, view, make_activity_row

THURSDAY = datetime(2022, 11, 24, 12)
FRIDAY = datetime(2022, 11, 25, 12)
DAILY_BRIEF_URL = "https://guide.example/?utm_campaign=daily-brief"


def test_session_spanning_midnight_keeps_original_landing_page(spark, tables):
    data_dir = tables(
        page_events=[
            event(1, THURSDAY, DAILY_BRIEF_URL),
            event(2, FRIDAY, "/other", clicks=2),
        ],
        pageviews=[
            view("view-1", THURSDAY.date(), "1"),
            view("view-2", FRIDAY.date(), "1"),
        ],
    )
    assert list(
        map(tuple, attribution.channel_attribution(spark, data_dir).collect())
    ) == [
        (THURSDAY.date(), "Daily Brief", 1, None),
        (FRIDAY.date(), "Daily Brief", 1, 2),
    ]


def test_null_landing_url_is_not_skipped(spark, tables):
    second_pageview = view(
        "view-2", THURSDAY.date(), "1", agent_day_session_pageview_index=2
    )
    data_dir = tables(
        page_events=[event(1, THURSDAY, None), event(2, THURSDAY, DAILY_BRIEF_URL)],
        pageviews=[view("view-1", THURSDAY.date(), "1"), second_pageview],
    )
    first_touch_df = attribution.pageview_first_touch(spark, data_dir)
    assert (
        collect_sorted_rows(first_touch_df, "first_session_url", "session_channel_4")
        == [(None, "Direct")] * 2
    )


def test_pageview_id_on_two_dates_attributes_clicks_to_both(spark, tables):
    data_dir = tables(
        page_events=[
            event(1, THURSDAY, clicks=1, pageview_id="twice"),
            event(2, FRIDAY, clicks=2, pageview_id="twice"),
            event(3, FRIDAY, agent_id="other"),
        ],
        pageviews=[
            view("twice", THURSDAY.date(), "1", "Referral"),
            view("twice", FRIDAY.date(), "1", "Referral"),
            view("view-3", FRIDAY.date(), "2", "Direct"),
        ],
    )
    referral_rows = [
        (THURSDAY.date(), "Referral", 1, 3),
        (FRIDAY.date(), "Referral", 1, 3),
    ]
    all_channel_rows = collect_sorted_rows(
        attribution.channel_attribution(spark, data_dir)
    )
    assert_same_rows(
        all_channel_rows, [*referral_rows, (FRIDAY.date(), "Direct", 1, None)]
    )
    assert (
        collect_sorted_rows(
            attribution.channel_attribution(spark, data_dir, channel="Referral")
        )
        == referral_rows
    )
    assert collect_sorted_rows(
        attribution.channel_attribution_unique(spark, data_dir)
    ) == [
        (THURSDAY.date(), "Referral", 1, 1),
        (FRIDAY.date(), "Direct", 1, 0),
        (FRIDAY.date(), "Referral", 1, 2),
    ]


def compute_conversion_probability(
    journeys: list[tuple], removed_channel: str | None = None
) -> float:
    """Compute the conversion probability from the Markov start state by fixed-point iteration."""
    start = object()
    conversion = object()
    drop_off = object()
    transition_counts = defaultdict(Counter)
    for _, converted, channels in journeys:
        for source, target in pairwise(
            [start, *channels, conversion if converted else drop_off]
        ):
            transition_counts[source][target] += 1
    transition_counts.pop(removed_channel, None)
    probabilities = defaultdict(float, {conversion: 1.0})
    for _ in range(3000):
        for source, targets in transition_counts.items():
            probabilities[source] = (
                sum(n * probabilities[state] for state, n in targets.items())
                / targets.total()
            )
    return probabilities[start]


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
def test_removal_effects_match_markov_chain_solved_per_channel(spark, request, source):
    data_dir = request.getfixturevalue(source)
    journeys = fetch_definition_rows(data_dir, "reader_journeys")
    baseline = compute_conversion_probability(journeys)
    channels = {channel for _, _, journey in journeys for channel in journey}
    probabilities_after_removal = {
        channel: compute_conversion_probability(journeys, channel)
        for channel in channels
    }
    expected = [
        (channel, baseline, probability, 1 - probability / baseline)
        for channel, probability in probabilities_after_removal.items()
    ]
    assert_same_rows(
        collect_sorted_rows(attribution.channel_removal_effects(spark, data_dir)),
        expected,
    )


def test_removal_effect_is_one_for_single_channel_and_null_without_conversions(
    spark, tables
):
    pageviews = [view("a", date(2022, 1, 1), "1"), view("b", date(2022, 1, 1), "2")]
    subscriber_activity = [make_activity_row("1", date(2022, 2, 1), "subscriber")]
    for activity, expected in [
        (subscriber_activity, ("Direct", 0.5, 0, 1)),
        ([], ("Direct", 0, 0, None)),
    ]:
        data_dir = tables(pageviews=pageviews, reader_activity=activity)
        assert collect_sorted_rows(
            attribution.channel_removal_effects(spark, data_dir)
        ) == [expected]


def test_expected_visits_match_fundamental_matrix(spark):
    states_df = make_df(spark, [("a",), ("b",)], "state string")
    transitions_df = make_df(
        spark,
        [("a", "a", 0.25), ("a", "b", 0.5), ("b", "a", 0.5)],
        "source string, target string, chance double",
    )
    expected = [("a", "a", 2.0), ("a", "b", 1.0), ("b", "a", 1.0), ("b", "b", 1.5)]
    assert_same_rows(
        collect_sorted_rows(expected_visits(states_df, transitions_df)), expected
    )


def test_new_rule_reattributes_whole_session_without_double_counting_clicks(
    spark, tables
):
    second_pageview = view(
        "view-2", THURSDAY.date(), "1", agent_day_session_pageview_index=2
    )
    click_event = event(2, THURSDAY, DAILY_BRIEF_URL, clicks=2)
    data_dir = tables(
        page_events=[
            event(1, THURSDAY, "/sale"),
            click_event,
            click_event,
            event(3, FRIDAY, agent_id="b"),
        ],
        pageviews=[
            view("view-1", THURSDAY.date(), "1"),
            second_pageview,
            second_pageview,
            view("view-3", FRIDAY.date(), "2", channel=None),
        ],
    )
    assert collect_sorted_rows(
        attribution.landing_rule_impact(spark, data_dir, {}, {"%s_le": "Sale"})
    ) == [
        (date(2022, 11, 1), None, None, False, 1, 0),
        (date(2022, 11, 1), "Direct", "Sale", True, 2, 2),
    ]


def test_untracked_landing_page_does_not_fall_back_to_later_page(spark, tables):
    data_dir = tables(
        page_events=[event(2, FRIDAY, clicks=3), event(3, FRIDAY)],
        pageviews=[
            view("untracked", THURSDAY.date(), "1"),
            view("view-2", FRIDAY.date(), "1"),
            view("view-3", FRIDAY.date(), "2"),
        ],
    )
    assert collect_sorted_rows(
        attribution.landing_page_performance(spark, data_dir)
    ) == [
        (date(2022, 11, 1), None, 1, 0, 1, 2, 3, 0.0, 3.0),
        (date(2022, 11, 1), "RE1", 1, 1, 0, 1, 0, 1.0, 0.0),
    ]
