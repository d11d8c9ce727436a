from datetime import date, datetime
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from readerpulse import recipes, streaming
from readerpulse.plans import estimates
from tests.support.compare import fetch_definition_rows, collect_sorted_rows
from tests.support.tables import TABLES, event, view

SOURCE_FIXTURES = ["sample_dir", "odd_dir", "crowded_dir"]


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write tables with too many distinct users and URLs for any sketch to count exactly."""
    output_dir = tmp_path_factory.mktemp("crowded")
    row_id = F.col("id")
    period_index = (row_id % 3).cast("int")
    day = F.date_add(
        F.lit(date(2022, 1, 30)), 50 * period_index + (row_id % 2).cast("int")
    )
    received_at = F.lit("2022-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=row_id
    )
    uniform = F.pmod(F.xxhash64(row_id), F.lit(10**6)) / 10**6
    page_id = F.when(row_id % 2 == 0, -row_id).otherwise(F.floor(F.pow(5000, uniform)))
    column_exprs = {
        "user_id": (F.floor(uniform * 200_000) + 60_000 * period_index).cast("string"),
        "date": day,
        "session_channel_2": F.when(row_id % 5 > 0, "Direct"),
        "reader_type": F.when(row_id % 5 > 0, "anon"),
        "_pt": received_at,
        "event_time": received_at
        - F.make_dt_interval(secs=F.pow(uniform * 30, 4) - 100),
        "source_app": F.lit("guide-web"),
        "url": F.struct(
            F.concat(F.lit("/"), page_id, F.lit("?visit="), row_id).alias("raw")
        ),
    }
    for name in ("pageviews", "reader_activity", "user_types", "page_events"):
        columns = [
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in TABLES[name].schema
        ]
        spark.range(600_000).select(*columns).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


@pytest.fixture(params=SOURCE_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, definition",
    [
        (estimates.reach_summary_rollup, "exact_reach_by_period"),
        (estimates.approx_trailing_reach, "exact_trailing_reach"),
        (streaming.stream_weekly_active_users, "exact_weekly_users_by_type"),
        (recipes.estimated_weekly_channel_users, "weekly_channel_users"),
    ],
)
def test_estimated_users_are_within_two_percent(spark, data_dir, job, definition):
    estimated = collect_sorted_rows(job(spark, data_dir))
    exact = {row[:-1]: row[-1] for row in fetch_definition_rows(data_dir, definition)}
    assert len(estimated) == len(exact) > 0
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        exact, rel=0.02, abs=1
    )


def test_carryover_error_is_small_relative_to_union_size(spark, data_dir):
    exact = sorted(fetch_definition_rows(data_dir, "exact_audience_carryover"))
    estimated = collect_sorted_rows(
        estimates.approx_audience_carryover(spark, data_dir)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact] != []
    for (*_, union, overlap), (*_, exact_union, exact_overlap) in zip(estimated, exact):
        assert union == pytest.approx(exact_union, rel=0.02, abs=2)
        assert overlap == pytest.approx(exact_overlap, abs=max(0.03 * exact_union, 3))
        assert 0 <= overlap <= union


def test_delay_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_definition_rows(data_dir, "sorted_arrival_delays")
    }
    estimated = estimates.approx_arrival_delay(spark, data_dir).collect()
    assert len(estimated) == len(exact) > 0
    for month, app, count, *percentiles in estimated:
        delays = exact[month, app]
        assert count == len(delays) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(floor((quantile - 0.002) * count), 1)
            max_rank = min(ceil((quantile + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_all_frequent_urls_are_found_with_counts_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in fetch_definition_rows(data_dir, "exact_address_counts")
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.frequent_urls(spark, data_dir))
    }
    assert estimated.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.001 * total
    }
    assert estimated
    for key, (estimate, month_total) in estimated.items():
        exact_count, exact_month_total = exact[key]
        assert month_total == exact_month_total and exact_count >= 0.0008 * month_total
        assert abs(estimate - exact_count) <= 0.0002 * month_total


def test_empty_url_is_counted(spark, tables):
    input_dir = tables(
        page_events=[event(n, datetime(2022, 1, 5), url) for n, url in enumerate("?#")]
    )
    assert collect_sorted_rows(estimates.frequent_urls(spark, input_dir)) == [
        (date(2022, 1, 1), "", 2, 2)
    ]


def test_stored_sketches_retain_history_without_double_counting(
    spark, tables, tmp_path
):
    target = str(tmp_path / "summaries")
    january_views = [view("a", date(2022, 1, 5), "1"), view("b", date(2022, 1, 5), "2")]
    estimates.reach_summary_rollup(
        spark, tables(pageviews=january_views), target=target
    )
    next_load_dir = tables(
        pageviews=[january_views[0], view("c", date(2022, 2, 5), "3")]
    )
    reach_df = estimates.reach_summary_rollup(spark, next_load_dir, target=target)
    assert collect_sorted_rows(
        reach_df.where("grain <> 'week' AND channel = 'Direct'")
    ) == [
        ("month", date(2022, 1, 1), "Direct", 2),
        ("month", date(2022, 2, 1), "Direct", 1),
        ("year", date(2022, 1, 1), "Direct", 3),
    ]
