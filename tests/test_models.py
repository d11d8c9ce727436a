from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from readerpulse import defaults, models
from readerpulse.models.level_shifts import with_level_shifts
from readerpulse.models.monthly_forecast import RATE_METRICS, forecast_months
from readerpulse.models.segments import SHARES
from readerpulse.plans.scorecard import kpi_engagement
from readerpulse.plans.scorecard.metrics import METRICS, compute_monthly_metrics
from readerpulse.sources.inputs import Inputs
from readerpulse.sources.schemas import FORECAST
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    fetch_definition_rows,
    collect_sorted_rows,
)
from tests.support.tables import event, make_df, status, view, make_activity_row

SUNDAYS = [date(2021, 1, 3) + timedelta(weeks=week) for week in range(104)]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def read_rows_through(data_dir: str, table: str, end_date: date) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [row for row in rows if row["date"] and row["date"] <= end_date]


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, definition, valid",
    [
        (models.subscriber_lapse_risk, "lapse_outcomes", "risk BETWEEN 0 AND 1"),
        (
            models.subscription_propensity,
            "subscription_outcomes",
            "propensity BETWEEN 0 AND 1",
        ),
        (
            models.product_click_model,
            "click_outcomes",
            "click_chance > 0 AND click_chance < 1",
        ),
        (models.wau_forecast, "forecast_weeks", "predicted_users BETWEEN 0 AND 1e9"),
        (models.reader_segments, "channel_mixes", "segment BETWEEN 0 AND 4"),
    ],
)
def test_scored_rows_match_sql_definition(
    spark, request, source, job, definition, valid
):
    data_dir = request.getfixturevalue(source)
    scored_df = job(spark, data_dir)
    assert_matches_definition(
        scored_df.drop(scored_df.columns[-1]), data_dir, definition
    )
    assert scored_df.where(f"({valid}) IS NOT TRUE").isEmpty()


@pytest.mark.parametrize(
    "job, direction",
    [(models.subscriber_lapse_risk, -1), (models.subscription_propensity, 1)],
)
def test_reader_model_beats_active_days_baseline(
    spark, large_sample_dir, job, direction
):
    scored = (
        job(spark, large_sample_dir)
        .toDF("user", "days", "outcome", "chance")
        .toPandas()
    )
    baseline_auc = area_under_curve(scored.outcome, direction * scored.days)
    assert area_under_curve(scored.outcome, scored.chance) >= baseline_auc + 0.02


@pytest.mark.parametrize(
    "job, cutoff",
    [
        (models.subscriber_lapse_risk, defaults.LAPSE_CUTOFF),
        (models.subscription_propensity, defaults.PROPENSITY_CUTOFF),
    ],
)
def test_reader_model_ignores_future_and_duplicate_rows(
    spark, sample_dir, tables, job, cutoff
):
    history_dir = tables(
        reader_activity=2 * read_rows_through(sample_dir, "reader_activity", cutoff)
    )
    with_future, without_future = (
        {row[0]: row[-1] for row in job(spark, data_dir).collect()}
        for data_dir in (sample_dir, history_dir)
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_reader_model_predicts_fifty_percent_without_training_data(spark, tables):
    data_dir = tables(
        reader_activity=[make_activity_row("1", defaults.LAPSE_CUTOFF, "subscriber")]
    )
    assert collect_sorted_rows(models.subscriber_lapse_risk(spark, data_dir)) == [
        ("1", 1, True, 0.5)
    ]


@pytest.mark.parametrize("source", ["sample_dir", "large_sample_dir"])
def test_click_model_beats_overall_click_rate_baseline(spark, request, source):
    data_dir = request.getfixturevalue(source)
    scored = models.product_click_model(spark, data_dir).toPandas()
    [(base_rate,)] = fetch_definition_rows(data_dir, "learning_click_rate")
    assert log_loss(scored.clicked, scored.click_chance) <= 0.95 * log_loss(
        scored.clicked, base_rate
    )


def test_click_model_has_no_label_leakage(spark, tables):
    train_time = datetime(2022, 1, 1)
    test_time = datetime(2022, 10, 1)
    events = [event(n, train_time, clicks=n % 2) for n in range(10)]
    events += [
        event(10, test_time),
        event(11, test_time, clicks=3),
        event(12, test_time, ga_id=None),
    ]
    scored = collect_sorted_rows(
        models.product_click_model(spark, tables(page_events=events))
    )
    assert scored == [(n, n == 11, pytest.approx(0.5, abs=1e-3)) for n in (10, 11, 12)]


@pytest.mark.parametrize("source", ["sample_dir", "large_sample_dir"])
def test_weekly_forecast_beats_naive_baseline(spark, request, source):
    forecast = models.wau_forecast(spark, request.getfixturevalue(source)).toPandas()
    by_channel = forecast.sort_values("week_end").groupby("session_channel_2")
    forecast["last_week"] = by_channel.active_users.shift()
    errors = (
        forecast.dropna()[["predicted_users", "last_week"]]
        .sub(forecast.active_users, axis=0)
        .abs()
    )
    assert errors.predicted_users.sum() <= 0.95 * errors.last_week.sum()


def test_weekly_forecast_ignores_current_and_future_weeks(spark, sample_dir, tables):
    history_dir = tables(
        pageviews=read_rows_through(sample_dir, "pageviews", date(2022, 11, 20))
    )
    with_future_df, without_future_df = (
        models.wau_forecast(spark, data_dir)
        .where("week_end <= '2022-11-27'")
        .drop("active_users")
        for data_dir in (sample_dir, history_dir)
    )
    assert_same_rows(
        collect_sorted_rows(with_future_df), collect_sorted_rows(without_future_df)
    )


@pytest.mark.parametrize("source", ["large_sample_dir", "odd_dir"])
def test_segments_converge_and_beat_top_channel_baseline(spark, request, source):
    readers = models.reader_segments(spark, request.getfixturevalue(source)).toPandas()
    shares = readers[SHARES]

    def compute_squared_errors(labels) -> pd.Series:
        return ((shares - shares.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    centroids = shares.groupby(readers.segment).mean().to_numpy()
    min_squared_distances = (
        ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert len(centroids) == 5
    assert (
        compute_squared_errors(readers.segment) <= min_squared_distances + 1e-12
    ).mean() >= 0.99
    assert (
        compute_squared_errors(readers.segment).sum()
        <= compute_squared_errors(shares.to_numpy().argmax(axis=1).clip(1)).sum()
    )
    assert readers.groupby(SHARES).segment.nunique().max() == 1


def test_empty_clusters_are_reseeded_with_farthest_readers(spark, tables):
    channels = ["Organic Search", "Organic Search", "Paid Search"]
    data_dir = tables(
        pageviews=[
            view("v", None, str(n), channel) for n, channel in enumerate(channels)
        ]
    )
    first, second, third = collect_sorted_rows(
        models.reader_segments(spark, data_dir), "user_id", "segment"
    )
    assert first[1] == second[1] != third[1]


def test_monthly_forecast_extrapolates_trend_and_seasonality(spark):
    def compute_true_value(year: int, month: int) -> float:
        return (100.0 + 5 * (12 * (year - 2021) + month)) * (1.5 if month == 11 else 1)

    months = [(year, month) for year in (2021, 2022) for month in range(1, 13)]
    rows = [
        ("pv", year, month, compute_true_value(year, month)) for year, month in months
    ]
    for declining_metric in ("net_adds", "wau"):
        rows += [(declining_metric, 2022, 1, 40.0), (declining_metric, 2022, 2, 30.0)]
    actuals_df = make_df(
        spark, rows, "metric string, year long, month long, actual double"
    )
    expected = [
        ("pv", month, compute_true_value(2023, month)) for month in range(1, 13)
    ]
    expected += [("net_adds", month, -70.0 - 10 * month) for month in range(1, 13)]
    expected += [("wau", month, 0.0) for month in range(1, 13)]
    assert_same_rows(collect_sorted_rows(forecast_months(actuals_df, 2023)), expected)


def test_forecast_matches_schema_and_is_accurate_on_held_out_months(
    spark, large_sample_dir
):
    forecast_df = models.scorecard_metric_forecast(
        spark, large_sample_dir, date(2022, 7, 1), year=2022
    )
    assert forecast_df.schema.simpleString() == FORECAST.schema.simpleString()
    columns = ["month", "readers", "pv", "sessions"]
    predicted = forecast_df.where("month > 6").toPandas()[columns].set_index("month")
    actual = kpi_engagement(spark, large_sample_dir).where("year = 2022").toPandas()
    actual = actual[columns].set_index("month")
    held_out = actual.loc[predicted.index]
    mape, baseline_mape = (
        abs(forecast / held_out - 1).mean() for forecast in (predicted, actual.loc[6])
    )
    assert (mape < 0.15).all() and (mape < baseline_mape / 2).all()


def test_level_shifts_are_distinguished_from_trend_seasonality_and_spikes(spark):
    week = np.arange(len(SUNDAYS))
    trend = 2000 + 60 * week
    series_means = {
        "growing": trend,
        "deals": trend * np.where(np.isin(week, [23, 47, 48, 81, 99, 100]), 2.4, 1),
        "outage": trend * (week != 60),
        "summers": trend * np.where((week % 52 >= 22) & (week % 52 < 36), 1.4, 1),
        "rise": trend * np.where(week >= 40, 1.4, 1),
        "fall": trend * np.where(week >= 70, 0.6, 1),
    }
    sample_poisson = np.random.default_rng(0).poisson
    rows = [
        (name, day, int(users))
        for name, mean in series_means.items()
        for day, users in zip(SUNDAYS, sample_poisson(mean))
    ]
    counts_df = make_df(spark, rows, "name string, week_end date, users long")
    shifts_df = with_level_shifts(counts_df, ["name"], "users").dropna()
    assert collect_sorted_rows(shifts_df, "name", "week_end", "relative_shift") == [
        ("fall", SUNDAYS[70], pytest.approx(-0.4, abs=0.05)),
        ("rise", SUNDAYS[40], pytest.approx(0.4, abs=0.1)),
    ]


def test_channel_dropping_to_zero_starts_a_new_period(spark, tables):
    views = [
        view(f"{channel}{week}-{user}", day, f"{channel}{user}", channel)
        for week, day in enumerate(SUNDAYS[:60])
        for channel in ["Direct", "Social"][: 1 + (week < 30)]
        for user in range(60)
    ]
    data_dir = tables(pageviews=views, user_types=[status(row) for row in views])
    periods_df = models.wau_level_shifts(spark, data_dir).where("user_type = 'anon'")
    actual = collect_sorted_rows(
        periods_df, "session_channel_2", "first_week", "last_week", "median_users"
    )
    assert actual == [
        ("All Channels", SUNDAYS[1], SUNDAYS[29], 120),
        ("All Channels", SUNDAYS[30], SUNDAYS[59], 60),
        ("Direct", SUNDAYS[1], SUNDAYS[59], 60),
        ("Social", SUNDAYS[1], SUNDAYS[29], 60),
        ("Social", SUNDAYS[30], SUNDAYS[59], 0),
    ]


def test_metric_forecasts_are_accurate_with_long_and_short_histories(
    spark, large_sample_dir
):
    def collect_monthly_metrics(df):
        return (
            df.where("year = 2022")
            .toPandas()
            .set_index("month")[list(METRICS)]
            .astype(float)
        )

    actual = collect_monthly_metrics(
        compute_monthly_metrics(Inputs(spark, large_sample_dir))
    )
    july_forecast, january_forecast = (
        collect_monthly_metrics(
            models.scorecard_metric_forecast(
                spark, large_sample_dir, run_date, year=2022
            )
        )
        for run_date in (date(2022, 7, 1), date(2022, 1, 1))
    )
    held_out = actual[actual.index > 6]
    relative_mae = (
        abs(july_forecast - held_out).mean() / abs(actual.loc[6] - held_out).mean()
    )
    assert (relative_mae < 1).all(), relative_mae
    rate_mape = abs(january_forecast / actual - 1)[
        [*RATE_METRICS, "sessions_per_reader"]
    ].mean()
    assert (rate_mape < 0.1).all(), rate_mape
