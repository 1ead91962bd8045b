"""Test the models on held-out data and on small synthetic datasets with known results."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from footfall.models import abuse, ads, attribution, forecast, sites
from footfall.operators.joins import join_null_safe
from footfall.operators.measures import clean_traffic
from footfall.schemas import DAILY_AD_ROTATION, DAILY_TRAFFIC, DONATION, MESSAGE_SCHEMA
from footfall.sources.snapshot import read_table
from tests.building import (
    TODAY,
    count_rows,
    day,
    event,
    make_df,
    utc_timestamp,
    message,
    payload,
    make_report_row,
)


@pytest.fixture(scope="module")
def snapshot(data_dir):
    return str(data_dir / "sf0.01")


def rotation(spark, *rows):
    columns = (
        "site_id",
        "placement_id",
        "ad_id",
        "impression_count",
        "click_count",
        "traffic_date",
    )
    records = [make_report_row(**dict(zip(columns, row))) for row in rows]
    return make_df(spark, records, DAILY_AD_ROTATION.schema)


def test_forecast_beats_training_mean_on_held_out_days(spark, snapshot):
    actual_df = clean_traffic(read_table(spark, snapshot, "daily_traffic"))
    series_keys = ["application_id", "site_id"]
    training_df = actual_df.where(col("traffic_date") <= day(-8))
    scored = (
        forecast.forecast_daily_sessions(spark, snapshot)
        .join(actual_df, DAILY_TRAFFIC.keys)
        .join(
            training_df.groupBy(*series_keys).agg(avg("session_count").alias("mean")),
            series_keys,
        )
        .collect()
    )
    absolute_error = sum(abs(row.forecast - row.session_count) for row in scored)
    assert len(scored) > 200
    assert absolute_error < 0.85 * sum(
        abs(row.mean - row.session_count) for row in scored
    )


def test_forecast_preserves_seasonality_despite_outlier_and_ignores_future_rows(spark):
    def baseline_sessions(date):
        return 100 if date.weekday() < 5 else 50

    rows = [
        make_report_row(traffic_date=day(-n), session_count=baseline_sessions(day(-n)))
        for n in range(56)
    ]
    rows += [
        make_report_row(traffic_date=day(-9), session_count=100_000),
        {},
        *rows[:5],
    ]
    rows += [
        make_report_row(site_id=8, traffic_date=day(-n), session_count=-1)
        for n in range(14)
    ]
    rows += [make_report_row(site_id=9, traffic_date=day(-n)) for n in range(13)]
    future_rows = [
        make_report_row(site_id=site, traffic_date=day(1), session_count=999)
        for site in (7, 9)
    ]

    def predict_sessions(traffic_rows):
        forecast_df = forecast.forecast_sessions(
            make_df(spark, traffic_rows, DAILY_TRAFFIC.schema), TODAY
        )
        return {
            (row.site_id, row.traffic_date): row.forecast
            for row in forecast_df.collect()
        }

    next_week = [day(n) for n in range(1, 8)]
    expected = {(7, date): baseline_sessions(date) for date in next_week} | {
        (8, date): 0 for date in next_week
    }
    assert predict_sessions(rows) == pytest.approx(expected, rel=0.2)
    assert predict_sessions(rows + future_rows) == pytest.approx(predict_sessions(rows))


def test_click_rates_beat_overall_rate_on_held_out_week(spark, snapshot):
    valid_df = ads.filter_valid_days(read_table(spark, snapshot, "daily_ad_rotation"))
    training_df = valid_df.where(col("traffic_date") < day(-6))
    (overall_rate,) = training_df.agg(
        F.sum("click_count") / F.sum("impression_count")
    ).first()
    held_out = ads.predict_ad_click_rate(spark, snapshot).collect()

    def log_loss(row, rate):
        non_clicks = row.impressions - row.click_total
        return -row.click_total * math.log(rate) - non_clicks * math.log(1 - rate)

    model_loss = sum(log_loss(row, row.predicted_rate) for row in held_out)
    assert model_loss < 0.97 * sum(log_loss(row, overall_rate) for row in held_out)


def test_click_rates_are_between_zero_and_one_and_ignore_held_out_counts(spark):
    training = [
        (7, 1, 1, 900, 900, day(-1)),
        (7, 2, 2, 900, 0, day(-1)),
        (7, 1, 3, 5, 9, day(-1)),
    ]

    def predict_rates_by_ad(clicks, history=training):
        held_out = [(7, ad_id, ad_id, 10, clicks, TODAY) for ad_id in (1, 2, 3, None)]
        rates_df = ads.held_out_click_rates(rotation(spark, *history, *held_out), TODAY)
        return dict(count_rows(rates_df, "ad_id", "predicted_rate").keys())

    rates = predict_rates_by_ad(0)
    assert 0 < rates[2] < rates[3] < rates[1] < 1
    assert predict_rates_by_ad(10) == rates
    assert predict_rates_by_ad(0, history=[]) == {1: 0.5, 2: 0.5, 3: 0.5}


def test_recommendations_match_brute_force_scoring(spark):
    rng, all_ads = random.Random(6), range(1, 16)
    slots = [(site, placement) for site in range(6) for placement in range(3)]
    shown_ads = {slot: set(rng.sample(all_ads, rng.randint(1, 5))) for slot in slots}
    shown_ads[0, 0], shown_ads[1, 0] = set(all_ads), set(all_ads[1:])
    rows = [
        (*slot, ad, 5_000, rng.randint(10 * ad, 20 * ad))
        for slot in slots
        for ad in shown_ads[slot]
    ]
    history_df = rotation(
        spark, *rows, *rows[:3], (None, 1, 1, 10, 1), (2, 2, None, 10, 1)
    )

    unseen = [
        (*slot, ad) for slot in slots for ad in all_ads if ad not in shown_ads[slot]
    ]
    model = ads.ClickModel.fit(ads.filter_valid_days(history_df))
    scored = model.predict(rotation(spark, *unseen)).collect()
    expected = set()
    for slot in slots:
        slot_rows = [row for row in scored if (row.site_id, row.placement_id) == slot]
        candidates = [(-row.predicted_rate, row.ad_id) for row in slot_rows]
        expected |= {
            (*slot, rank, ad) for rank, (_, ad) in enumerate(sorted(candidates)[:3], 1)
        }

    actual = count_rows(
        ads.recommend_ads(history_df), "site_id", "placement_id", "position", "ad_id"
    )
    assert actual == Counter(expected)


def test_inferred_sources_beat_majority_class_on_held_out_events(spark, snapshot):
    events_df = read_table(spark, snapshot, "ui_events").distinct()
    held_out_df = events_df.where(
        (col("event_date") >= day(-6)) & (col("source") != "")
    )
    predictions_df = attribution.infer_traffic_source(spark, snapshot)
    scored = join_null_safe(
        held_out_df, predictions_df, ["code", "referer"], "inner"
    ).collect()

    correct_count = sum(row.source.lower() == row.predicted_source for row in scored)
    majority_count = max(Counter(row.source.lower() for row in scored).values())
    assert len(scored) == held_out_df.count()
    assert (correct_count - majority_count) / len(scored) > 0.15


def test_source_inference_generalizes_to_unseen_hosts_and_ignores_held_out_labels(
    spark,
):
    def make_events(count, referer, source, date=day(-1)):
        return [
            event(referer=referer, source=source, event_date=date) for _ in range(count)
        ]

    unlabelled = (
        make_events(2, "https://mail.new.test/", "")
        + make_events(1, "no url", None) * 3
    )
    training = make_events(9, "https://mail.old.test/a", "EMAIL") + make_events(
        20, None, "direct"
    )
    held_out = make_events(99, "https://mail.new.test/", "social", TODAY)

    def predict_sources(events):
        predictions_df = attribution.infer_sources(make_df(spark, events), TODAY)
        return set(
            count_rows(
                predictions_df, "referer", "unlabelled_events", "predicted_source"
            )
        )

    assert predict_sources(unlabelled + training + held_out) == {
        ("https://mail.new.test/", 2, "email"),
        ("https://mail.old.test/a", 0, "email"),
        ("no url", 1, "direct"),
        (None, 0, "direct"),
    }
    assert {source for _, _, source in predict_sources(unlabelled + held_out)} == {None}


def test_segments_converge_and_explain_most_variance(spark, snapshot):
    rows = np.array(sites.cluster_site_profiles(spark, snapshot).collect())
    points = rows[:, 1:5]
    segments = rows[:, 5].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).all()
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    counts_by_site = {1: (9, 1), 2: (90, 10), 3: (1, 9), 4: (0, None), None: (1, 1)}
    rows = [
        make_report_row(site_id=site, session_count=sessions, donation_count=donations)
        for site, (sessions, donations) in counts_by_site.items()
    ]
    segments_df = sites.segment_sites(make_df(spark, rows, DAILY_TRAFFIC.schema))
    segment_by_site = dict(count_rows(segments_df, "site_id", "segment").keys())
    assert set(segment_by_site) == {1, 2, 3}
    assert segment_by_site[1] == segment_by_site[2] != segment_by_site[3]
    assert (
        sites.segment_sites(make_df(spark, [], DAILY_TRAFFIC.schema)).dtypes
        == segments_df.dtypes
    )


def make_click(offset_seconds, **fields):
    sent_at = (
        utc_timestamp("2024-01-27") + dt.timedelta(seconds=offset_seconds)
    ).strftime("%Y-%m-%dT%H:%M:%S")
    return message(payload(DONATION, timestamp=f"{sent_at}Z", **fields), sent_at)


def score_bursts_with_organic_clicks(spark, scripted_clicks):
    rng = random.Random(7)
    three_days = 3 * 86_400
    busy_referer = "https://busy.test/"
    clicks = [
        make_click(rng.randrange(three_days), referer=busy_referer)
        for _ in range(6_000)
    ]
    clicks += [
        make_click(rng.randrange(three_days), site=8, code=n % 9) for n in range(60)
    ]
    clicks += [make_click(50_000, site=8, referer="https://replayed.test/")] * 30
    clicks += [
        message(None),
        make_click(0, site=None),
        message(payload(DONATION, timestamp=None)),
    ]
    return abuse.score_bursts(
        make_df(spark, clicks + scripted_clicks, MESSAGE_SCHEMA)
    ).collect()


def test_flags_scripted_clicks_but_not_busy_channels_or_replays(spark):
    scripted_clicks = [
        make_click(90_200 + 15 * n, site=8, referer="http://script.test/")
        for n in range(12)
    ]
    bursts = score_bursts_with_organic_clicks(spark, scripted_clicks)
    (flagged,) = [row for row in bursts if row.scripted_probability > 0.5]
    assert (flagged.referer_host, flagged.clicks) == ("script.test", 12)
    assert flagged.burst_end - flagged.burst_start == dt.timedelta(seconds=165)
    assert max(row.clicks for row in bursts) > 2 * flagged.clicks


def test_flags_entire_burst_when_script_runs_long_or_rotates_codes_or_hosts(spark):
    long_running = [
        make_click(90_000 + 15 * n, referer="http://long.test/", code="l")
        for n in range(2_880)
    ]
    rotating_codes = [
        make_click(200_100 + n, referer="http://codes.test/", code=n)
        for n in range(300)
    ]
    rotating_hosts = [
        make_click(20_000 + n, site=8, referer=f"http://{n}.test/", code="h")
        for n in range(100)
    ]
    bursts = score_bursts_with_organic_clicks(
        spark, long_running + rotating_codes + rotating_hosts
    )
    flagged = [row for row in bursts if row.scripted_probability > 0.5]
    assert {(row.scope, row.referer_host, row.code, row.clicks) for row in flagged} == {
        ("channel", "long.test", "l", 2_880),
        ("host", "codes.test", None, 300),
        ("code", None, "h", 100),
    }


def test_flags_continuous_script_by_regular_click_intervals(spark):
    scripted_clicks = [
        make_click(100 + 15 * n, referer="http://long.test/") for n in range(2_880)
    ]
    (burst,) = abuse.score_bursts(
        make_df(spark, scripted_clicks, MESSAGE_SCHEMA)
    ).collect()
    assert burst.clicks == 2_880 and burst.scripted_probability > 0.5
