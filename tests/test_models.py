"""Test models against brute-force references, synthetic data with known patterns, and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adloom import Warehouse
from adloom.models import forecast, hours, jobs, rates, traffic
from adloom.models.segments import cluster_by_daypart, fill_empty_segments
from adloom.schemas import STAGED_ADS, UNIFIED_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_tuples,
    make_unified_row,
)


@pytest.fixture
def staged(spark, medium_dir):
    return Warehouse(spark, medium_dir).read(STAGED_ADS)


def compute_platform_rates(train_df, event_col: str) -> dict[str, float]:
    return dict(
        collect_tuples(
            train_df.groupBy("platform").agg(F.sum(event_col) / F.sum("impressions"))
        )
    )


def collect_positive_spend(staged_df) -> pd.DataFrame:
    eligible_df = staged_df.where(
        "currency = 'USD' AND spend > 0 AND timestamp_utc IS NOT NULL"
    )
    return eligible_df.selectExpr(
        "platform", "ad_id", "hour(timestamp_utc) AS hour", "double(spend)"
    ).toPandas()


def test_click_rate_model_beats_platform_average_baseline(spark, medium_dir, staged):
    scored_pdf = jobs.click_rate_model(spark, medium_dir).toPandas()
    train_df = staged.where(
        "timestamp_utc < '2024-02-15' AND impressions > 0 AND clicks BETWEEN 0 AND impressions"
    )

    def log_loss(rate: pd.Series) -> float:
        return -(
            scored_pdf.clicks * np.log(rate)
            + (scored_pdf.impressions - scored_pdf.clicks) * np.log1p(-rate)
        ).sum()

    assert scored_pdf.predicted_rate.between(0, 1, inclusive="neither").all()
    assert log_loss(scored_pdf.predicted_rate) < log_loss(
        scored_pdf.platform.map(compute_platform_rates(train_df, "clicks"))
    )


def test_view_imputation_beats_platform_average_baseline(spark, medium_dir, staged):
    imputed_pdf = jobs.impute_video_views(spark, medium_dir).toPandas()
    train_df = staged.where(
        "timestamp_utc < '2024-02-15' AND impressions BETWEEN 0 AND 2147483647 AND video_views IS NOT NULL"
    )
    baseline = imputed_pdf.impressions * imputed_pdf.platform.map(
        compute_platform_rates(train_df, "video_views")
    )
    assert (
        imputed_pdf.estimated_views.between(0, imputed_pdf.impressions).all()
        and imputed_pdf.video_views.isna().any()
    )
    assert (imputed_pdf.estimated_views - imputed_pdf.video_views).abs().sum() < (
        baseline - imputed_pdf.video_views
    ).abs().sum()


def test_click_rate_model_avoids_label_leakage_and_handles_unseen_categories(
    spark, warehouse
):
    def predict(holdout_clicks: int) -> list[tuple]:
        holdout_rows = [
            make_unified_row(),
            make_unified_row(ad_id="new", platform="x", device_type=None),
        ]
        rows = [make_unified_row(clicks=0)] + [
            row | {"timestamp_utc": at(days=9), "clicks": holdout_clicks}
            for row in holdout_rows
        ]
        scored_df = rates.predict_click_rates(
            make_df(spark, UNIFIED_SCHEMA, rows),
            rates.RateModel(warehouse, "m"),
            date(2024, 1, 5),
        )
        return collect_tuples(scored_df, "ad_id", "predicted_rate")

    predictions = predict(0)
    assert len(predictions) == 2 and all(0 < rate < 1 for _, rate in predictions)
    assert_same_rows(predict(100), predictions)


def test_quarantine_risk_model_meets_minimum_auc(spark, medium_dir):
    scored_pdf = jobs.quarantine_risk_model(spark, medium_dir).toPandas()
    assert scored_pdf.risk.between(0, 1).all() and scored_pdf.quarantined.isna().any()
    labelled_pdf = scored_pdf.dropna(subset="quarantined")
    is_positive = labelled_pdf.quarantined.astype(bool)
    mean_rank = labelled_pdf.risk.rank()[is_positive].mean()
    assert (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum() >= 0.6


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(staged):
    start_date = date(2024, 2, 27)
    forecast_df = forecast.forecast_spend(staged, start_date)
    forecast_pdf = forecast_df.toPandas().astype(
        {"actual_spend": float, "last_week_spend": float}
    )
    assert (forecast_pdf.groupby(["platform", "ad_id"]).size() == 7).all() and (
        forecast_pdf.forecast_spend >= 0
    ).all()
    baseline_error = (
        (forecast_pdf.last_week_spend - forecast_pdf.actual_spend).abs().sum()
    )
    assert (
        forecast_pdf.forecast_spend - forecast_pdf.actual_spend
    ).abs().sum() < baseline_error
    columns = ("platform", "ad_id", "day", "forecast_spend")
    history_only_forecast_df = forecast.forecast_spend(
        staged.where("timestamp_utc < '2024-02-27'"), start_date
    )
    assert_same_rows(
        collect_tuples(history_only_forecast_df, *columns),
        collect_tuples(forecast_df, *columns),
    )


def test_weekday_factors_are_learned_from_all_history_and_all_ads(spark):
    inactive_ad_rows = [
        make_unified_row(
            ad_id=str(ad), timestamp_utc=at(days=day), spend=1 if day % 7 else 3
        )
        for ad in range(20)
        for day in range(21)
    ]
    df = make_df(
        spark,
        UNIFIED_SCHEMA,
        [*inactive_ad_rows, make_unified_row(timestamp_utc=at(days=55))],
    )
    monday, tuesday, *_ = sorted(
        collect_tuples(
            forecast.forecast_spend(df, date(2024, 2, 26)), "day", "forecast_spend"
        )
    )
    assert monday[1] > 1.5 * tuesday[1]


def test_hour_factors_match_iterative_proportional_fitting(staged):
    fitted = {
        (platform, hour): factor
        for platform, hour, factor in collect_tuples(
            hours.fit_hour_factors(staged), "platform", "hour", "factor"
        )
    }
    for platform, spend_pdf in collect_positive_spend(staged).groupby("platform"):
        counts = pd.crosstab(spend_pdf.ad_id, spend_pdf.hour).to_numpy()
        ad_totals, hour_totals = (
            spend_pdf.groupby(key).spend.sum().to_numpy() for key in ("ad_id", "hour")
        )
        factors = np.ones(24)
        for _ in range(500):
            factors = hour_totals / ((ad_totals / (counts @ factors)) @ counts)
        assert [fitted[platform, hour] for hour in range(24)] == pytest.approx(
            factors / factors.mean(), rel=1e-5
        )


def test_hour_factors_handle_low_spend_links_and_normalize_per_connected_component(
    spark,
):
    # Only two low-spend ads connect hours 0, 1 and 2. Hours 5 and 6 form a separate component, and 9 is isolated.
    spends = [
        ("big", 0, 10**6),
        ("huge", 1, 10**7),
        ("a", 0, 0.01),
        ("a", 1, 0.1),
        ("b", 1, 0.01),
        ("b", 2, 0.19),
    ]
    spends += [("c", 5, 1), ("c", 6, 3), ("d", 9, 7)]
    df = make_df(
        spark,
        UNIFIED_SCHEMA,
        [
            make_unified_row(ad_id=ad, timestamp_utc=at(hour), spend=spend)
            for ad, hour, spend in spends
        ],
    )
    expected = {0: 1 / 67, 1: 10 / 67, 2: 190 / 67, 5: 0.5, 6: 1.5, 9: 1}
    assert dict(
        collect_tuples(hours.fit_hour_factors(df), "hour", "factor")
    ) == pytest.approx(expected, rel=1e-4)


def test_segments_are_compact_and_deterministic(staged):
    segments_df = cluster_by_daypart(staged)
    segments_pdf = segments_df.toPandas().set_index(["platform", "ad_id"]).sort_index()
    spend_pdf = collect_positive_spend(staged)
    spend = (
        spend_pdf.pivot_table(
            "spend", ["platform", "ad_id"], "hour", "sum", fill_value=0
        )
        .loc[segments_pdf.index]
        .to_numpy()
    )
    profiles = spend / spend.sum(axis=1, keepdims=True)
    centroids = np.array(
        [
            profiles[segments_pdf.segment == segment].mean(axis=0)
            for segment in range(1, 6)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment - 1], abs=1e-9
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.95
    assert (segments_pdf.distance**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        collect_tuples(cluster_by_daypart(staged.repartition(5))),
        collect_tuples(segments_df),
    )


def test_proportional_ads_share_a_segment_and_near_duplicates_can_be_split(spark):
    hourly_spends = [
        ("a", 0.1, 0.2),
        ("b", 1, 2),
        ("c", 10**6, "2000000.01"),
        ("d", 9, 1),
        ("e", 9, "1.000001"),
        ("f", 1, 1),
    ]
    rows = [
        make_unified_row(ad_id=ad, timestamp_utc=at(hour), spend=spends[hour])
        for ad, *spends in hourly_spends
        for hour in (0, 1)
    ]
    segments = dict(
        collect_tuples(
            cluster_by_daypart(make_df(spark, UNIFIED_SCHEMA, rows)), "ad_id", "segment"
        )
    )
    assert segments["a"] == segments["b"] and set(segments.values()) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_many_ads_with_few_profiles_get_one_segment_per_profile(spark, profiles):
    rows = [
        make_unified_row(ad_id=str(ad), timestamp_utc=at(ad if ad < profiles else 0))
        for ad in range(200)
    ]
    result = collect_tuples(
        cluster_by_daypart(make_df(spark, UNIFIED_SCHEMA, rows)), "segment", "distance"
    )
    assert (
        len(result) == 200
        and len(set(result)) == profiles
        and {distance for _, distance in result} == {0}
    )


def test_empty_segments_are_filled_with_worst_fitting_profiles(spark):
    shares = {"a": 0.5, "b": 0.5, "c": 0.5, "near": 0.625, "far": 0.0, "far too": 0.0}
    rows = [
        ("meta", ad, [share, 1 - share] + [0.0] * 22, 1) for ad, share in shares.items()
    ]
    assignments_df = make_df(
        spark, "platform string, ad_id string, profile array<double>, segment int", rows
    )
    segments = dict(
        collect_tuples(
            fill_empty_segments(assignments_df, [2, 3, 4]), "ad_id", "segment"
        )
    )
    assert segments == {"a": 1, "b": 1, "c": 1, "far": 2, "far too": 2, "near": 3}


def test_traffic_scoring_flags_injected_fraud_but_not_low_volume_days(spark):
    rng = np.random.default_rng(1)
    daily_metrics = {
        (str(ad), day): {
            "impressions": 5000,
            "clicks": int(rng.poisson(40 + ad)),
            "video_views": int(rng.poisson(500)),
            "spend": 20,
        }
        for ad in range(30)
        for day in range(10)
    }
    daily_metrics["1", 3]["clicks"] = 900
    daily_metrics["2", 3]["video_views"] = 4900
    daily_metrics["3", 3] = {
        "impressions": 500_000,
        "clicks": 4300,
        "video_views": 50_000,
        "spend": 20,
    }
    daily_metrics["4", 3] = {
        "impressions": 2**32 - 1,
        "clicks": None,
        "video_views": None,
        "spend": None,
    }
    daily_metrics["5", 3] = {
        "impressions": 20,
        "clicks": 1,
        "video_views": 3,
        "spend": 0.08,
    }
    daily_metrics["new", 3] = {
        "impressions": 5000,
        "clicks": 2500,
        "video_views": 500,
        "spend": 20,
    }
    rows = [
        make_unified_row(ad_id=ad, timestamp_utc=at(days=day), **metrics)
        for (ad, day), metrics in daily_metrics.items()
    ]
    scored_pdf = traffic.score_traffic(make_df(spark, UNIFIED_SCHEMA, rows)).toPandas()
    assert len(scored_pdf) == len(daily_metrics) and scored_pdf.score.notna().all()
    assert sorted(
        scored_pdf[scored_pdf.is_suspicious][["ad_id", "main_signal"]].itertuples(
            index=False
        )
    ) == [
        ("1", "click_rate"),
        ("2", "view_rate"),
        ("3", "cheap_impressions"),
        ("4", "impossible_counts"),
        ("new", "click_rate"),
    ]
