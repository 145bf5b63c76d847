"""Test the models against reference computations and simple baselines on held-out trips."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterworks.models.anomalies import score_anomalies, score_trip_anomalies
from meterworks.models.clusters import TripProfiles, cluster_trip_profiles
from meterworks.models.duration import predict_trip_duration, score_durations
from meterworks.models.forecast import forecast_week, forecast_zone_demand
from meterworks.models.payment import classify_payments, impute_payment_type
from meterworks.models.tariff import predict_fares, fit_fare_tariff, fit_tariffs
from meterworks.schema import DISTANCE, FARE, MINUTES
from meterworks.sources.tables import read_valid_trips
from tests.builders import record, collect_sorted_rows, trips
from tests.comparison import run_sql

MARCH_START = datetime(2018, 3, 1)


def load_valid_trips(data_dir):
    return (
        run_sql(data_dir, "FROM {{valid_trips trips_raw}}")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )


def to_pandas_by_row_id(df):
    return df.toArrow().to_pandas().set_index("row_id").sort_index()


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        fit_fare_tariff,
        predict_trip_duration,
        impute_payment_type,
        cluster_trip_profiles,
        forecast_zone_demand,
        score_trip_anomalies,
    ],
)
def test_empty_input_returns_no_rows(spark, no_data, job):
    assert job(spark, no_data).collect() == []


def test_fitted_fares_match_least_squares(spark, data_dir):
    trips_pdf = (
        load_valid_trips(data_dir)
        .query("trip_duration_minutes <= 180")
        .assign(one=1.0, fitted=np.nan)
    )
    for _, group in trips_pdf.groupby("ratecodeid", dropna=False):
        if len(group) >= 30:
            features = group[["one", DISTANCE, MINUTES]].to_numpy()
            trips_pdf.loc[group.index, "fitted"] = (
                features @ np.linalg.lstsq(features, group[FARE])[0]
            )
    fitted = to_pandas_by_row_id(fit_fare_tariff(spark, data_dir)).fitted_fare
    pd.testing.assert_series_equal(
        fitted, trips_pdf.fitted, rtol=1e-8, check_names=False
    )


def test_fit_tariffs_handles_constant_and_collinear_features(spark):
    def make_tariff_records(rate_code, miles_fn, seconds_fn):
        return [
            record(
                seconds=seconds_fn(step),
                trip_distance=miles_fn(step),
                fare_amount=3.0 + step,
                ratecodeid=rate_code,
            )
            for step in range(1, 31)
        ]

    trips_df = trips(
        spark,
        *make_tariff_records(1, lambda step: 0.1 * step, lambda step: 70 * step),
        *make_tariff_records(2, lambda step: 0.3, lambda step: 70 * step),
        *make_tariff_records(None, lambda step: 0.3, lambda step: 70),
    )
    for row in predict_fares(trips_df, fit_tariffs(trips_df)).collect():
        assert row.fitted_fare == pytest.approx(
            row.fare_amount if row.ratecodeid else 18.5
        )


def test_duration_model_outperforms_median_pace_baseline(spark, small_data):
    trips_pdf = load_valid_trips(small_data)
    train_pdf = trips_pdf[trips_pdf.pickup < MARCH_START]
    test_pdf = trips_pdf[trips_pdf.pickup >= MARCH_START]
    baseline = test_pdf[DISTANCE] * (train_pdf[MINUTES] / train_pdf[DISTANCE]).median()
    scored_pdf = to_pandas_by_row_id(predict_trip_duration(spark, small_data))
    assert scored_pdf.actual_minutes.equals(test_pdf[MINUTES])
    median_abs_error = (scored_pdf.predicted_minutes - test_pdf[MINUTES]).abs().median()
    assert median_abs_error <= 0.6 * (baseline - test_pdf[MINUTES]).abs().median()


def test_held_out_trips_do_not_leak_into_duration_model(spark, tmp_path):
    held_out_outlier = record("2018-03-01", 9_000, pulocationid=265, trip_distance=2.0)
    scored_df = score_durations(
        trips(spark, record(), record(), held_out_outlier), f"{tmp_path}/trained.json"
    )
    assert collect_sorted_rows(scored_df) == [(3, 150.0, pytest.approx(30.0))]
    assert collect_sorted_rows(
        score_durations(trips(spark, held_out_outlier), f"{tmp_path}/untrained.json")
    ) == [(1, 150.0, None)]


def test_payment_classifier_is_at_least_as_accurate_as_tip_baseline(spark, small_data):
    trips_pdf = load_valid_trips(small_data)
    test_pdf = trips_pdf[
        trips_pdf.payment_type.isin([1, 2]) & (trips_pdf.pickup >= MARCH_START)
    ]
    tip_baseline = np.where(
        np.isfinite(test_pdf.tip_amount) & (test_pdf.tip_amount > 0), 1, 2
    )
    scored_pdf = to_pandas_by_row_id(impute_payment_type(spark, small_data))
    assert scored_pdf.index.equals(
        test_pdf.index.union(trips_pdf.index[trips_pdf.payment_type.isna()])
    )
    assert scored_pdf.card_probability.between(0, 1).all()
    accuracy = (
        scored_pdf.predicted_type[test_pdf.index] == test_pdf.payment_type
    ).mean()
    assert accuracy >= (tip_baseline == test_pdf.payment_type).mean() - 0.005


def test_payment_classifier_infers_missing_tip_from_total_and_uses_uniform_prior_if_untrained(
    spark, tmp_path
):
    def make_payment_record(payment_type, total):
        return record(
            payment_type=payment_type,
            tip_amount=float("nan"),
            extra=0.0,
            tolls_amount=0.0,
            total_amount=total,
        )

    unlabelled = [make_payment_record(None, 15.0), make_payment_record(None, 12.0)]
    trained_df = classify_payments(
        trips(
            spark,
            *unlabelled,
            *[make_payment_record(1, 14.0), make_payment_record(2, 12.0)] * 5,
        ),
        f"{tmp_path}/trained",
    )
    assert collect_sorted_rows(trained_df, "row_id", "predicted_type") == [
        (1, 1),
        (2, 2),
    ]
    untrained_df = classify_payments(trips(spark, *unlabelled), f"{tmp_path}/untrained")
    assert collect_sorted_rows(untrained_df) == [(1, None, 0.5, 1), (2, None, 0.5, 1)]


def test_clusters_have_low_inertia_and_trips_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    trips_pdf = load_valid_trips(data_dir)
    log_features = np.log(trips_pdf[[DISTANCE, MINUTES, FARE]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    clusters = to_pandas_by_row_id(cluster_trip_profiles(spark, data_dir)).cluster_id

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(clusters).mean()
    nearest = centroids.index[
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert clusters.index.equals(trips_pdf.index) and set(clusters) == set(range(6))
    assert (nearest == clusters).mean() >= 0.97
    assert compute_inertia(clusters) <= 0.85 * compute_inertia(
        (trips_pdf[DISTANCE].rank(method="first") - 1) * 6 // len(trips_pdf)
    )


def test_centroids_are_robust_to_outliers(spark):
    id_col = F.col("id")
    inliers_df = spark.range(60_000).select(
        [F.exp(id_col % 6).alias(name) for name in (DISTANCE, MINUTES, FARE)]
    )
    outliers_df = spark.range(300).select(
        [
            F.exp(F.hash(id_col, F.lit(name)) % 8).alias(name)
            for name in inliers_df.columns
        ]
    )
    assigned_df = TripProfiles.fit(inliers_df.union(outliers_df)).assign(
        inliers_df.distinct()
    )
    assert collect_sorted_rows(assigned_df, "cluster_id") == [
        (cluster_id,) for cluster_id in range(6)
    ]


def test_model_fitted_on_identical_trips_assigns_new_trips_to_single_cluster(
    spark, tmp_path
):
    TripProfiles.fit(trips(spark, *[record(trip_distance=0.7)] * 7)).save(
        spark, f"{tmp_path}/profiles.json"
    )
    assigned_df = TripProfiles.load(spark, f"{tmp_path}/profiles.json").assign(
        trips(spark, record(fare_amount=80.0))
    )
    assert collect_sorted_rows(assigned_df, "cluster_id") == [(0,)]


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_forecast_outperforms_per_zone_weekly_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips_pdf = load_valid_trips(data_dir)
    forecast_pdf = forecast_zone_demand(spark, data_dir).toArrow().to_pandas()
    zone_hours = pd.MultiIndex.from_arrays(
        [
            forecast_pdf.pulocationid,
            forecast_pdf.hour_start.dt.weekday,
            forecast_pdf.hour_start.dt.hour,
        ]
    )

    def count_pickups(start, end):
        period_pdf = trips_pdf[(trips_pdf.pickup >= start) & (trips_pdf.pickup < end)]
        return period_pdf.groupby(["pulocationid", "weekday", "hour"]).size()

    train_counts = count_pickups("2018-01-01", "2018-03-19")
    baseline = train_counts.reindex(zone_hours, fill_value=0).to_numpy() / 11
    assert zone_hours.is_unique and len(forecast_pdf) == 168 * len(
        train_counts.index.unique("pulocationid")
    )
    assert (
        forecast_pdf.actual_trips
        == count_pickups("2018-03-19", "2018-03-26")
        .reindex(zone_hours, fill_value=0)
        .to_numpy()
    ).all()
    assert ((forecast_pdf.forecast_trips - forecast_pdf.actual_trips) ** 2).mean() < (
        (baseline - forecast_pdf.actual_trips) ** 2
    ).mean()
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(baseline.sum(), rel=0.05)


def test_forecast_week_does_not_leak_into_training(spark):
    future_records = [
        record("2018-03-19 00:00:00"),
        record("2018-03-19 00:00:00", pulocationid=11),
    ]
    forecast_df = forecast_week(
        trips(spark, record("2018-03-18 23:59:59"), *future_records)
    )
    assert collect_sorted_rows(
        forecast_df.where("actual_trips > 0 OR forecast_trips > 0")
    ) == [
        (10, datetime(2018, 3, 19), 1, 0.0),
        (10, datetime(2018, 3, 25, 23), 0, pytest.approx(1 / 11)),
    ]


def test_injected_anomalies_are_flagged_with_their_cause(spark, medium_data):
    # Inject synthetic anomalies: multiply every 500th fare by 10 and every 500th duration by 20.
    bucket = F.col("row_id") % 500
    multipliers = {
        FARE: F.when(bucket == 0, 10).otherwise(1),
        MINUTES: F.when(bucket == 1, 20).otherwise(1),
    }
    corrupted_df = read_valid_trips(spark, medium_data).withColumns(
        {name: F.col(name) * factor for name, factor in multipliers.items()}
    )
    scored_pdf = to_pandas_by_row_id(score_anomalies(corrupted_df))
    for remainder, cause in enumerate(["fare", "duration"]):
        injected_pdf = scored_pdf[scored_pdf.index % 500 == remainder]
        assert (
            injected_pdf.is_anomaly & (injected_pdf.main_cause == cause)
        ).mean() > 0.9
    assert scored_pdf[scored_pdf.index % 500 > 1].is_anomaly.mean() < 0.02


def test_distance_anomalies_are_flagged_on_rare_routes(spark, medium_data):
    trips_pdf = load_valid_trips(medium_data)
    route_counts = trips_pdf.groupby(
        ["pulocationid", "dolocationid"]
    ).speed_mph.transform("size")
    injected_ids = (
        trips_pdf[route_counts <= 3]
        .drop_duplicates(["pulocationid", "dolocationid"])
        .index[::50]
    )
    # Inject synthetic anomalies: multiply the selected distances by 10.
    inflated_distance = F.col(DISTANCE) * F.when(
        F.col("row_id").isin(injected_ids.tolist()), 10
    ).otherwise(1)
    scored_pdf = to_pandas_by_row_id(
        score_anomalies(
            read_valid_trips(spark, medium_data).withColumn(DISTANCE, inflated_distance)
        )
    )
    assert np.isfinite(scored_pdf.distance_miss).all()
    assert scored_pdf.is_anomaly[injected_ids].mean() > 0.9
    assert (
        scored_pdf.distance_miss[injected_ids]
        > scored_pdf.distance_miss.drop(injected_ids).quantile(0.95)
    ).mean() > 0.9


def test_edge_case_trips_get_finite_scores_and_predictions(spark, awkward_data):
    scored_pdf = to_pandas_by_row_id(score_trip_anomalies(spark, awkward_data))
    assert (
        scored_pdf.index.equals(load_valid_trips(awkward_data).index)
        and np.isfinite(scored_pdf.score).all()
    )
    predicted = to_pandas_by_row_id(
        predict_trip_duration(spark, awkward_data)
    ).predicted_minutes
    assert np.isfinite(predicted).all() and (predicted > 0).all()
