"""Model tests for holdout accuracy, data leakage and detection of injected anomalies."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetlake import queries
from fleetlake.models import arrivals, corridors, forecast, styles, trucks, unusual_days
from fleetlake.schemas import EVENTS_SCHEMA, TIMESHEET_SCHEMA, TRUCKS_SCHEMA
from fleetlake.sources.tables import load_table, load_tables
from fleetlake.specs import load_spec_sql
from tests.compare import run_sql
from tests.rows import at, count_row_occurrences, make_event, frame

DISTINCT_EVENTS_SUBQUERY = f"({load_spec_sql('distinct_events')})"
MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize("fleet", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.breakdown_risk_model, "risk BETWEEN 0 AND 1"),
        (queries.fuel_economy_model, "predicted_mpg BETWEEN 1 AND 1000"),
        (
            queries.driver_style_clusters,
            "cluster BETWEEN 0 AND 3 AND violation_count >= 10",
        ),
        (queries.violation_rate_forecast, "predicted_rate BETWEEN 0 AND 1"),
        (queries.unusual_driver_days, "score BETWEEN 0 AND 1000"),
        (queries.route_corridor_deviations, "off_count BETWEEN 1 AND position_count"),
        (queries.trip_arrival_model, "predicted_seconds BETWEEN 0 AND 1e9"),
    ],
)
def test_models_handle_edge_case_and_empty_input(
    spark, request, query, is_sound, fleet
):
    check_results = count_row_occurrences(
        query(spark, request.getfixturevalue(fleet)).selectExpr(is_sound)
    )
    assert set(check_results) == (set() if fleet == "empty_dir" else {True})


def test_breakdown_model_ranks_holdout_trucks_and_can_be_reloaded(
    spark, large_fleet_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    scores = queries.breakdown_risk_model(spark, large_fleet_dir, model_path)
    sql = "FROM scores JOIN truck_breakdowns USING (truck_id) WHERE held_out"
    holdout = run_sql(sql, large_fleet_dir, scores=scores).to_pandas()
    positive_scores, negative_scores = (
        holdout.risk[holdout.broke_down == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.8
    assert holdout.risk.mean() == pytest.approx(holdout.broke_down.mean(), abs=0.05)

    trucks_df, events_df = load_tables(spark, large_fleet_dir, "trucks", "truck_events")
    features = trucks.build_wear_features(trucks_df, events_df)
    assert count_row_occurrences(
        trucks.score_breakdown_risk(PipelineModel.load(model_path), features)
    ) == count_row_occurrences(scores)
    assert count_row_occurrences(scores, "truck_id") == Counter(
        count_row_occurrences(trucks_df, "truck_id").keys() - {None}
    )


def test_holdout_labels_do_not_affect_risk_scores(spark, awkward_dir):
    features = trucks.build_wear_features(
        *load_tables(spark, awkward_dir, "trucks", "truck_events")
    )
    labels = load_table(spark, awkward_dir, "truck_breakdowns")
    flipped_labels = labels.withColumn(
        "broke_down", F.expr("broke_down ^ int(truck_id % 5 = 0)")
    )
    original_scores, flipped_scores = (
        count_row_occurrences(
            trucks.score_breakdown_risk(
                trucks.fit_breakdown_model(features, label_df), features
            )
        )
        for label_df in (labels, flipped_labels)
    )
    assert original_scores == flipped_scores


@pytest.mark.parametrize("fleet", ["fleet_dir", "large_fleet_dir"])
def test_mpg_model_beats_mean_baseline_on_holdout_trucks(spark, request, fleet):
    predictions = (
        queries.fuel_economy_model(spark, request.getfixturevalue(fleet))
        .dropna()
        .toPandas()
    )
    holdout = predictions[predictions.held_out]
    train_mean = predictions.mpg[~predictions.held_out].mean()
    model_mae, baseline_mae = (
        (holdout.mpg - estimate).abs().mean()
        for estimate in (holdout.predicted_mpg, train_mean)
    )
    assert model_mae <= 0.3 * baseline_mae


def test_holdout_mpg_is_excluded_from_training(spark):
    truck_rows = [(1, 10, "Diesel", 20, "A", 2020), (5, 10, "CNG", 90, "B", None)]
    predictions = trucks.predict_mpg(frame(spark, TRUCKS_SCHEMA, truck_rows))
    assert count_row_occurrences(predictions) == Counter(
        [(1, 20, False, 20.0), (5, 90, True, 20.0)]
    )


def test_mpg_model_handles_unique_categories_and_null_years(spark):
    truck_rows = [
        (n, 1000 * n, f"fuel{n}", 40 - n // 50, f"model{n}", None) for n in range(1000)
    ]
    predictions = trucks.predict_mpg(frame(spark, TRUCKS_SCHEMA, truck_rows))
    assert count_row_occurrences(
        predictions.selectExpr("abs(predicted_mpg - mpg) < 1")
    ) == {True: 1000}


@pytest.mark.parametrize("fleet", ["fleet_dir", "large_fleet_dir"])
def test_style_clusters_are_compact_and_centroids_are_persisted(
    spark, lake, request, fleet
):
    data_dir = request.getfixturevalue(fleet)
    assignments = styles.publish_styles(
        lake, load_table(spark, data_dir, "truck_events")
    )
    sql = f"""
        SELECT driver_id, cluster, event_type, count(*) / violation_count AS share
        FROM {DISTINCT_EVENTS_SUBQUERY} JOIN members USING (driver_id) WHERE unsafe
        GROUP BY driver_id, cluster, event_type, violation_count
    """
    shares = run_sql(sql, data_dir, members=assignments).to_pandas()
    features = shares.pivot_table(
        "share", ["driver_id", "cluster"], "event_type", fill_value=0
    )
    centroids = features.groupby("cluster").mean()
    inertia = (
        ((features - features.groupby("cluster").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert np.allclose(features.sum(axis=1), 1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert inertia <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    for row in lake.read_table("style_mixes").collect():
        assert row.mean_share == pytest.approx(
            centroids.loc[row.cluster, row.event_type]
        )


def test_style_clusters_separate_rare_event_types(spark):
    common_rows = [(0, f"common {i}", 1000) for i in range(32)]
    rare_rows = [(driver_id, f"rare {driver_id % 4}", 10) for driver_id in range(1, 41)]
    event_counts = frame(
        spark,
        "driver_id bigint, event_type string, count bigint",
        common_rows + rare_rows,
    )
    assignments = styles.cluster_drivers(event_counts).where("driver_id > 0")
    groups = count_row_occurrences(assignments.selectExpr("driver_id % 4", "cluster"))
    assert len(groups) == len({cluster for _, cluster in groups}) == 4


def test_mpg_model_learns_from_rare_truck_models(spark):
    truck_rows = [
        (n, 1000, "CNG", 10 + n % 701 % 30, f"model{n % 701}", 2020)
        for n in range(3505)
    ]
    holdout = (
        trucks.predict_mpg(frame(spark, TRUCKS_SCHEMA, truck_rows))
        .where("held_out")
        .toPandas()
    )
    assert (holdout.mpg - holdout.predicted_mpg).abs().mean() < 0.5


def test_breakdown_model_loads_in_new_session(spark, awkward_dir):
    scores = count_row_occurrences(queries.breakdown_risk_model(spark, awkward_dir))
    new_session = spark.newSession()
    features = trucks.build_wear_features(
        *load_tables(new_session, awkward_dir, "trucks", "truck_events")
    )
    assert (
        count_row_occurrences(
            trucks.score_breakdown_risk(
                trucks.load_breakdown_model(new_session), features
            )
        )
        == scores
    )


def test_forecast_beats_fleet_rate_and_ignores_future_events(spark, large_fleet_dir):
    events = load_table(spark, large_fleet_dir, "truck_events")
    predictions = forecast.forecast_rates(events)
    sql = f"""
        SELECT count(*) AS weight, avg(unsafe::INTEGER) AS actual, predicted_rate,
               (SELECT sum(past_violations) / sum(past_events) FROM predicted) AS fleet_rate
        FROM {DISTINCT_EVENTS_SUBQUERY} JOIN predicted USING (driver_id)
        WHERE event_date BETWEEN '2024-03-18' AND '2024-03-24'
        GROUP BY driver_id, predicted_rate
    """
    holdout = run_sql(sql, large_fleet_dir, predicted=predictions).to_pandas()
    model_error, baseline_error = (
        (holdout.weight * (holdout.actual - holdout[column]) ** 2).sum()
        for column in ("predicted_rate", "fleet_rate")
    )
    assert model_error <= 0.75 * baseline_error

    history_only_predictions = forecast.forecast_rates(
        events.where(F.col("event_ts") < forecast.FORECAST_START)
    )
    assert count_row_occurrences(history_only_predictions) == count_row_occurrences(
        predictions
    )


def test_injected_anomalies_are_flagged_with_expected_concern(spark):
    rng = random.Random(0)

    def make_shift(driver_id, day, hours=3, violation_rate=0.1, truck_count=1):
        return [
            make_event(
                day * MINUTES_PER_DAY + minute,
                driver_id=driver_id,
                truck_id=driver_id + rng.randrange(truck_count),
                event_type=(
                    "Overspeed" if rng.random() < violation_rate else "Perfect Driving"
                ),
            )
            for minute in range(0, hours * 60 - rng.randrange(60), 5)
        ]

    # Long shifts are normal for driver 0.
    events = [row for day in range(14) for row in make_shift(0, day, hours=11)]
    events += [
        row
        for driver_id in range(1, 30)
        for day in range(14)
        for row in make_shift(driver_id, day)
    ]
    events += (
        make_shift(1, 14, hours=11)
        + make_shift(2, 14, violation_rate=0.8)
        + make_shift(3, 14, truck_count=4)
    )
    daily_metrics = unusual_days.compute_daily_driver_metrics(
        frame(spark, EVENTS_SCHEMA, events), frame(spark, TIMESHEET_SCHEMA, [])
    )
    anomalies = unusual_days.score_daily_anomalies(daily_metrics).where("is_unusual")
    assert count_row_occurrences(
        anomalies.where("event_date = '2024-04-03'"), "driver_id", "concern"
    ) == Counter([(1, "fatigue"), (2, "misuse"), (3, "stolen_login")])
    assert anomalies.count() <= 0.02 * daily_metrics.count()
    assert anomalies.where("driver_id = 0 AND concern = 'fatigue'").isEmpty()


def test_flags_stolen_login_but_not_shared_login_or_truck_swap(spark):
    def make_daily_events(driver_id, day, truck_count, **overrides):
        truck_ids = range(driver_id, driver_id + truck_count)
        return [
            make_event(
                day * MINUTES_PER_DAY + minute,
                driver_id=driver_id,
                truck_id=truck_id,
                **overrides,
            )
            for truck_id in truck_ids
            for minute in range(0, 20, 2)
        ]

    normal_days = [
        (driver_id, day, 1) for driver_id in range(2, 12) for day in range(23)
    ]
    shared_login_days = [(99, day, 40 + day % 7 * 5) for day in range(24)]
    injected_days = [(2, 23, 4), (3, 23, 2)]
    events = [
        row
        for case in [*normal_days, *shared_login_days, *injected_days]
        for row in make_daily_events(*case)
    ]
    events += make_daily_events(4, 23, 1, miles=255)
    daily_metrics = unusual_days.compute_daily_driver_metrics(
        frame(spark, EVENTS_SCHEMA, events), frame(spark, TIMESHEET_SCHEMA, [])
    )
    anomalies = unusual_days.score_daily_anomalies(daily_metrics).where("is_unusual")
    assert count_row_occurrences(anomalies, "driver_id", "concern") == {
        (2, "stolen_login"): 1,
        (4, "faulty_unit"): 1,
    }


def test_trips_are_classified_using_only_earlier_trips(spark):
    def make_trip(truck_id, route="A to B", off_route_steps=()):
        positions = [
            (40.3 if step in off_route_steps else 40.0, -96 + step * 0.03)
            for step in range(20)
        ]
        overrides = {"truck_id": truck_id, "route_name": route}
        return [
            make_event(
                60 * truck_id + 2 * step, latitude=lat, longitude=lon, **overrides
            )
            for step, (lat, lon) in enumerate(positions)
        ]

    events = [row for truck_id in range(6) for row in make_trip(truck_id)]
    events += make_trip(10, " a TO b", off_route_steps=range(5, 11)) * 2 + make_trip(
        11, off_route_steps=[15]
    )
    events += make_trip(12, "two trucks") + make_trip(
        13, "two trucks", off_route_steps=range(1, 4)
    )
    events += (
        make_trip(14, None)
        + make_trip(15, None)
        + make_trip(16, "two trucks", off_route_steps=range(10, 20))
    )
    # Later trips make the detour part of the corridor, but the first to take it is still flagged.
    events += [
        row
        for truck_id in (20, 21, 22)
        for row in make_trip(truck_id, off_route_steps=range(5, 11))
    ]
    events += [make_event(latitude=np.nan, route_name="A to B")]
    trips = corridors.classify_trips(frame(spark, EVENTS_SCHEMA, events))
    assert count_row_occurrences(
        trips, "truck_id", "position_count", "off_count", "first_off_ts", "kind"
    ) == Counter(
        [
            *(
                (truck_id, 20, 20, at(60 * truck_id), "no_corridor")
                for truck_id in (0, 12, 14, 15)
            ),
            *(
                (truck_id, 20, 0, None, "on_route")
                for truck_id in (1, 2, 3, 4, 5, 21, 22)
            ),
            (10, 20, 6, at(610), "detour"),
            (11, 20, 1, at(690), "stray_fix"),
            (13, 20, 3, at(782), "detour"),
            (16, 20, 10, at(980), "no_corridor"),
            (20, 20, 6, at(1210), "detour"),
        ]
    )


def test_arrival_model_beats_median_baseline_and_can_be_reloaded(
    spark, large_fleet_dir
):
    predictions = queries.trip_arrival_model(spark, large_fleet_dir).toPandas()
    estimates = (predictions.predicted_seconds, predictions.remaining_seconds.median())
    model_errors, baseline_errors = (
        (predictions.remaining_seconds - estimate).abs() for estimate in estimates
    )
    assert model_errors.mean() <= 0.85 * baseline_errors.mean()
    assert model_errors.median() <= 0.5 * baseline_errors.median()
    assert (
        arrivals.load_arrival_model(spark.newSession()).where("route IS NULL").count()
        > 0
    )


def test_arrival_prediction_ignores_future_events(spark):
    def predict_with_events_until(last_minute):
        past_events = [
            make_event(day * MINUTES_PER_DAY + minute)
            for day in range(3)
            for minute in range(0, 61, 2)
        ]
        current_events = [
            make_event(3 * MINUTES_PER_DAY + minute)
            for minute in range(0, last_minute + 1, 2)
        ]
        progress = arrivals.trip_progress(
            frame(spark, EVENTS_SCHEMA, past_events + current_events)
        )
        model = arrivals.fit_arrivals(progress, at(3 * MINUTES_PER_DAY + 10))
        scoring_df = progress.where(F.col("event_ts") == at(3 * MINUTES_PER_DAY + 20))
        return count_row_occurrences(
            arrivals.predict_arrivals(model, scoring_df), "predicted_seconds"
        )

    assert (
        predict_with_events_until(20)
        == predict_with_events_until(200)
        == Counter([2400.0])
    )
