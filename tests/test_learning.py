"""Evaluate the machine learning models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import numpy
import pytest

from martkit.plans.flights.models import stage_flights
from martkit.plans.flights.queries import read_staged
from martkit.plans.learning import queries
from martkit.plans.learning.clusters import cluster_routes
from martkit.plans.learning.forecasts import CancellationModel, DelayModel
from martkit.plans.learning.tagging import NameModel, build_labeled_examples
from martkit.sources.tables import read_source
from tests.awkward import write_tables
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import CLEAN_FLIGHTS, at, flight


def compute_auc(scores_and_labels):
    """Compute ROC AUC, the probability that a positive outranks a negative, from (score, label) pairs."""
    negatives = sorted(score for score, label in scores_and_labels if not label)
    positives = [score for score, label in scores_and_labels if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return fmean(doubled_ranks) / (2 * len(negatives))


def predict_route_means(spark, folder, target_expr):
    """Return a baseline forecast: each route's historical mean, or the global mean for unseen routes."""
    train_df = read_staged(spark, folder).filter(
        f"flight_date < '{queries.TRAINING_END.date()}'"
    )
    rows = (
        train_df.selectExpr("route_no", f"double({target_expr}) AS v")
        .filter("v IS NOT NULL")
        .collect()
    )
    values_by_route = defaultdict(list)
    for route, value in rows:
        values_by_route[route].append(value)
    global_mean = fmean(row.v for row in rows)
    means = {
        route: fmean(values)
        for route, values in values_by_route.items()
        if route is not None
    }
    return defaultdict(lambda: global_mean, means)


def test_delay_forecast_beats_route_mean_baseline(spark, typical):
    means = predict_route_means(spark, typical, "departure_delay_min")
    rows = (
        queries.delay_forecast(spark, typical)
        .filter("departure_delay_min IS NOT NULL")
        .collect()
    )
    model_mae = fmean(
        abs(row.predicted_delay_min - float(row.departure_delay_min)) for row in rows
    )
    baseline_mae = fmean(
        abs(means[row.route_no] - float(row.departure_delay_min)) for row in rows
    )
    assert len(rows) > 1_000 and model_mae < baseline_mae


def test_delay_model_fits_constant_route_delays_exactly(frame):
    rows = [
        flight(
            1,
            None,
            f"2025-0{month}-01 0{hour}:00",
            f"2025-0{month}-01 0{hour}:{route}",
            route,
        )
        for route, hours in (("05", "12"), ("20", "2"), ("55", "234"))
        for hour in hours
        for month in hours
    ]
    staged_df = stage_flights(frame(rows, "flights"))
    predictions_df = (
        DelayModel.fit(staged_df)
        .predict(staged_df)
        .select("route_no", "predicted_delay_min")
    )
    assert collect_sorted_rows(predictions_df.distinct()) == [
        ("05", 5.0),
        ("20", 20.0),
        ("55", 55.0),
    ]


def test_cancellation_risk_beats_route_rate_baseline(spark, typical):
    cancellation_rates = predict_route_means(spark, typical, "status <=> 'Cancelled'")
    rows = queries.cancellation_risk(spark, typical).collect()
    assert all(0 <= row.risk <= 1 for row in rows)
    baseline_auc = compute_auc(
        [(cancellation_rates[row.route_no], row.cancelled) for row in rows]
    )
    assert compute_auc([(row.risk, row.cancelled) for row in rows]) > baseline_auc


@pytest.mark.parametrize("query", [queries.delay_forecast, queries.cancellation_risk])
def test_predictions_have_no_target_leakage(spark, tmp_path_factory, query):
    predictions = []
    for status, actual in [("Cancelled", None), ("Arrived", "2026-07-02")]:
        holdout = [
            flight(50, status, "2026-07-01", actual, route)
            for route in ("RT1", "new", None)
        ]
        folder = write_tables(
            tmp_path_factory.mktemp("later"), {"flights": CLEAN_FLIGHTS + holdout}
        )
        predictions.append(
            [row[-1] for row in collect_sorted_rows(query(spark, folder))]
        )
    assert predictions[0] == predictions[1]
    assert len(predictions[0]) == 3 and None not in predictions[0]


@pytest.mark.parametrize("model", [DelayModel, CancellationModel])
def test_empty_training_set_yields_null_predictions(frame, model):
    staged_df = stage_flights(frame(CLEAN_FLIGHTS, "flights"))
    predictions_df = model.fit(staged_df.limit(0)).predict(staged_df)
    assert [row[-1] for row in predictions_df.collect()] == [None] * len(CLEAN_FLIGHTS)


def test_route_clusters_are_compact(spark, typical):
    features_sql = """
        SELECT route_no, [avg(epoch(actual_departure - scheduled_departure)),
            avg(epoch(scheduled_arrival - scheduled_departure)),
            count(*) FILTER (status = 'Cancelled') / count(*)] AS point
        FROM flights WHERE route_no IS NOT NULL GROUP BY 1
        HAVING count(actual_departure - scheduled_departure) >= 10
            AND count(scheduled_arrival - scheduled_departure) >= 10"""
    routes = run_sql(features_sql, typical).to_pydict()
    cluster_ids = {
        row[0]: row.cluster_id
        for row in queries.compute_route_clusters(spark, typical).collect()
    }
    assert sorted(cluster_ids) == sorted(routes["route_no"])

    features = numpy.array(routes["point"])
    labels = numpy.array([cluster_ids[r] for r in routes["route_no"]])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = numpy.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize("route_count", [0, 1, 6])
def test_few_or_identical_routes_share_one_cluster(frame, route_count):
    times = [
        at("2026-01-01 08:00"),
        at("2026-01-01 10:00"),
        at("2026-01-01 08:07"),
        None,
    ]
    rows = [
        (i, f"RT{route}", None, *times)
        for route in range(route_count)
        for i in range(10)
    ]
    clusters_df = cluster_routes(frame(rows, "flights"))
    assert collect_sorted_rows(clusters_df) == [
        (f"RT{route}", 10, 0) for route in range(route_count)
    ]


def test_two_different_routes_get_separate_clusters(frame):
    times = [
        at("2026-01-01 08:00"),
        at("2026-01-01 10:00"),
        at("2026-01-01 08:07"),
        None,
    ]
    rows = [
        (i, status, status, *times)
        for status in ("Arrived", "Cancelled")
        for i in range(10)
    ]
    assert {
        row.cluster_id for row in cluster_routes(frame(rows, "flights")).collect()
    } == {0, 1}


def test_pii_suggestions_agree_with_model_tags(spark, typical):
    rows = queries.suggest_pii_columns(spark, typical).collect()
    scores = {row.column_name: row.pii_score for row in rows}
    assert len(rows) == read_source(spark, typical, "db_columns").count()
    assert all(0 <= row.pii_score == scores[row.column_name] <= 1 for row in rows)
    models_df = read_source(spark, typical, "model_nodes").filter(
        "resource_type = 'model'"
    )
    scores_and_labels = [
        (scores[n], label)
        for n, label in build_labeled_examples(models_df).collect()
        if n in scores
    ]
    assert compute_auc(scores_and_labels) >= 0.85


def test_name_model_scores_any_column_name(frame):
    examples = [("guest_email", True), ("gate_code", False), ("", False)] * 5
    names_df = frame(
        [("guestEmail",), ("gate",), ("",), ("_",), ("рейс",)], "column_name string"
    )
    trained_model = NameModel.fit(frame(examples, "column_name string, tagged boolean"))
    scores = dict(trained_model.predict(names_df).collect())
    assert (
        scores["guestEmail"]
        > scores[""]
        == scores["_"]
        == scores["рейс"]
        > scores["gate"]
    )
    untrained_model = NameModel.fit(frame([], "column_name string, tagged boolean"))
    assert {row.pii_score for row in untrained_model.predict(names_df).collect()} == {
        0.5
    }
