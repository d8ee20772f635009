"""Cluster routes by delay, flight duration and cancellation rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from martkit.functions import sql
from martkit.plans.flights.models import IS_CANCELLED
from martkit.scratch import checkpoint, save_and_measure

# Per-flight expressions, averaged by route to form the feature vector.
FEATURES = {
    "delay": sql.elapsed_micros("scheduled_departure", "actual_departure"),
    "length": sql.elapsed_micros("scheduled_departure", "scheduled_arrival"),
    "cancelled": f"int({IS_CANCELLED})",
}


def build_route_features(flights: DataFrame, min_samples: int = 10) -> DataFrame:
    """Return `flight_count` and standardized `features` for each route.

    Routes with fewer than `min_samples` non-null values for any feature are excluded.
    """
    has_min_samples = " AND ".join(
        f"count({expr}) >= {min_samples}" for expr in FEATURES.values()
    )
    routes = (
        flights.filter("route_no IS NOT NULL")
        .groupBy("route_no")
        .agg(
            F.expr("count(*) AS flight_count"),
            F.expr(f"{has_min_samples} AS enough"),
            *(F.expr(f"avg({expr}) AS {name}") for name, expr in FEATURES.items()),
        )
        .filter("enough")
    )
    stat_exprs = {name: f"array(avg({name}), stddev_pop({name}))" for name in FEATURES}
    routes, feature_stats = save_and_measure(routes, checkpoint, **stat_exprs)
    standardized = [_standardize(name, *feature_stats[name]) for name in FEATURES]
    return routes.select(
        "route_no",
        "flight_count",
        array_to_vector(array(*standardized)).alias("features"),
    )


def cluster_routes(flights: DataFrame, k: int = 4, n_init: int = 3) -> DataFrame:
    """Assign each route a `cluster_id` in [0, k) using the lowest-cost of `n_init` k-means runs."""
    routes = build_route_features(flights)
    if routes.isEmpty():
        return routes.selectExpr("route_no", "flight_count", "0 AS cluster_id")
    # The default solver fails when a block has fewer rows than features.
    k_means = KMeans(
        k=k, solver="row", maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    models = [k_means.fit(routes, {k_means.seed: seed}) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(routes).drop("features")


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    """Return the feature's z-score, or 0 if it is constant up to floating-point error."""
    if not stddev or stddev < 1e-12 * abs(mean):
        return lit(0.0)
    return (col(feature) - mean) / stddev
