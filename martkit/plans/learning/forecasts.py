"""Predict a flight's delay and cancellation risk from its route and schedule.

Both models are lookup tables of exact aggregates, so training is deterministic and takes only a
few scans. Effects are shrunk towards 0 and risk factors towards 1, more so for small samples.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from martkit.operators.medians import histogram_median
from martkit.operators.skew import lookup_join
from martkit.plans.flights.models import DELAY_COLUMN, IS_CANCELLED
from martkit.scratch import checkpoint, scratch_table

# Shrinkage strength: an hour or month with this many observations has its effect halved.
DELAY_PRIOR_FLIGHTS = 50
# Smoothing pseudocount added to each group's observed and expected cancellations.
PRIOR_CANCELLATIONS = 3

_MONTH_EXPR = "month(flight_date) AS month"
_TIME_FEATURES = ["departure_hour", "month"]


@dataclass(frozen=True)
class DelayModel:
    """Additive delay model: the route's median delay plus hour and month effects.

    Each effect is the median of the residuals from the preceding terms (Tukey's median polish).
    Medians minimize absolute error and are robust to outliers such as multi-day delays.
    """

    # route_delay per route_no.
    routes: DataFrame
    # time_effect per departure_hour and month (288 rows), with usual_delay as the fallback for
    # unseen routes.
    calendar: DataFrame

    @classmethod
    def fit(cls, staged_flights: DataFrame) -> "DelayModel":
        """Fit the model on staged flights with a non-null delay."""
        delays = staged_flights.dropna(
            subset=["scheduled_departure", "actual_departure"]
        ).selectExpr("route_no", "departure_hour", _MONTH_EXPR, DELAY_COLUMN)
        routes = scratch_table(
            histogram_median(delays, ["route_no"], DELAY_COLUMN).selectExpr(
                "route_no", "CAST(median AS DECIMAL(9, 2)) AS route_delay", "group_size"
            )
        )
        residual_counts = checkpoint(
            lookup_join(delays, routes, ["route_no"], "inner")
            .groupBy(*_TIME_FEATURES, expr(f"{DELAY_COLUMN} - route_delay AS excess"))
            .count()
        )
        calendar = histogram_median(
            routes, [], "route_delay", weight="group_size"
        ).selectExpr(
            "median AS usual_delay",
            "explode(sequence(0, 23)) AS departure_hour",
            "explode(sequence(1, 12)) AS month",
            "0.0 AS time_effect",
        )
        for feature in _TIME_FEATURES:
            calendar = _with_time_effect(checkpoint(calendar), residual_counts, feature)
        return cls(routes.drop("group_size"), checkpoint(calendar))

    def predict(self, staged_flights: DataFrame) -> DataFrame:
        """Add `predicted_delay_min`, which is null only if there was no training data."""
        prediction_expr = "double(coalesce(route_delay, usual_delay) + time_effect)"
        return (
            lookup_join(
                staged_flights.selectExpr("*", _MONTH_EXPR), self.routes, ["route_no"]
            )
            .join(broadcast(self.calendar), _TIME_FEATURES, "left")
            .selectExpr(
                *staged_flights.columns, f"{prediction_expr} AS predicted_delay_min"
            )
        )


@dataclass(frozen=True)
class CancellationModel:
    """Multiplicative model: monthly cancellation rate times the route's observed/expected ratio."""

    # Baseline rate (usual_risk) per month: 12 rows.
    months: DataFrame
    # Risk multiplier (factor) per route_no.
    routes: DataFrame

    @classmethod
    def fit(cls, staged_flights: DataFrame) -> "CancellationModel":
        """Fit the model on staged flights with a non-null `flight_date`."""
        counts = checkpoint(
            staged_flights.filter("flight_date IS NOT NULL")
            .groupBy("route_no", expr(_MONTH_EXPR))
            .agg(
                expr("count(*) AS flights"),
                expr(f"count_if({IS_CANCELLED}) AS cancelled"),
            )
        )
        overall_rate = counts.selectExpr("sum(cancelled) / sum(flights) AS usual_risk")
        base_rates = overall_rate.selectExpr(
            "usual_risk", "explode(sequence(1, 12)) AS month"
        )
        monthly_rates = checkpoint(
            base_rates.join(
                _compute_risk_factors(counts, base_rates, "month"), "month", "left"
            ).selectExpr("month", "usual_risk * coalesce(factor, 1) AS usual_risk")
        )
        return cls(
            monthly_rates,
            scratch_table(_compute_risk_factors(counts, monthly_rates, "route_no")),
        )

    def predict(self, staged_flights: DataFrame) -> DataFrame:
        """Add `risk` in [0, 1]. Unseen routes fall back to the month's baseline rate."""
        risk_expr = "usual_risk * coalesce(factor, 1)"
        return (
            lookup_join(
                staged_flights.selectExpr("*", _MONTH_EXPR), self.routes, ["route_no"]
            )
            .join(broadcast(self.months), "month", "left")
            .selectExpr(
                *staged_flights.columns, f"if({risk_expr} > 1, 1, {risk_expr}) AS risk"
            )
        )


def _with_time_effect(
    calendar: DataFrame, residual_counts: DataFrame, feature: str
) -> DataFrame:
    """Add the shrunken median residual for each value of `feature` to `time_effect`."""
    residuals = residual_counts.join(broadcast(calendar), _TIME_FEATURES).selectExpr(
        feature, "excess - time_effect AS residual", "count"
    )
    shrunken_median = f"median * (group_size / (group_size + {DELAY_PRIOR_FLIGHTS}))"
    total_effect = expr(
        f"time_effect + coalesce(CAST({shrunken_median} AS DECIMAL(12, 2)), 0)"
    )
    medians = histogram_median(residuals, [feature], "residual", weight="count")
    updated = calendar.join(medians, feature, "left").withColumn(
        "time_effect", total_effect
    )
    return updated.select(*calendar.columns)


def _compute_risk_factors(
    counts: DataFrame, monthly_rates: DataFrame, group_key: str
) -> DataFrame:
    """Compute the smoothed ratio of observed to expected cancellations per `group_key`."""
    prior = PRIOR_CANCELLATIONS
    factor_expr = (
        f"(sum(cancelled) + {prior}) / (sum(flights * usual_risk) + {prior}) AS factor"
    )
    return (
        counts.join(broadcast(monthly_rates), "month")
        .groupBy(group_key)
        .agg(expr(factor_expr))
    )
