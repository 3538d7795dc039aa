"""Imputation of missing velocities."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics.exposure import OPERATOR_PATTERN
from airprox.analytics.risk import POSITION_KEY
from airprox.functions import classes
from airprox.models.features import SEED, feature_vector, fitted, start_of_last_day
from airprox.operators.staging import materialize_with_aggregate

# Features use only the current row, so scoring needs no shuffle and also works for an aircraft's first report.
_FEATURES = {
    "level": "floor(altitude / 500)",
    "climb": "floor(vertical_rate / 500 + 0.5)",
    "is_airline": f"sign(length(callsign)) * IF(callsign RLIKE '{OPERATOR_PATTERN}', 1, -1)",
}


def impute_velocities(flights: DataFrame) -> DataFrame:
    """Return the last day's airborne positions with a `predicted_velocity` from a model trained on earlier days.

    For a regression tree, rows with identical features are equivalent to their weighted mean. The history is therefore
    pre-aggregated in a single scan, and the many training passes run on a small table.
    """
    output_cols = [*POSITION_KEY, "altitude", "velocity"]
    is_held_out = F.col("created_at") >= start_of_last_day(flights)
    airborne = flights.filter(F.col("altitude") > classes.AIRBORNE_FEET).selectExpr(
        *output_cols, *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )
    grouped = airborne.filter(~is_held_out & F.col("velocity").isNotNull()).groupBy(
        *_FEATURES
    )
    training, num_rows = materialize_with_aggregate(
        grouped.agg(
            feature_vector(_FEATURES),
            F.avg("velocity").alias("label"),
            F.count("*").alias("weight"),
        )
    )
    if not num_rows:
        return airborne.filter(is_held_out).selectExpr(
            *output_cols, "0D AS predicted_velocity"
        )
    tree = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=6,
        maxBins=64,
        minWeightFractionPerNode=0.01,
        seed=SEED,
    )
    predictions = fitted(tree, training).transform(
        airborne.filter(is_held_out).select(*output_cols, feature_vector(_FEATURES))
    )
    return predictions.selectExpr(
        *output_cols, "greatest(prediction, 0) AS predicted_velocity"
    )
