"""Prediction of which aircraft near a zone are about to enter it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.analytics import risk
from airprox.functions import classes, clock, sphere
from airprox.models.features import (
    SEED,
    feature_vector,
    fitted,
    in_fixed_order,
    start_of_last_day,
)
from airprox.operators.ordered import with_window_columns
from airprox.operators.staging import with_columns_evaluated_once, materialize
from airprox.operators.zone_index import ZoneIndex

HORIZON = timedelta(minutes=5)
CASE_KEY = ["icao24", "restricted_zone", "created_at"]

# Lookahead times in minutes. Each position is extrapolated along its heading to estimate its distance from the zone.
_NOW, _SOON, _LATER = 0, 2, 5

_FEATURES = (
    "miles_now",
    "miles_soon",
    "miles_later",
    "least(miles_soon, miles_later) / miles_now",
    "(miles_now - miles_soon) / miles_now",
    "miles_now / velocity",
    "was_inside",
)


def incursion_cases(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Build features and the `entered` label for each aircraft, zone and batch where it was near but not inside.

    To avoid leakage, no feature depends on a position later than the example's own.
    """
    lat, lon = sphere.destination(
        "latitude", "longitude", "heading", sphere.radians_flown("velocity", "minute")
    )
    exploded = flights.filter(classes.IS_ELIGIBLE).selectExpr(
        "*", f"explode(array({_NOW}, {_SOON}, {_LATER})) AS minute"
    )
    extrapolated = with_columns_evaluated_once(
        exploded,
        f"IF(minute = {_NOW}, latitude, {lat}) AS lat",
        f"IF(minute = {_NOW}, longitude, {lon}) AS lon",
    ).selectExpr(
        "* EXCEPT (latitude, longitude)", "lat AS latitude", "lon AS longitude"
    )

    distance_aggs = (
        F.expr(
            f"min(IF(minute = {minute}, miles_from_zone, {classes.APPROACHING_MILES})) AS miles_{name}"
        )
        for name, minute in (("now", _NOW), ("soon", _SOON), ("later", _LATER))
    )
    distances = (
        risk.risk_pairs(extrapolated, index)
        .groupBy(*CASE_KEY)
        .agg(*distance_aggs, F.max("velocity").alias("velocity"))
    )
    windowed = with_window_columns(
        distances.filter(F.col("miles_now") <= classes.NEAR_MILES),
        ["icao24", "restricted_zone"],
        "created_at",
        HORIZON,
        next_inside="lead(IF(miles_now = 0, created_at, NULL)) IGNORE NULLS",
        last_inside="lag(IF(miles_now = 0, created_at, NULL)) IGNORE NULLS",
    )
    return windowed.filter("miles_now > 0").selectExpr(
        *distances.columns,
        f"(next_inside - created_at <= {clock.interval_literal(HORIZON)}) IS TRUE AS entered",
        f"(created_at - last_inside <= {clock.interval_literal(HORIZON)}) IS TRUE AS was_inside",
    )


def predict_incursions(flights: DataFrame, index: ZoneIndex) -> DataFrame:
    """Predict the `probability` of zone entry for the last day's examples, using a model trained on earlier days."""
    examples = materialize(
        incursion_cases(flights, index).select(
            *CASE_KEY, "entered", feature_vector(_FEATURES)
        )
    )
    cutoff = start_of_last_day(flights)
    is_held_out = F.col("created_at") >= cutoff
    # Exclude the last minutes before the cutoff, whose labels would leak information from the holdout period.
    training = examples.filter(
        F.col("created_at") + F.lit(HORIZON) < cutoff
    ).selectExpr("*", "double(entered) AS label")
    if training.isEmpty():
        return examples.filter(is_held_out).select(
            *CASE_KEY, "entered", F.lit(0.5).alias("probability")
        )
    forest = RandomForestClassifier(
        numTrees=16, maxDepth=6, minInstancesPerNode=5, seed=SEED
    )
    model = fitted(forest, in_fixed_order(training, *CASE_KEY))
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return model.transform(examples.filter(is_held_out)).select(
        *CASE_KEY, "entered", probability.alias("probability")
    )
