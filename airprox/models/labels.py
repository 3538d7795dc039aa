"""Prediction of missing labels: aircraft size category and zone severity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Estimator
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airprox.functions import classes
from airprox.models.features import SEED, feature_vector, fitted, in_fixed_order
from airprox.operators.staging import materialize
from airprox.sources import zone_reports

# Hold out a quarter of all ICAO addresses to evaluate the category predictions.
IS_HELD_OUT = "right(icao24, 1) IN ('0', '1', '2', '3')"

RECENT_RUNS = timedelta(days=60)

_NUM_HASH_FEATURES = 2**14

_FLIGHT_PROFILE_FEATURES = (
    "max(altitude)",
    "avg(altitude)",
    "max(velocity)",
    "avg(velocity)",
    "avg(abs(vertical_rate))",
    "max(abs(vertical_rate))",
    "avg(velocity / (1 + greatest(altitude, 0) / 50000))",
)


def predict_categories(records: DataFrame) -> DataFrame:
    """Predict a category from the flight profile of each aircraft that is held out or doesn't broadcast exactly one."""
    profiles = (
        records.filter("icao24 != ''")
        .groupBy("icao24")
        .agg(
            F.expr(
                "IF(min(category) = max(category), min(category), NULL) AS known_category"
            ),
            feature_vector(_FLIGHT_PROFILE_FEATURES),
        )
    )
    aircraft = materialize(profiles)
    needs_prediction = F.expr(f"known_category IS NULL OR {IS_HELD_OUT}")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=SEED)
    training = in_fixed_order(aircraft.filter(~needs_prediction), "icao24")
    predictions = _fit_predict(
        forest, training, "known_category", aircraft.filter(needs_prediction)
    )
    return predictions.selectExpr(
        "icao24", "known_category", "predicted AS predicted_category"
    )


def predict_severities(reports: DataFrame) -> DataFrame:
    """Predict the severity of each entry in recent runs from its reason text, using a model trained on earlier runs."""
    entries = zone_reports.reported_entries(
        zone_reports.chosen_attempts(zone_reports.parse_attempts(reports))
    )
    tokenized = entries.filter("reason != ''").select(
        "run_at",
        "entry_no",
        F.when(F.col("severity").isin(*classes.SEVERITIES), F.col("severity")).alias(
            "reported_severity"
        ),
        (
            F.col("run_at") > reports.agg(F.max("run_at")).scalar() - F.lit(RECENT_RUNS)
        ).alias("is_recent"),
        F.expr(r"regexp_extract_all(upper(lower(reason)), r'\p{L}+', 0) AS words"),
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    featurized = hashing_tf.transform(materialize(tokenized))
    training = featurized.filter("NOT is_recent AND reported_severity IS NOT NULL")
    predictions = _fit_predict(
        NaiveBayes(smoothing=0.1),
        training,
        "reported_severity",
        featurized.filter("is_recent"),
    )
    # Default to the highest severity when there is no training data.
    severity = F.coalesce("predicted", F.lit(classes.CLOSED)).alias(
        "predicted_severity"
    )
    return predictions.select("run_at", "entry_no", "reported_severity", severity)


def _fit_predict(
    classifier: Estimator, training: DataFrame, label_col: str, to_score: DataFrame
) -> DataFrame:
    """Fit the classifier and add a `predicted` label to `to_score`. The label is null if there is no training data."""
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(training)
    labels = F.lit(list(indexer.labels)).cast("array<string>")
    if len(indexer.labels) < 2:
        return to_score.withColumn("predicted", F.get(labels, 0))
    model = fitted(classifier, indexer.transform(training))
    return model.transform(to_score).withColumn(
        "predicted", F.get(labels, F.col("prediction").cast("int"))
    )
