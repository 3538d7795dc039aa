"""Evaluate models on held-out rows and check for target leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airprox.models import incursions, labels, velocity
from tests.rows import make_report
from tests.support import assert_same_rows, make_dataframe

SECONDS_PER_DAY = 86400
LAST_DAY_FILTER = "created_at::DATE = (SELECT max(created_at)::DATE FROM flights)"


def test_incursion_probabilities_do_not_use_future_positions(awkward):
    index = awkward.inputs.zone_index()
    cutoff_filter = "created_at <= '2025-03-09 00:00:30'"

    def collect_predictions(input_filter):
        predictions = incursions.predict_incursions(
            awkward.inputs["flights"].where(input_filter), index
        )
        return predictions.where(cutoff_filter).drop("entered").collect()

    with_future_data = collect_predictions("created_at < '2025-03-10'")
    assert with_future_data
    assert_same_rows(collect_predictions(cutoff_filter), with_future_data)


def test_imputation_does_not_use_last_day_velocities(awkward):
    flights = awkward.inputs["flights"]
    masked_flights = flights.withColumn(
        "velocity", F.expr("IF(created_at < '2025-03-11', velocity, NULL)")
    )
    assert_same_rows(
        *(
            velocity.impute_velocities(df).drop("velocity").collect()
            for df in (flights, masked_flights)
        )
    )


def test_severity_prediction_uses_only_reason_and_is_case_insensitive(spark):
    train_entries = [
        {"reason": "Große Gefahr", "severity": "HIGH RISK"},
        *[{"reason": "Permit needed", "severity": "RESTRICTED"}] * 2,
    ]
    test_entries = [
        {"reason": reason, "severity": "CLOSED"}
        for reason in ("GROSSE", "große", "PERMIT", "")
    ]
    reports = make_dataframe(
        spark,
        "zone_reports",
        [
            make_report(1, 0, train_entries),
            make_report(2, 60 * SECONDS_PER_DAY, test_entries),
        ],
    )
    predictions = labels.predict_severities(reports).orderBy("entry_no").collect()
    assert [row.predicted_severity for row in predictions] == [
        "HIGH RISK",
        "HIGH RISK",
        "RESTRICTED",
    ]
