"""Check that streams reach the same state regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from airprox.sources import topics
from airprox.sources.tables import read_table
from tests.rows import at
from tests.support import write_table


def make_out_of_order_batches(dataset):
    """Split the messages into three batches: a random half, then the newer and older halves of the remainder."""
    messages = pq.read_table(f"{dataset.folder}/position_messages.parquet").to_pylist()
    random.Random(3).shuffle(messages)
    remaining = sorted(messages[1::2], key=lambda row: row["logged_at"])
    return (
        messages[::2],
        remaining[len(remaining) // 2 :],
        remaining[: len(remaining) // 2],
    )


def test_converts_kafka_records_to_messages(spark):
    kafka_df = spark.sql(
        "SELECT 1 AS partition, 5L AS offset, timestamp_seconds(60) AS timestamp, binary('{}') AS value"
    )
    assert topics.from_kafka(kafka_df).collect() == [
        (2**48 + 5, datetime(1970, 1, 1, 0, 1), "{}")
    ]
    assert topics.kafka_address("kafka://one:9092,two:9092/positions") == (
        "one:9092,two:9092",
        "positions",
    )
    assert topics.kafka_address("/data/positions") is None
    with pytest.raises(ValueError):
        topics.kafka_address("kafka://one:9092")
