"""Tests for aircraft tracking: shuffle behaviour and edge-case rows. All reports are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from airprox import schemas
from tests.rows import at, make_border, make_flight, make_rectangle_ring, make_zone
from tests.support import InputDataset
from tests.test_operators import get_query_plan


def make_nullable_positions(spark, rows):
    """Build a positions DataFrame in which every column is nullable."""
    empty_df = spark.createDataFrame([], schemas.FLIGHTS.replace(" NOT NULL", ""))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, empty_df.toArrow().schema), empty_df.schema
    )


def get_shuffle_keys(rows, capsys):
    return [
        re.findall(r"(\w+)#\d+", keys)
        for keys in re.findall(
            r"hashpartitioning\((.*)\)", get_query_plan(rows, capsys)
        )
    ]


def test_crossings_shuffle_ordinary_positions_once(awkward, capsys):
    shuffle_keys = get_shuffle_keys(awkward.run("unseen_crossings"), capsys)
    assert [keys for keys in shuffle_keys if "name" not in keys] == [
        ["icao24", "block"]
    ]


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a skewed dataset in which two ICAO addresses report on either side of a zone.

    Thousands of aircraft share one of the addresses in the intervening batch.
    """
    crossing_reports = [
        make_flight(icao24, 1, *fix)
        for icao24 in ("shared", "alone")
        for fix in ((-1, -30), (3, 30))
    ]
    return InputDataset.of(
        spark,
        tmp_path_factory.mktemp("crowded"),
        flights=crossing_reports
        + [make_flight("shared", i / 1000, 1) for i in range(5000)],
        restricted_airspace=[make_zone("Square", "CLOSED", 0, 0, 2, 2)],
        country_borders=[make_border("Square", [make_rectangle_ring(0, 0, 2, 2)])],
    )
