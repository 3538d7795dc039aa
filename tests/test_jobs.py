"""Tests for batch job output, crash recovery and idempotent reruns."""

import json
from datetime import date, datetime
from unittest import mock

import pytest

from airprox.analytics.risk import VIEW_NAMES, OutsideBorderPolicy
from airprox.jobs.live_views import LiveViews
from airprox.operators.zone_index import ZoneIndex
from airprox.sources import layouts
from airprox.sources.store import Store
from tests.awkward_world import SECONDS_PER_DAY
from tests.rows import at, make_flight, make_zone
from tests.support import InputDataset, assert_same_rows, make_dataframe, write_table


@pytest.fixture(scope="module")
def index(awkward):
    return awkward.inputs.zone_index()


def normalize_json(text):
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_recent_reads_prune_old_partitions_across_midnight(spark, tmp_path):
    dataset = InputDataset.of(
        spark, tmp_path, restricted_airspace=[make_zone("Square", "CLOSED", 0, 0, 2, 2)]
    )
    (tmp_path / "flights.parquet").unlink()
    for seconds in (
        -SECONDS_PER_DAY,
        SECONDS_PER_DAY / 2 - 100,
        SECONDS_PER_DAY / 2 - 60,
        SECONDS_PER_DAY / 2 + 30,
    ):
        path = tmp_path / f"flights.parquet/date={at(seconds).date()}/{seconds}.parquet"
        write_table(
            [make_flight(str(at(seconds).time()), 1, 1, seconds)], "flights", path
        )
        if seconds < 0:
            path.write_text("unreadable on purpose")
    assert sorted(row.icao24 for row in dataset.run("risk_view").collect()) == [
        "00:00:30",
        "23:59:00",
    ]
    assert [row.icao24 for row in dataset.run("snapshot_rebuild").collect()] == [
        "00:00:30"
    ]


def test_live_views_reflect_local_and_external_writes(spark, store):
    def set_zone(target_store, severity):
        zones_df = make_dataframe(
            spark, "restricted_airspace", [make_zone("Square", severity, 0, 0, 2, 2)]
        )
        target_store[layouts.ZONES].replace(zones_df.selectExpr("0 AS entry_no", "*"))

    views = LiveViews(store, [OutsideBorderPolicy.MEASURE], now=at(0))
    query = "SELECT icao24, risk_score FROM flight_risk_analytics"
    assert spark.sql(query).collect() == []
    set_zone(store, "RESTRICTED")
    store[layouts.FLIGHTS].append(
        make_dataframe(
            spark,
            "flights",
            [make_flight("old", 1, 1, -121), make_flight("new", 1, 1, -120)],
        )
    )
    assert spark.sql(query).collect() == [("new", 5)]
    set_zone(Store(spark, store.root), "CLOSED")
    assert views.sql(query).collect() == [("new", 10)]


def write_square_zone(store, severity):
    zones_df = make_dataframe(
        store.spark, "restricted_airspace", [make_zone("Square", severity, 0, 0, 2, 2)]
    )
    store[layouts.ZONES].replace(zones_df.selectExpr("0 AS entry_no", "*"))


def test_zone_reload_avoids_rescan_and_measures_once_for_both_views(spark, store):
    flights = store[layouts.FLIGHTS]
    flights.append(
        make_dataframe(
            spark, "flights", [make_flight("old", 1, 1, -121), make_flight("new", 1, 1)]
        )
    )
    views = LiveViews(store)
    with (
        mock.patch.object(flights, "read", wraps=flights.read) as read_spy,
        mock.patch.object(
            ZoneIndex, "measure", autospec=True, side_effect=ZoneIndex.measure
        ) as measure_spy,
    ):
        write_square_zone(store, "CLOSED")
        for name in VIEW_NAMES.values():
            view_df = views.sql(f"SELECT icao24, risk_score FROM {name}")
            assert view_df.collect() == [("new", 10)]
            assert view_df.inputFiles() == []
    assert (read_spy.call_count, measure_spy.call_count) == (0, 1)


def test_live_views_handle_edge_case_rows_and_as_of_moving_forward_or_backward(
    spark, store
):
    write_square_zone(store, "CLOSED")
    flights = store[layouts.FLIGHTS]
    views = LiveViews(store, [OutsideBorderPolicy.MEASURE])
    query = "SELECT icao24, callsign FROM flight_risk_analytics"
    initial_rows = [make_flight("a", 1, 1, callsign=None)] * 2 + [
        make_flight("", 1, 1, -120, callsign="")
    ]
    empty_df = views.sql(query)
    flights.append(make_dataframe(spark, "flights", initial_rows))
    initial_df = views.sql(query)
    # A position that is filtered out of every view still advances `as_of`.
    flights.append(
        make_dataframe(spark, "flights", [make_flight("b", 1, 1, 120, altitude=None)])
    )
    assert spark.sql(query).collect() == [("a", None)] and views.as_of == at(120)
    Store(spark, store.root)[layouts.FLIGHTS].replace(
        make_dataframe(spark, "flights", initial_rows[-1:])
    )
    assert views.sql(query).collect() == [("", "")] and views.as_of == at(-120)
    assert empty_df.collect() == []
    assert_same_rows(initial_df.collect(), [("a", None), ("", "")])


def to_json_value(value):
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return value.isoformat() if isinstance(value, date) else value
