import os
from pathlib import Path
from unittest import mock

import pytest

from airprox.operators.zone_index import CELL_DEGREES, DistanceLimits, ZoneIndex
from airprox.session import build_session
from airprox.sources.store import Store
from tests import awkward_world
from tests.support import InputDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def shared_zone_indexes():
    """Cache each distinct zone index for the session, since most tests index the same zones and borders."""
    original_build, cache = ZoneIndex.build, []

    def get_or_build_index(
        zones, borders, reach=DistanceLimits.FULL, cell_degrees=CELL_DEGREES
    ):
        for cached_zones, cached_borders, options, index in cache:
            inputs_match = zones.sameSemantics(cached_zones) and borders.sameSemantics(
                cached_borders
            )
            if inputs_match and options == (reach, cell_degrees):
                return index
        cache.append(
            (
                zones,
                borders,
                (reach, cell_degrees),
                original_build(zones, borders, reach, cell_degrees),
            )
        )
        return cache[-1][-1]

    with mock.patch.object(ZoneIndex, "build", get_or_build_index):
        yield


@pytest.fixture(scope="session")
def sample(spark):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return InputDataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return InputDataset.of(
        spark, tmp_path_factory.mktemp("awkward"), **awkward_world.make_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def world(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
