"""Tests for the CLI subcommands."""

import os

import duckdb
import pytest

from airprox.cli import main
from airprox.plans.catalog import QUERIES
from airprox.sources import layouts
from tests.awkward_world import BOW_TIE_RING
from tests.rows import feature, make_map_file, make_rectangle_ring
from tests.support import assert_same_rows


def run(*args, **options):
    main(
        [
            *args,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name}", str(value))
            ),
        ]
    )


def test_load_borders_reads_geojson_and_csv_files(store, tmp_path):
    (tmp_path / "map.geojson").write_text(
        make_map_file(1, feature("Old, Name", [make_rectangle_ring(0, 0, 1, 1)]))[
            "geojson"
        ]
    )
    (tmp_path / "overrides.csv").write_text(
        'source_name,country_name\n"Old, Name",Square\n'
    )
    (tmp_path / "aliases.csv").write_text(
        "alias_name,country_name\nSquare (North),Square\n"
    )
    lookup_paths = {name: tmp_path / f"{name}.csv" for name in ("overrides", "aliases")}
    run("load-borders", map=tmp_path / "*.geojson", **lookup_paths, store=store.root)
    assert sorted(
        row.country_name for row in store[layouts.BORDERS].read().collect()
    ) == ["Square", "Square (North)"]


def test_load_borders_repairs_geometry_and_rejects_empty_map(awkward, store, tmp_path):
    lookup_paths = {
        "overrides": f"{awkward.folder}/name_overrides.parquet",
        "aliases": f"{awkward.folder}/region_aliases.parquet",
    }
    geojson = make_map_file(1, feature("Twisted", [BOW_TIE_RING]))["geojson"]
    (tmp_path / "whole.geojson").write_text(geojson)
    (tmp_path / "cut.geojson").write_text(geojson[:-5])
    run(
        "load-borders",
        "--repair",
        map=tmp_path / "whole.geojson",
        **lookup_paths,
        store=store.root,
    )
    with pytest.raises(SystemExit, match="no readable feature"):
        run(
            "load-borders",
            map=tmp_path / "cut.geojson",
            **lookup_paths,
            store=store.root,
        )
    assert store[layouts.BORDERS].read().select(
        "country_name", "polygon_count"
    ).collect() == [("Twisted", 2)]


def test_queries_are_listed_and_run(awkward, tmp_path, capsys):
    run("list-queries")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    run(
        "query", name="position_jumps", inputs=awkward.folder, output=tmp_path / "jumps"
    )
    assert_same_rows(
        awkward.spark.read.parquet(str(tmp_path / "jumps")).collect(),
        awkward.expected("position_jumps"),
    )


def test_rejects_missing_path_argument():
    with pytest.raises(SystemExit):
        run("run-live", topic="positions")
