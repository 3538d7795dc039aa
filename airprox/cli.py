"""Restricted-airspace monitoring on Spark. Each command runs one job; locations are paths or URIs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airprox.analytics import risk
from airprox.jobs import borders, export, monitor, registry, retention, snapshot, zones
from airprox.jobs.live_views import LiveViews
from airprox.plans.catalog import QUERIES
from airprox.session import build_session
from airprox.sources import feed, layouts
from airprox.sources.geojson import read_geojson_files
from airprox.sources.store import Store
from airprox.sources.tables import (
    SCHEMAS,
    Daily,
    FlightFolder,
    Tables,
    latest_batch_time,
    read_table,
)
from airprox.sources.topics import read_topic, stream_parquet
from airprox.streaming import contact, ingest, live, publish, scoring
from airprox.streaming.runner import StreamRun

Command = Callable[[SparkSession, Namespace], object]

# Option definitions shared by all commands. Options without a default are required.
OPTIONS = {
    "store": {"help": "the folder of the monitor's tables"},
    "inputs": {"help": "a folder with one <table>.parquet per input table"},
    "topic": {"help": "kafka://host:port/name, or a folder of Parquet messages"},
    "target": {"help": "the folder to write to"},
    "checkpoint": {"help": "where the stream keeps its progress"},
    "polls": {"help": "a table of feed responses"},
    "reports": {"help": "a table of research answers"},
    "bounds": {
        "help": "a table of trusted boxes; by default, boxes around the stored borders",
        "default": None,
    },
    "map": {
        "help": "GeoJSON files, such as 'maps/*.geojson', or a table of their texts"
    },
    "overrides": {"help": "a table of names to change"},
    "aliases": {"help": "a table of regions that borrow a border"},
    "flights": {
        "help": "a table of positions; by default the store's own",
        "default": None,
    },
    "output": {
        "help": "a new folder to write to, instead of showing the first rows",
        "default": None,
    },
    "extended": {
        "help": "publish the 19-field record",
        "action": "store_true",
        "default": False,
    },
    "repair": {
        "help": "make every border a valid polygon",
        "action": "store_true",
        "default": False,
    },
    "form": {
        "help": "whether to measure or exclude aircraft outside a border",
        "choices": risk.POLICIES_BY_NAME,
        "default": "distance",
    },
    "every": {
        "help": "keep running, with this many seconds between micro-batches",
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "default": None,
    },
    "now": {
        "help": "the present time in ISO 8601",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "name": {
        "help": "one of those that list-queries shows",
        "choices": QUERIES,
        "metavar": "QUERY",
    },
}

COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


_STREAMING_OPTIONS = ("topic", "checkpoint", "every")


@command("inputs", "store")
def run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline once, from the raw inputs to the snapshot."""
    monitor.run_monitor(Tables(spark, args.inputs), args.store)


@command("map", "overrides", "aliases", "store", "repair")
def load_borders(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the polygon and border tables from a downloaded map. Fails if the map has no usable features."""
    is_table = not args.map.endswith("json")
    files = (
        read_table(spark, "border_files", args.map)
        if is_table
        else read_geojson_files(spark, args.map)
    )
    name_mappings = read_table(spark, "name_overrides", args.overrides), read_table(
        spark, "region_aliases", args.aliases
    )
    try:
        borders.load_borders(
            files, *name_mappings, args.store, repair=args.repair, allow_empty=False
        )
    except borders.EmptyMap as error:
        raise SystemExit(str(error)) from None


@command("reports", "bounds", "store")
def refresh_zones(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the zone table from the latest valid zone report, and update the zone history."""
    reports = read_table(spark, "zone_reports", args.reports)
    bounds = (
        read_table(spark, "country_bounds", args.bounds)
        if args.bounds
        else zones.stored_bounds(args.store)
    )
    zones.refresh_zones(reports, bounds, args.store)
    zones.merge_history(reports, bounds, args.store)


@command("polls", *_STREAMING_OPTIONS, "extended")
def publish_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish aircraft records from stored feed responses to a topic."""
    polls = stream_parquet(spark, args.polls, SCHEMAS["feed_polls"])
    publish.publish_feed(
        polls,
        args.topic,
        args.run,
        feed.EXTENDED_FIELDS if args.extended else feed.BASIC_FIELDS,
    )


@command(*_STREAMING_OPTIONS, "store")
def run_live(spark: SparkSession, args: Namespace) -> None:
    """Keep the position table and risk snapshot in sync with the topic's latest batch."""
    live.monitor_positions(
        read_topic(spark, args.topic),
        live.CurrentZones.stored_in(args.store),
        args.store,
        args.run,
    )


@command(*_STREAMING_OPTIONS, "target")
def ingest_positions(spark: SparkSession, args: Namespace) -> None:
    """Append all cleaned positions from a topic to a date-partitioned folder."""
    ingest.ingest_positions(read_topic(spark, args.topic), args.target, args.run)


@command(*_STREAMING_OPTIONS, "target")
def quarantine_rejects(spark: SparkSession, args: Namespace) -> None:
    """Append invalid messages from a topic to a quarantine folder."""
    ingest.quarantine_rejects(read_topic(spark, args.topic), args.target, args.run)


@command(*_STREAMING_OPTIONS, "store")
def watch_health(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of ingest health metrics for the topic: volume, rejects and latency."""
    contact.monitor_ingest_health(read_topic(spark, args.topic), args.store, args.run)


@command(*_STREAMING_OPTIONS, "store")
def raise_escalations(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of alerts for aircraft whose risk has increased."""
    current_zones = live.CurrentZones.stored_in(args.store)
    scoring.update_escalation_alerts(
        read_topic(spark, args.topic), current_zones, args.store, args.run
    )


@command("store", "flights")
def rebuild_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the snapshot from the latest batch."""
    snapshot.rebuild_snapshot(
        _get_flight_source(spark, args),
        live.CurrentZones.stored_in(args.store).index(),
        args.store,
    )


@command("store", "flights")
def backfill_history(spark: SparkSession, args: Namespace) -> None:
    """Backfill the snapshot history for every batch."""
    flights = _get_flight_source(spark, args)
    index = live.CurrentZones.stored_in(args.store).index()
    snapshot.backfill_history(flights.read(flights.partitions()), index, args.store)


@command("polls", "store")
def merge_register(spark: SparkSession, args: Namespace) -> None:
    """Merge feed responses into the aircraft register."""
    registry.merge_polls(read_table(spark, "feed_polls", args.polls), args.store)


@command("store")
def purge_flights(spark: SparkSession, args: Namespace) -> None:
    """Delete all stored positions except those in the latest batch."""
    retention.purge_flights(args.store)


@command("store", "now")
def expire_flights(spark: SparkSession, args: Namespace) -> None:
    """Drop daily position partitions older than the retention period."""
    retention.expire_flights(args.store, args.now or datetime.now(UTC))


@command("store")
def list_unused(spark: SparkSession, args: Namespace) -> None:
    """List orphaned files and folders that no table references. Delete them only while no job is writing."""
    for path in retention.unused_files(args.store):
        print(path)


@command("store", "now")
def reclaim_space(spark: SparkSession, args: Namespace) -> None:
    """Expire and purge positions, delete files orphaned by this run, and list those orphaned by earlier runs."""
    expire_flights(spark, args)
    purge_flights(spark, args)
    for path in retention.reclaim_space(args.store):
        print(path)


@command("store", "form", "now", "output")
def show_risk(spark: SparkSession, args: Namespace) -> None:
    """Show the risk view of the store's current positions and zones. --now defaults to the latest batch time."""
    policy = risk.POLICIES_BY_NAME[args.form]
    _write_or_show(
        LiveViews(args.store, [policy], args.now).sql(
            f"FROM {risk.VIEW_NAMES[policy]}"
        ),
        args,
    )


@command("store", "target")
def export_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Export the snapshot, zones and all panels as plain Parquet files, overwriting the previous export."""
    dashboard = snapshot.Dashboard.open(args.store)
    snapshot_time = dashboard.snapshot.selectExpr("max(snapshot_time)").first()[
        0
    ] or latest_batch_time(args.store[layouts.FLIGHTS])
    export.export_dashboard(dashboard, args.target, snapshot_time)


@command("store")
def show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of every panel."""
    for name, panel in snapshot.Dashboard.open(args.store).panels().items():
        print(name)
        panel.show(truncate=40)


@command("name", "inputs", "output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.inputs), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _get_flight_source(spark: SparkSession, args: Namespace) -> Daily:
    return (
        FlightFolder(spark, args.flights)
        if args.flights
        else args.store[layouts.FLIGHTS]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airprox", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        for name in options:
            subparser.add_argument(
                f"--{name}", required="default" not in OPTIONS[name], **OPTIONS[name]
            )
    subparsers.add_parser(
        "list-queries", help="List the ready-made queries."
    ).set_defaults(command=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airprox").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "store" in args:
        args.store = Store(spark, args.store)
    if "checkpoint" in args:
        args.run = StreamRun(args.checkpoint, args.every)
    try:
        args.command(spark, args)
    except KeyboardInterrupt:
        raise SystemExit("interrupted; run the same command again to go on") from None
