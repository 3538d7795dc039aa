"""Queries on the raw responses of the aircraft feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airprox import schemas
from airprox.analytics.incidents import find_emergencies
from airprox.jobs import registry
from airprox.plans.inputs import Inputs
from airprox.sources import feed
from airprox.sources.store import Store
from airprox.streaming.publish import publish_feed
from airprox.streaming.runner import StreamRun


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a nine-field message for every aircraft with a fresh position."""
    return _publish_and_read_feed(spark, data_dir, feed.BASIC_FIELDS)


def feed_publish_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 19-field messages, which add airframe, squawk, emergency and signal details."""
    return _publish_and_read_feed(spark, data_dir, feed.EXTENDED_FIELDS)


def _publish_and_read_feed(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    store = Store.scratch(spark)
    topic_path = f"{store.root}/topic"
    publish_feed(
        Inputs(spark, data_dir).stream("feed_polls"),
        topic_path,
        StreamRun(store.checkpoint("publish")),
        fields,
    )
    return feed.published_records(
        spark.read.schema(schemas.PUBLISHED_MESSAGES).parquet(topic_path), fields
    )


def feed_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every poll, reporting whether it succeeded and the processing outcomes of its aircraft records."""
    return feed.audit_polls(Inputs(spark, data_dir)["feed_polls"])


def emergency_near_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emergency reports, each with the nearest zone in range."""
    inputs = Inputs(spark, data_dir)
    return find_emergencies(
        feed.extended_records(inputs["feed_polls"]), inputs.zone_index()
    )


def aircraft_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the polled records into a registry of each aircraft's latest known details."""
    store = Store.scratch(spark)
    registry.merge_polls(Inputs(spark, data_dir)["feed_polls"], store)
    return registry.read_register(store)
