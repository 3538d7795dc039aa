"""Utilities that control the checkpointing, evaluation and parallelism of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="airprox-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage, using a reliable checkpoint that survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregate(
    rows: DataFrame, agg_expr: str = "count(*)"
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute an aggregate in the same pass. The aggregate may be None for empty input."""
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, F.expr(f"{agg_expr} AS total"))
    )
    return checkpointed, observation.get.get("total")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def with_columns_evaluated_once(rows: DataFrame, *exprs: str | Column) -> DataFrame:
    """Add aliased expressions, evaluated exactly once per row.

    Spark inlines a projected expression into every downstream filter, lambda and join loop that references it,
    multiplying the cost of JSON parsing or trigonometry. Wrapping the expressions in a generator prevents this.
    """
    fields = [F.expr(expr) if isinstance(expr, str) else expr for expr in exprs]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that adaptive query execution would coalesce into one task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps concurrently and return their results. Small jobs run serially underuse the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
