"""Size-aware joins of traffic data to zones, maps and other lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from airprox.operators.staging import materialize_with_aggregate

BROADCAST_LIMIT_SETTING = "spark.airprox.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def _is_fixed_width(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_fixed_width(field.dataType) for field in dtype)
    return not isinstance(dtype, (ArrayType, BinaryType, StringType))


def _estimated_bytes_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _estimated_bytes_sql(f"{expr}.{field.name}", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, ArrayType):
        element_bytes = _estimated_bytes_sql("item", dtype.elementType)
        if _is_fixed_width(dtype.elementType):
            return f"24 + coalesce(bigint(array_size({expr})) * ({element_bytes}), 0)"
        return f"24 + coalesce(aggregate({expr}, 0L, (total, item) -> total + {element_bytes}), 0)"
    return "8" if _is_fixed_width(dtype) else f"16 + coalesce(octet_length({expr}), 0)"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a size estimate, for joining to a fact table of any size.

    Up to `spark.airprox.broadcastLimitBytes`, the table is broadcast and the fact table is not shuffled.
    Above that limit, both sides are shuffled once. Adaptive query execution then splits a skewed key's fact rows
    across tasks, replicating only the lookup rows in that key's partition.
    """

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        row_bytes = " + ".join(
            [
                "8",
                *(
                    _estimated_bytes_sql(field.name, field.dataType)
                    for field in rows.schema
                ),
            ]
        )
        materialized, size_bytes = materialize_with_aggregate(rows, f"sum({row_bytes})")
        return cls(materialized, size_bytes or 0)

    @property
    def fits_broadcast(self) -> bool:
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Join `facts` to the lookup using the `on` keys and the `where` predicate. `how` is an inner or left join."""
        rows, join_keys, strategy = self.rows, list(on), "broadcast"
        if not self.fits_broadcast:
            # AQE won't split skewed partitions if a later step relies on the partitioning, so add a join-only key.
            facts, rows = (
                side.selectExpr("*", f"hash({', '.join(join_keys)}) AS own_key")
                for side in (facts, rows)
            )
            join_keys, strategy = [*join_keys, "own_key"], "merge"
        key_aliases = {key: f"lookup_{key}" for key in join_keys}
        condition = " AND ".join(
            [*(f"{key} = {key_aliases[key]}" for key in join_keys), f"({where})"]
        )
        joined = facts.join(
            rows.withColumnsRenamed(key_aliases).hint(strategy), F.expr(condition), how
        )
        return joined.drop("own_key", *key_aliases.values())
