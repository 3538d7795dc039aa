"""Group small records by bucket when Spark's per-row overhead would be several times the record size.

Each task packs its records for a bucket into a single compressed row, and Spark shuffles those rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from airprox.llm.arrays import iter_group_indices
from airprox.llm.memory import release_unused

PACKED_RECORDS_SCHEMA = "bucket int, numbers binary, body binary"


def _numeric_fields_size(dtype: np.dtype) -> int:
    return dtype.fields["body"][1] if "body" in dtype.names else dtype.itemsize


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack a structured array into one `PACKED_RECORDS_SCHEMA` row per bucket.

    All fields must be numeric, except for an optional trailing `body` field of text bytes.
    """
    numeric_size = _numeric_fields_size(records.dtype)
    compress = zstandard.ZstdCompressor(1).compress
    record_bytes = records.view(np.uint8).reshape(len(records), records.dtype.itemsize)
    bucket_ids, numeric_blobs, body_blobs = [], [], []
    for bucket, indices in iter_group_indices(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    ):
        rows = record_bytes.take(indices, axis=0)
        bucket_ids.append(bucket)
        # Column-major layout groups the leading zero bytes of the numeric fields so that they compress well.
        numeric_blobs.append(compress(rows[:, :numeric_size].tobytes("F")))
        body_blobs.append(compress(rows[:, numeric_size:].tobytes()))
    columns = [
        pa.array(bucket_ids, pa.int32()),
        pa.array(numeric_blobs, pa.binary()),
        pa.array(body_blobs, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "numbers", "body"])


def apply_per_bucket(
    packed_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKED_RECORDS_SCHEMA,
) -> DataFrame:
    """Unpack each bucket's records and apply `func` to them. Record order is not guaranteed."""
    numeric_size = _numeric_fields_size(dtype)

    def unpack(bucket: pa.Table) -> np.ndarray:
        decompress = zstandard.ZstdDecompressor().decompress
        byte_planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(numeric_size, -1)
            for blob in bucket["numbers"].to_pylist()
        ]
        numeric_bytes = np.concatenate(byte_planes, axis=1).T
        body_bytes = np.frombuffer(
            b"".join(map(decompress, bucket["body"].to_pylist())), np.uint8
        )
        record_bytes = np.empty((len(numeric_bytes), dtype.itemsize), np.uint8)
        record_bytes[:, :numeric_size], record_bytes[:, numeric_size:] = (
            numeric_bytes,
            body_bytes.reshape(len(numeric_bytes), dtype.itemsize - numeric_size),
        )
        return record_bytes.view(dtype).ravel()

    def unpack_and_apply(bucket: pa.Table) -> pa.Table:
        result = func(unpack(bucket))
        release_unused()
        return pa.Table.from_batches([result])

    return packed_df.groupBy("bucket").applyInArrow(unpack_and_apply, schema)
