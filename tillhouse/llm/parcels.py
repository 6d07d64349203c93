"""Shuffle billions of small records by packing each slice's records into one row per bucket."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import (
    Batches,
    Columns,
    binary_array,
    flatten_bytes,
    repartition_and_sort,
    map_batches,
    mix64,
    run_bounds,
    iter_groups,
)

PACKED_RECORDS_SCHEMA = "bucket long, size long, records binary"

# Spark's shuffle codec is fast but compresses text poorly. Small payloads aren't worth a call each.
_CODEC = "zstd"
_MIN_COMPRESSED_BYTES = 1024


def pack_records(records: np.ndarray, keys: np.ndarray, n_buckets: int) -> Columns:
    """Hash-partition records by 64-bit key into one ``PACKED_RECORDS_SCHEMA`` row per bucket."""
    bucket_ids = (mix64(keys.astype(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    bounds = run_bounds(bucket_ids)
    payloads = binary_array(records.take(order), bounds)
    if records.nbytes > _MIN_COMPRESSED_BYTES * len(payloads):
        codec = pa.Codec(_CODEC)
        payloads = [
            min(payload, codec.compress(payload, asbytes=True), key=len)
            for payload in payloads.to_pylist()
        ]
    return (
        bucket_ids[bounds[:-1]].astype(np.int64),
        np.diff(bounds) * records.itemsize,
        payloads,
    )


def map_buckets(
    packed_records: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], Iterable[Columns]],
    schema: str = PACKED_RECORDS_SCHEMA,
) -> DataFrame:
    """Shuffle packed records by bucket and apply ``func`` to all the records in each bucket."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for bucket in iter_groups(batches, "bucket"):
            data = [_unpack_records(batch) for batch in bucket.to_batches()]
            yield from func(np.concatenate(data).view(record_dtype))

    return map_batches(
        repartition_and_sort(packed_records, "bucket"), process_batches, schema
    )


def _unpack_records(batch: pa.RecordBatch) -> np.ndarray:
    """Return a batch's raw record bytes, decompressing any payload shorter than its ``size``."""
    data = flatten_bytes(batch["records"])[0]
    sizes = batch["size"].to_numpy()
    if len(data) == sizes.sum():
        return data
    codec = pa.Codec(_CODEC)
    decompressed = (
        payload if len(payload) == size else codec.decompress(payload, size)
        for payload, size in zip(batch["records"].to_pylist(), sizes.tolist())
    )
    return np.frombuffer(b"".join(decompressed), np.uint8)
