"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import tillhouse
from tillhouse.session import get_shared_folder
from tillhouse.sources.storage import Folder, unique_name

# Text is processed in slices of about this size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library = weakref.WeakSet()


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    _ship_library(df.sparkSession)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    pa_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(columns, pa_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=pa_schema)
        # The Python worker is reused and would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``added_schema``, computed from slices of ``input_col``."""
    fields = [*df.schema, *StructType.fromDDL(added_schema)]
    num_cols = len(df.columns)
    added_indices = {
        field.name.lower(): i for i, field in enumerate(fields[num_cols:], num_cols)
    }
    indices = [added_indices.get(name.lower(), i) for i, name in enumerate(df.columns)]
    indices += [i for i in added_indices.values() if i not in indices]

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in iter_slices(batches, num_cols, slice_bytes):
            columns = [*batch.columns[:num_cols], *compute(batch[num_cols])]
            yield [columns[i] for i in indices]

    # Use positional column names so that duplicate or dotted names are handled safely.
    input_df = df.select("*", input_col).toDF(*(f"c{n}" for n in range(num_cols + 1)))
    schema = StructType(
        [StructField(f"c{n}", fields[i].dataType) for n, i in enumerate(indices)]
    )
    return map_batches(input_df, process_batches, schema).toDF(
        *(fields[i].name for i in indices)
    )


def iter_slices(
    batches: Batches, column: int | str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``target_size`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch.column(column)
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64)
        bounds = run_bounds((np.cumsum(sizes) - sizes) // target_size)
        for start, end in zip(bounds, bounds[1:]):
            yield batch[start:end]


def iter_groups(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Yield one table per key value from a partition sorted by ``key``.

    Each group is buffered in memory, so the caller must bound the group size.
    """
    buffered, current_key = [], None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        bounds = run_bounds(keys)
        for start, end in zip(bounds, bounds[1:]):
            if buffered and keys[start] != current_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch[start:end])
            current_key = keys[start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and sort within partitions, as ``iter_groups`` requires."""
    return df.repartition(key).sortWithinPartitions(key)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total length."""
    size = len(keys[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for key in keys:
        is_boundary[1:size] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run sizes to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run sizes, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``data`` as an Arrow binary array. Offsets count elements, not bytes."""
    bounds = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _to_arrow_array(column, dtype: pa.DataType) -> pa.Array:
    return (
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip so executors can import it without installing it."""
    package_dir = Path(tillhouse.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, get_shared_folder(spark))
    zip_name = f"tillhouse-{unique_name()}.zip"
    folder.create(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.address()}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)
