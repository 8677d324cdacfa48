"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory use."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillbook
from tillbook.session import get_unset_settings
from tillbook.sources.storage import get_hadoop_fs_and_path, make_unique_path

Batches = Iterator[pa.RecordBatch]
Item = TypeVar("Item")

SLICE_BYTES = 4 << 20

# Limit the batch size: each batch sent to Python is copied several times, all outside the executor heap.
TASK_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded.

    These groups are expensive to process relative to their size, so the partition count is set
    explicitly to prevent adaptive query execution from coalescing partitions.
    """

    def apply(table: pa.Table) -> pa.Table:
        result = func(table)
        if table.get_total_buffer_size() >= SLICE_BYTES:
            _release_memory()
        return result

    _prepare_session(df.sparkSession)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInArrow(apply, schema)
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``slice_bytes`` of whole texts at a time.

    Invalid UTF-8 bytes are converted to replacement characters first.
    """
    _prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in byte_slices(texts, slice_bytes)]
        )

    return lambda text_col: F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_col))


def byte_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices, each holding at most ``slice_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return equal_value_slices(lengths_to_offsets(sizes)[:-1] // slice_bytes)


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each holds at most about ``slice_bytes`` of the given text column."""
    for batch in batches:
        for row_slice in byte_slices(batch[column], slice_bytes):
            yield batch[row_slice]


def batch_by_size(
    items: Iterable[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def equal_value_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if end > start]


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per Spark context."""
    package_dir = Path(tillbook.__file__).parent
    # If the library was loaded from an archive, it was already distributed when the job was submitted.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs, zip_path = get_hadoop_fs_and_path(
        spark, f"{make_unique_path(spark, package_dir.name)}.zip"
    )
    with closing(fs.create(zip_path)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.makeQualified(zip_path).toString())
    _contexts_with_library.add(spark.sparkContext)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and apply any ``TASK_SETTINGS`` not already set on the session."""
    ship_library(spark)
    for key, value in get_unset_settings(spark, TASK_SETTINGS).items():
        spark.conf.set(key, value)


def _release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
