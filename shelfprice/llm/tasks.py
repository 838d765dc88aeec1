"""Utilities for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfprice.llm.arrays import lengths_to_offsets, run_offsets
from shelfprice.sources.folders import ScratchFolder
from shelfprice.workspace import materialize, get_scratch_root

BATCH_BYTES = 1 << 21
# Fixed per-row overhead, so that a batch of empty strings is also bounded.
_ROW_BYTES = 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_library_recipients = WeakSet()
_library_lock = Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    with _library_lock:
        if spark.sparkContext in _library_recipients:
            return
        package_dir = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = ScratchFolder(spark, get_scratch_root(spark), "code")
        archive_name = f"{folder.name}.zip"
        folder.publish(archive_name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
        _library_recipients.add(spark.sparkContext)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write in this context finishes.

    The files are never read again, but would otherwise fill executor disks until the next garbage
    collection. Spark only exposes this as a session-level setting. If it is disabled, it is enabled
    until the last active context exits, so a concurrent query recomputes its shuffle if run twice.
    """
    with _cleanup_lock:
        needs_override = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
        )
        if needs_override:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            if needs_override and _cleanup_ref_counts[spark] == 1:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
            elif needs_override:
                _cleanup_ref_counts[spark] -= 1


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and clean up the shuffle files used to compute it."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def release_arrow_memory() -> None:
    """Release unused memory held by Arrow's pool, so NumPy and the worker's next task can use it."""
    pa.default_memory_pool().release_unused()


def _row_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), _ROW_BYTES)
    if pa.types.is_list(column.type):
        return (
            4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )


def _slices(column: pa.Array, batch_bytes: int) -> list[slice]:
    """Return row slices that each exceed ``batch_bytes`` by less than the size of their last row."""
    boundaries = run_offsets(
        lengths_to_offsets(_row_sizes(column))[:-1] // batch_bytes
    ).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def resize_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or merge batches so that the first column of each holds about ``batch_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in _slices(batch.column(0), batch_bytes):
            slice_bytes = _row_sizes(batch.column(0)[row_slice]).sum()
            if buffered and buffered_bytes + slice_bytes > batch_bytes:
                yield buffered[0] if len(buffered) == 1 else pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[row_slice])
            buffered_bytes += slice_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors first."""
    ship_library(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_arrow_memory()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map batches, sized by their first column, with a ``func`` that yields column dicts."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in resize_batches(batches, batch_bytes):
            yield from map(pa.record_batch, func(batch))

    return map_partitions(rows, process_partition, schema)


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on batches sized by its first argument."""
    ship_library(spark)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        row_slices = _slices(columns[0], batch_bytes)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in row_slices
        ]
        release_arrow_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_batches, return_type)
