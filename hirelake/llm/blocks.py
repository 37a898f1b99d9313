"""Run NumPy and Arrow code over blocks of text with a bounded byte size.

Memory usage scales with bytes rather than rows, so Spark is configured to use small Arrow batches
unless the session already sets a size. Tasks then split each incoming batch into blocks.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 2 * BLOCK_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to the columns returned by ``func``. ``text`` must not be null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _cut(batch, block_bytes):
                yield pa.RecordBatch.from_pydict(func(block), arrow_schema)
            release_memory()

    _limit_arrow_batch_size(rows)
    return rows.mapInArrow(process_batches, schema)


def block_column(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Array],
    result_type: str,
    *extra_columns: Column,
) -> Column:
    """Build a column applying ``func`` to blocks of ``text`` (null as empty) and extra columns."""

    def process_batch(batch: pa.Array) -> pa.Array:
        blocks = _cut(pa.RecordBatch.from_struct_array(batch), BLOCK_BYTES)
        column = pa.concat_arrays([func(block) for block in blocks])
        release_memory()
        return column

    _limit_arrow_batch_size(rows)
    inputs = struct(expr("coalesce(text, '')").alias("text"), *extra_columns)
    return arrow_udf(process_batch, result_type)(inputs)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers, and both the Arrow and glibc allocators retain freed memory,
    so every idle worker would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Lower Spark's default 64 MB batch limit, since a task holds several off-heap copies."""
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _cut(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``block_bytes`` of text plus one document."""
    offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // block_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)
