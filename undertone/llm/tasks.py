"""Helpers that bound the memory usage of Python tasks, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def iter_slices[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. A row that exceeds the limit gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_slices(rows.slice(0, len(rows) // 2), max_bytes)
        yield from iter_slices(rows.slice(len(rows) // 2), max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    func: Callable[[pa.Array], Sequence],
    column: Column,
    result_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``column`` in an Arrow UDF. It must return one ``result_ddl`` value per row."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                yield pa.array(func(chunk), arrow_type)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(column)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition sorted by ``key`` so that no key is split across batches.

    Each batch has at most ``batch_size`` rows, plus those of its first key. The caller must bound the rows per key.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            rows = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            keys = rows[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield rows.slice(0, last_group_start)
            pending = [rows.slice(last_group_start)]
    yield from pending


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dict to use as a cache. Each Python worker gets its own copy, which persists across tasks."""
    return spark.sparkContext.broadcast({})
