"""Run vectorised NumPy and Arrow code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faregate import session
from faregate.llm import ragged

Columns = Mapping[str, Any]
"""A mapping from column names to equal-length NumPy arrays, Arrow arrays or lists."""

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 512 << 10

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 16

_STAGING_SETTINGS = {
    # A job's shuffle files are no longer needed once its result is staged.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker each buffer several, and work is chunked anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as non-null valid UTF-8, and any extra columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitised_text().alias("text"),
        *extra_cols,
    )


def sanitised_text() -> Column:
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id`` but have different text."""
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_hash")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame in the shared directory, using temporary settings that reduce disk and memory usage."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STAGING_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return session.stage(df, label)


def apply_text_udf(func: Callable[[pa.Array], Columns], schema: str) -> Column:
    """Build a struct column by applying ``func`` to chunks of ``text``. It must return one row per text."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            func(chunk["text"])
            for chunk in iter_chunks([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [_to_batch(columns, arrow_schema).to_struct_array() for columns in results]
        )

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(process_batch, batches)
        _release_memory()

    session.ship_code_with_tasks()
    return arrow_udf(run, spark_schema)(sanitised_text())


def map_partitions(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, casting the columns it yields to ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_batch(columns, arrow_schema) for columns in func(batches))
        _release_memory()

    session.ship_code_with_tasks()
    return df.mapInArrow(run, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`iter_chunks`, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, column, chunk_bytes)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices in which ``column`` exceeds ``chunk_bytes`` by at most one value."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        bounds = ragged.run_bounds(
            ragged.sizes_to_bounds(row_sizes)[:-1] // chunk_bytes
        )
        yield from map(batch.slice, bounds[:-1], np.diff(bounds))


def map_groups(
    df: DataFrame, keys: list[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's groups. Keys must be numeric and non-null.

    Unlike ``applyInArrow``, this has almost no per-group overhead. Each group must fit in memory.
    """
    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_partitions(
        partitioned_df, lambda batches: func(_iter_sorted_groups(batches, keys)), schema
    )


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(ragged.run_bounds(*key_columns).tolist()):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield (
                    pa.concat_batches(group_slices)
                    if len(group_slices) > 1
                    else group_slices[0]
                )
                group_slices = []
            group_slices.append(batch.slice(start, end - start))
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)


def map_shards(
    df: DataFrame,
    num_shards: int,
    shard_key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Hash-partition rows by ``shard_key`` and apply ``func`` to each shard in its own task.

    Use this for compute-heavy work on small inputs, which adaptive execution would coalesce into too few tasks.
    """

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if shard_batches := list(batches):
            yield func(pa.concat_batches(shard_batches))

    shard_id = pmod(xxhash64(shard_key), lit(num_shards)).cast("int")
    return map_partitions(
        df.repartitionById(num_shards, shard_id), process_shard, schema
    )


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Workers cache it across tasks."""
    session.ship_code_with_tasks()
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _release_memory() -> None:
    """Return unused memory to the OS after a task, so idle Spark workers do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [_to_arrow(columns[field.name], field.type) for field in schema], schema=schema
    )


def _to_arrow(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
