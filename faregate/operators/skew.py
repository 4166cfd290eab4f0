"""Keep partitions balanced for skewed join keys and for steps that explode rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from faregate.datasets import BIGINT, build_schema
from faregate.session import create_inline_frame

# Session config key for the number of rows of one key that a join task may process, and its default.
SLICE_ROWS_SETTING = "spark.faregate.join.sliceRows"
SLICE_ROWS = 1_000_000

# A slice holds at least 1 / MAX_SLICES of the rows of all large keys, so fewer than this many keys are salted.
MAX_SLICES = 2_000


def repartition_for_explode(rows: DataFrame) -> DataFrame:
    """Repartition distinct rows across all tasks before a step that explodes each into hundreds.

    Spark sizes tasks by input bytes, so it would otherwise run such a step with too little parallelism.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *rows.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    key_sizes: DataFrame | None = None,
    max_key_rows: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. Equivalent to ``rows.join(lookup, on, how)``.

    A key with too many rows for one task is salted into slices by the hash of ``spread_by``, and only
    that key's lookup rows are replicated to each slice. Adaptive query execution cannot do this when a
    side comes directly from an aggregation on the join key, as lookups usually do.

    Detecting hot keys runs one job. Passing ``key_sizes`` (the ``on`` columns with an estimated ``count``)
    avoids scanning ``rows``. The job is skipped entirely if ``max_key_rows`` fits in one slice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat unmatched lookup rows")
    spark = rows.sparkSession
    key_hash = xxhash64(*on)
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))
    sizes = rows.groupBy(*on).count() if key_sizes is None else key_sizes
    slices_by_hash = (
        _count_slices_per_hot_key(sizes, key_hash, min_slice_rows)
        if max_key_rows > min_slice_rows
        else {}
    )
    if not slices_by_hash:
        return rows.join(lookup, list(on), how)

    hot_keys = create_inline_frame(
        spark, slices_by_hash.items(), build_schema(_key_hash=BIGINT, _slices=BIGINT)
    )
    num_slices = coalesce("_slices", lit(1))

    def with_slice_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )

    salted = with_slice_count(rows).select(
        *rows.columns, pmod(xxhash64(*spread_by), num_slices).alias("_slice")
    )
    replicated = with_slice_count(lookup).select(
        *lookup.columns, explode(sequence(lit(0), num_slices - 1)).alias("_slice")
    )
    return salted.join(replicated, [*on, "_slice"], how).drop("_slice")


def _count_slices_per_hot_key(
    sizes: DataFrame, key_hash: Column, min_slice_rows: int
) -> dict[int, int]:
    """Map each hot key's hash to its slice count. Slice size grows with the data, bounding the number of hot keys."""
    large_keys = sizes.where(col("count") > min_slice_rows)
    top_keys = (
        large_keys.orderBy(desc("count"))
        .limit(MAX_SLICES)
        .select(key_hash, "count")
        .collect()
    )
    total_rows = (
        sum(count for _, count in top_keys)
        if len(top_keys) < MAX_SLICES
        else large_keys.agg(F.sum("count")).first()[0]
    )
    slice_rows = max(min_slice_rows, total_rows / MAX_SLICES)
    return {
        hash_value: math.ceil(count / slice_rows)
        for hash_value, count in top_keys
        if count > slice_rows
    }
