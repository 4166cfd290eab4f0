"""Primary-key operations on DataFrames: deduplication, filtering out existing keys, and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from faregate.functions.measures import any_of


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, an aggregate lets each task shuffle one row per key regardless of the number of duplicates.
    value_columns = [name for name in df.columns if name not in key]
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), sort_key).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(*df.columns)


def exclude_existing_keys(
    df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored``."""
    # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast millions of them.
    return df.join(stored.select(*key).hint("merge"), list(key), "left_anti")


def merge_by_key(
    stored: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    *,
    version: str | None = None,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes``, which must have at most one row per key, into ``stored``.

    Columns present in ``changes`` overwrite the stored values, even with null. Other columns are left
    unchanged, or are null for new keys. With a ``version`` column, a change that is not newer than
    the stored row is ignored. ``insert_only`` columns are set for new keys
    and never overwritten.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *key, struct(*(c for c in df.columns if c not in key)).alias(name)
        )

    old, new = col("_old"), col("_new")
    should_apply = new.isNotNull()
    if version:
        should_apply &= old[version].isNull() | (new[version] > old[version])

    def merge_column(name: str) -> Column:
        if name in key:
            return col(name)
        if name not in changes.columns:
            return old[name]
        return when(
            old.isNull() if name in insert_only else should_apply, new[name]
        ).otherwise(old[name])

    joined = pack_values(stored, "_old").join(
        pack_values(changes, "_new"), list(key), "full"
    )
    return joined.select(*(merge_column(name).alias(name) for name in stored.columns))


def find_key_violations(df: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their row count and first and last row IDs."""
    key_stats = df.groupBy(*key).agg(
        count("*").alias("row_count"),
        F.min(row_id).alias("first_row_id"),
        F.max(row_id).alias("last_row_id"),
    )
    has_null_key = any_of(col(name).isNull() for name in key)
    return key_stats.where(has_null_key | (col("row_count") > 1)).select(
        *key,
        when(has_null_key, "null_key").otherwise("duplicate").alias("violation"),
        "row_count",
        "first_row_id",
        "last_row_id",
    )
