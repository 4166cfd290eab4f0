"""Partition keyed rows by day, so that one shuffle serves both per-key operations and a by-day layout.

Spark sizes tasks by compressed bytes and never creates more than ``spark.sql.shuffle.partitions`` of
them, so its sorts grow with the input until they spill. These partitions are sized by row count instead.

The first key column other than the timestamp is the subject, such as a station complex. Rows of one
subject share most of their values, so they are co-located. Otherwise compression would degrade as the
number of subjects grows, and a table's file size would grow faster than its row count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType

from faregate.datasets import BIGINT, build_schema
from faregate.functions.measures import all_of
from faregate.functions.wallclock import to_date
from faregate.session import create_inline_frame

# Column that holds each row's partition ID after repartitioning.
TASK_COLUMN = "_task"

# Session config key for the target number of rows per sort task, and its default.
TASK_ROWS_SETTING = "spark.faregate.sort.taskRows"
TASK_ROWS = 400_000

# Number of hash buckets per day used to detect hot keys and subjects, which show up as oversized buckets.
_KEY_BUCKETS = 64
# Subjects use two independent bucket sets, so a normal subject rarely collides with a hot one in both.
_SUBJECT_BUCKETS = 2 * _KEY_BUCKETS


@dataclass(frozen=True)
class DayPartitioner:
    """Partitions a table using its daily row counts (``sizes``), ``undated`` row count and ``key`` (subject first).

    ``crowded`` holds the skewed days, on which a single key may fill a partition. ``hubs`` holds the
    (day, bucket) pairs in which a hot subject may fill a large part of one.
    """

    key: tuple[str, ...]
    time_column: str
    sizes: Mapping[date, int]
    undated: int
    crowded: frozenset[date]
    hubs: frozenset[tuple[date, int]]
    task_rows: int

    @classmethod
    def of(cls, keys_df: DataFrame, time_column: str) -> DayPartitioner:
        """Build a partitioner from a DataFrame of key columns only. Collects one row per day to the driver."""
        task_rows = int(
            keys_df.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))
        )
        key = (*(name for name in keys_df.columns if name != time_column), time_column)
        row_buckets = array(
            pmod(xxhash64(*key), lit(_KEY_BUCKETS)), *_subject_buckets(key[0])
        )
        hashed = keys_df.select(
            to_date(time_column).alias("day"), row_buckets.alias("buckets")
        )
        # A plain posexplode() would add an empty-array filter, which parses every timestamp again.
        bucket_counts = (
            hashed.select("day", posexplode_outer("buckets"))
            .groupBy("day", "pos", "col")
            .count()
        )
        key_rows, subject_rows = (
            when(cond, col("count")) for cond in (col("pos") == 0, col("pos") > 0)
        )
        mean_key_rows = F.sum(key_rows) / _KEY_BUCKETS
        # Compare subjects with the smallest bucket, since one very hot subject lifts the mean above the others.
        baseline = when(
            count(subject_rows) == _SUBJECT_BUCKETS, F.min(subject_rows)
        ).otherwise(0)
        subject_buckets = collect_list(
            struct(col("col").alias("bucket"), subject_rows.alias("size"))
        )
        day_stats_df = bucket_counts.groupBy("day").agg(
            F.sum(key_rows).alias("size"),
            (F.max(key_rows) - mean_key_rows > task_rows).alias("is_crowded"),
            F.filter(
                subject_buckets,
                lambda bucket: bucket["size"] - baseline > task_rows / 4,
            ).alias("hubs"),
        )
        day_stats = day_stats_df.collect()
        sizes = {row.day: row.size for row in day_stats}
        undated_count = sizes.pop(None, 0)
        skewed_days = frozenset(
            row.day for row in day_stats if row.day and row.is_crowded
        )
        hot_buckets = frozenset(
            (row.day, entry.bucket)
            for row in day_stats
            if row.day
            for entry in row.hubs
        )
        return cls(
            key, time_column, sizes, undated_count, skewed_days, hot_buckets, task_rows
        )

    @property
    def row_count(self) -> int:
        return sum(self.sizes.values()) + self.undated

    @property
    def dealt_key(self) -> tuple[str, ...]:
        """Columns for grouping or joining the repartitioned rows by key without another shuffle."""
        return (*self.key, TASK_COLUMN)

    def with_room_for(self, stored_df: DataFrame) -> DayPartitioner:
        """Return a partitioner sized to also hold the keys of ``stored_df``."""
        other = self.of(stored_df.select(*self.key), self.time_column)
        return replace(
            self,
            sizes=Counter(self.sizes) + Counter(other.sizes),
            hubs=self.hubs | other.hubs,
        )

    def deal(self, df: DataFrame, *spread_by: Column) -> DataFrame:
        """Add ``TASK_COLUMN`` and repartition by it. Rows with equal key and ``spread_by`` values are co-located.

        Days are range-partitioned by cumulative row count. A small day stays in one partition. A large day is
        split by subject, and only its hot subjects by key. Rows with an unknown day are hashed over all partitions.
        """
        spark, days = df.sparkSession, sorted(self.sizes)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(self.row_count / self.task_rows),
        )
        sizes = [self.sizes[day] for day in days]
        spans = [size if size > self.task_rows / 4 else 1 for size in sizes]
        hot_buckets = [
            [bucket for bucket in range(_SUBJECT_BUCKETS) if (day, bucket) in self.hubs]
            for day in days
        ]
        schema = build_schema(
            _day=DateType(), _start=BIGINT, _span=BIGINT, _hubs=ArrayType(BIGINT)
        )
        day_ranges = create_inline_frame(
            spark, zip(days, accumulate(sizes, initial=0), spans, hot_buckets), schema
        )

        key_hash = xxhash64(*self.key, *spread_by)
        is_hot_subject = all_of(
            array_contains("_hubs", bucket) for bucket in _subject_buckets(self.key[0])
        )
        split_hash = when(is_hot_subject, key_hash).otherwise(
            xxhash64(self.key[0], *spread_by)
        )
        range_id = floor(
            (col("_start") + pmod(split_hash, "_span"))
            * num_partitions
            / max(sum(sizes), 1)
        )
        partition_id = coalesce(range_id, pmod(key_hash, lit(num_partitions))).cast(
            "int"
        )
        joined = df.join(
            broadcast(day_ranges), to_date(self.time_column) == col("_day"), "left"
        )
        return joined.select(
            *df.columns, partition_id.alias(TASK_COLUMN)
        ).repartitionById(num_partitions, TASK_COLUMN)

    def mark_repeats(self, df: DataFrame, row_id: str) -> DataFrame:
        """Flag possible duplicates in ``may_repeat``, which is false only if the row's key is unique.

        Rows on skewed days or without a timestamp are always flagged, so their keys need not be co-located.
        """
        day = to_date(self.time_column)
        is_salted = day.isNull() | day.isin(*self.crowded)
        is_duplicate = count("*").over(Window.partitionBy(*self.dealt_key)) > 1
        partitioned = self.deal(df, when(is_salted, col(row_id)))
        return partitioned.withColumn("may_repeat", is_salted | is_duplicate).drop(
            TASK_COLUMN
        )


def _subject_buckets(subject: str) -> list[Column]:
    """Return the subject's hash bucket in each of the two consecutively numbered bucket sets."""
    return [
        pmod(xxhash64(subject, lit(offset)), lit(_KEY_BUCKETS)) + offset
        for offset in (0, _KEY_BUCKETS)
    ]
