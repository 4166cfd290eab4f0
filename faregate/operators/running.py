"""Skew-resistant running aggregates that avoid shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, least, struct, when

from faregate.functions.measures import null_to_zero


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the key's preceding rows, or its following rows if ``later`` is set.

    The current row is excluded. For an empty frame, a sum is 0 and a minimum or maximum is null.
    """

    how: Literal["sum", "min", "max"]
    value: Column
    later: bool = False

    def aggregate(self, values: Column) -> Column:
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.how](values)

    def combine(self, left: Column, right: Column) -> Column:
        if self.how == "sum":
            return null_to_zero(left) + null_to_zero(right)
        return least(left, right) if self.how == "min" else greatest(left, right)

    def frame(self, partition_by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self.later else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, equivalent to a window partitioned by ``key`` and sorted by ``order``.

    ``block`` splits each key's rows into contiguous ranges, such as the hour of a timestamp. One
    window runs within each block and a second over the block totals, so a task processes either one
    block or one row per block. ``order`` must be unique within a key, ``block`` must be non-decreasing
    in that order, and neither they nor the key may be null. ``rows`` is read twice.
    """
    block_key = [*key, "_block"]
    with_blocks = rows.withColumn("_block", block)
    block_totals = with_blocks.groupBy(*block_key).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    cross_block_aggs = [
        measure.aggregate(col(name)).over(measure.frame(key, ["_block"])).alias(name)
        for name, measure in measures.items()
    ]
    cumulative_totals = block_totals.select(
        *block_key, struct(*cross_block_aggs).alias("_carried")
    )

    def build_running_column(name: str, measure: RunningAggregate) -> Column:
        within_block = measure.aggregate(measure.value).over(
            measure.frame(block_key, order)
        )
        return measure.combine(within_block, col("_carried")[name]).alias(name)

    # The window needs the sort-merge join's shuffle anyway, so a broadcast would only add cost.
    joined = with_blocks.join(cumulative_totals.hint("merge"), block_key)
    return joined.select(
        *rows.columns,
        *(build_running_column(name, measure) for name, measure in measures.items()),
    )


def values_at_percentiles(
    histogram: DataFrame,
    key: Sequence[str],
    value_column: str,
    block: Column,
    **percentiles: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key: for each percentile p, the value at rank ceil(p * n / 100).

    ``histogram`` has one row per key and distinct ``value_column`` value, with its ``row_count``. ``block``
    splits the values into ranges, as in :func:`with_running_aggregates`.
    """
    weight = col("row_count")
    ranked = with_running_aggregates(
        histogram.select(*key, value_column, weight),
        key,
        [value_column],
        block,
        _below=RunningAggregate("sum", weight),
        _above=RunningAggregate("sum", weight, later=True),
    )
    last_rank = col("_below") + weight
    total_count = last_rank + col("_above")
    return ranked.groupBy(*key).agg(
        *(
            F.min(
                when(last_rank * 100 >= total_count * percentile, col(value_column))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
