"""Approximate aggregations that use sketches and samples to reduce cost, with known error bounds."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from faregate.datasets import RIDERSHIP
from faregate.functions.wallclock import to_date, week_start
from faregate.jobs import job
from faregate.operators.rollups import (
    hourly_ridership_by_complex,
    filter_known_ridership,
)
from faregate.operators.sampling import stratified_sample
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import Inputs

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

FREQUENT_ITEMS_TRACKED = 10_000
_MERGE_GROUPS = 512


@job
def approx_ridership_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of hourly ridership per complex, by borough and hour."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    hourly_ridership = hourly_ridership_by_complex(
        filter_known_ridership(Inputs(spark, data_dir).stored_ridership()), "borough"
    )
    summaries = hourly_ridership.groupBy("borough", "hour_of_day").agg(
        count("*").alias("load_count"),
        percentile_approx(
            "ridership", list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    estimates = (
        col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return summaries.select("borough", "hour_of_day", "load_count", *estimates)


@job
def approx_distinct_keys(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Estimate the distinct keys and complexes published per day, per week and overall.

    Daily sketches are stored in ``derived_aggs.daily_key_sketches``. Longer periods are computed
    by merging them, without rescanning the feed.
    """
    sketches = (
        Inputs(spark, data_dir)
        .ridership_feed()
        .accepted()
        .groupBy(to_date("created_at").alias("day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*RIDERSHIP.key), SKETCH_BITS).alias("keys"),
            hll_sketch_agg(xxhash64("station_complex"), SKETCH_BITS).alias("complexes"),
        )
    )
    daily_sketches = Warehouse(spark, warehouse).store(
        "derived_aggs.daily_key_sketches", sketches
    )

    def build_period(grain: str, start: Column) -> Column:
        return struct(
            lit(grain).alias("grain"), start.cast("date").alias("period_start")
        )

    periods = array(
        build_period("day", col("day")),
        build_period("week", week_start("day")),
        build_period("all", lit(None)),
    )
    return (
        daily_sketches.select("*", inline(periods))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("key_estimate"),
            hll_sketch_estimate(hll_union_agg("complexes")).alias("complex_estimate"),
        )
    )


@job
def approx_frequent_key_values(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0045
) -> DataFrame:
    """Find the complexes and fare classes that account for at least ``min_share`` of the raw feed's rows.

    Each task keeps a fixed-size frequent-items sketch, so raw values are not shuffled. The maximum
    error is about 0.02% of the row count. Sketches are merged in two stages, as there are too many
    for one task on a large cluster.
    """
    max_items_tracked = lit(FREQUENT_ITEMS_TRACKED)
    # At most 1 / min_share values can reach the threshold. Add one because null also counts as a value.
    max_frequent_items = lit(min(math.ceil(1 / min_share) + 1, FREQUENT_ITEMS_TRACKED))
    return (
        Inputs(spark, data_dir)
        .table("ridership_feed")
        .unpivot([], ["station_complex", "fare_class_category"], "column_name", "value")
        .groupBy("column_name", spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("rows"),
            _top_k("accumulate", "value", max_items_tracked).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            _top_k("combine", "sketch", max_items_tracked).alias("sketch"),
        )
        .select(
            "column_name",
            "rows",
            inline(_top_k("estimate", "sketch", max_frequent_items)),
        )
        .where(col("item").isNotNull() & (col("count") >= min_share * col("rows")))
        .select(
            "column_name",
            col("item").alias("column_value"),
            col("count").alias("row_estimate"),
        )
    )


def _top_k(step: str, column: str, size: Column) -> Column:
    """Call one of Spark's ``approx_top_k_*`` SQL functions, which have no Python wrappers."""
    return call_function(f"approx_top_k_{step}", col(column), size)


@job
def stratified_ridership_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rate: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Store a reproducible stratified sample that covers every complex, with sampling weights."""
    ridership = (
        Inputs(spark, data_dir)
        .stored_ridership()
        .select(*RIDERSHIP.key, "ridership", "transfers")
    )
    sample = stratified_sample(ridership, "station_complex", RIDERSHIP.key, rate, seed)
    return Warehouse(spark, warehouse).store("derived_aggs.ridership_sample", sample)
