"""Data quality audits of the raw feeds: rows a load would reject, drop or change, and publication lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    inline_outer,
    length,
    lit,
    min_by,
    struct,
    when,
)

from faregate.datasets import BIGINT, CUTOFF, RIDERSHIP, TEXT, build_schema
from faregate.functions.measures import all_of, null_to_zero, total, sum_where
from faregate.functions.wallclock import (
    MICROS_PER_HOUR,
    TimestampLike,
    to_date,
    timestamp_lit,
    micros_between,
)
from faregate.jobs import job
from faregate.operators.day_tasks import DayPartitioner
from faregate.operators.keys import find_key_violations, first_per_key
from faregate.operators.running import values_at_percentiles
from faregate.operators.skew import salted_join
from faregate.session import create_inline_frame, stage
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import RESOURCES, Inputs, feed_batch

_KEY = RIDERSHIP.key
_COUNT_COLUMNS = ("ridership", "transfers")
_STOP_KEY = ("transit_mode", "station_complex_id")
_FEEDS = {f"{resource}_feed": dataset for resource, dataset in RESOURCES.items()}


def _transit_date() -> Column:
    return to_date("transit_timestamp").alias("transit_date")


def _null_safe_equal(columns: tuple[str, ...], prefix: str) -> Column:
    """Return whether every column equals its prefixed counterpart, using null-safe equality."""
    return all_of(col(name).eqNullSafe(col(f"{prefix}_{name}")) for name in columns)


@job
def key_violations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the ridership keys that are incomplete or duplicated. Unparseable timestamps count as null."""
    feed = Inputs(spark, data_dir).ridership_feed()
    keys = feed.rows.select("row_id", *(feed.parsed(name).alias(name) for name in _KEY))
    return Warehouse(spark, warehouse).store(
        "audit.key_violations", find_key_violations(keys, _KEY, "row_id")
    )


@job
def rejected_values(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store every raw value from either feed that fails schema validation, with the rejection reason."""
    inputs = Inputs(spark, data_dir)
    rejects = (
        feed_batch(inputs.table(name), dataset)
        .rejected()
        .select(lit(name).alias("source_table"), "row_id", inline_outer("problems"))
        for name, dataset in _FEEDS.items()
    )
    return Warehouse(spark, warehouse).store(
        "audit.rejected_values", reduce(DataFrame.unionByName, rejects)
    )


@job
def load_reconciliation(
    spark: SparkSession, data_dir: str, *, since: TimestampLike = CUTOFF
) -> DataFrame:
    """Reconcile the source feed with the daily aggregate by counting rows per day and load outcome.

    A row's outcome (``fate``) is the first match among ``invalid``, ``before_cutoff``, ``duplicate``,
    ``unmatched`` (no station has its complex name) and ``aggregated``.
    """
    inputs = Inputs(spark, data_dir)
    feed = inputs.ridership_feed()
    parsed = feed.rows.select(
        "row_id",
        feed.is_valid.alias("is_valid"),
        *(feed.parsed(name).alias(name) for name in (*_KEY, "ridership")),
    )
    flagged = stage(
        DayPartitioner.of(feed.keys(), "transit_timestamp").mark_repeats(
            parsed, "row_id"
        ),
        "marked",
    )
    possible_duplicates = flagged.where("may_repeat")
    unique_rows = flagged.where(~col("may_repeat"))
    dedup_key = [*_KEY, "is_valid"]
    # Pre-aggregate identical values per key, so no task has to collect all rows of a key.
    value_counts = possible_duplicates.groupBy(*dedup_key, "ridership").agg(
        count("*").alias("rows"), F.min("row_id").alias("row_id")
    )
    value_counts = stage(value_counts, "values")
    first_ids = (
        value_counts.where("is_valid")
        .groupBy(*dedup_key)
        .agg(F.min("row_id").alias("first_id"), count("*").alias("count"))
    )
    conflicting_keys = stage(first_ids.where(col("count") > 1), "recounted")
    row_counts = salted_join(
        value_counts, conflicting_keys, dedup_key, ["row_id"], "left"
    )
    row_counts = row_counts.unionByName(
        unique_rows.select(*parsed.columns, lit(1).alias("rows")),
        allowMissingColumns=True,
    )
    is_before_cutoff = col("transit_timestamp") < timestamp_lit(since)

    def build_outcome(outcome_if_accepted: str, row_count: Column) -> Column:
        outcome = (
            when(~col("is_valid"), "invalid")
            .when(is_before_cutoff, "before_cutoff")
            .otherwise(outcome_if_accepted)
        )
        ridership = row_count * col("ridership")
        return struct(
            outcome.alias("fate"),
            row_count.alias("row_count"),
            ridership.alias("ridership"),
        )

    retained_count = (col("row_id") == coalesce("first_id", "row_id")).cast(BIGINT)
    outcomes = array(
        build_outcome("kept", retained_count),
        build_outcome("duplicate", col("rows") - retained_count),
    )
    sums = [F.sum(name).alias(name) for name in ("row_count", "ridership")]
    by_complex = (
        row_counts.select(_transit_date(), "station_complex", inline(outcomes))
        .where(col("row_count") > 0)
        .groupBy("transit_date", "station_complex", "fate")
        .agg(*sums)
    )

    known_complexes = (
        inputs.station_feed()
        .accepted()
        .select("station_complex", lit(True).alias("known"))
        .distinct()
    )
    outcome = (
        when(col("fate") != "kept", col("fate"))
        .when(col("known"), "aggregated")
        .otherwise("unmatched")
    )
    return (
        by_complex.join(known_complexes, "station_complex", "left")
        .groupBy("transit_date", outcome.alias("fate"))
        .agg(*sums)
    )


@job
def duplicate_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per complex the rows dropped by deduplicating to the first row of each key.

    A dropped row is another stop with the same name if its mode or complex ID differs from the retained row's,
    a recount if only its counts differ, and otherwise a harmless duplicate. Dropping other stops is real data loss.
    """
    compare_columns = (*_STOP_KEY, *_COUNT_COLUMNS)
    feed = Inputs(spark, data_dir).ridership_feed()
    valid_rows = feed.accepted().select("row_id", *_KEY, *compare_columns)
    possible_duplicates = (
        DayPartitioner.of(feed.keys(), "transit_timestamp")
        .mark_repeats(valid_rows, "row_id")
        .where("may_repeat")
    )
    variants = possible_duplicates.groupBy(*_KEY, *compare_columns).agg(
        count("*").alias("rows"), F.min("row_id").alias("row_id")
    )
    variants = stage(variants, "variants")
    key_stats = variants.groupBy(*_KEY).agg(
        min_by(
            struct(*(col(name).alias(f"kept_{name}") for name in compare_columns)),
            "row_id",
        ).alias("kept"),
        count("*").alias("count"),
        F.sum("rows").alias("key_rows"),
    )
    retained_rows = stage(
        key_stats.where(col("key_rows") > 1).select(*_KEY, "kept.*", "count"), "kept"
    )

    is_other_stop = ~_null_safe_equal(_STOP_KEY, "kept")
    is_identical = _null_safe_equal(compare_columns, "kept")
    return (
        salted_join(variants, retained_rows, _KEY, ["row_id"], key_sizes=retained_rows)
        .groupBy("station_complex")
        .agg(
            sum_where(is_other_stop, "rows").alias("other_stop_rows"),
            sum_where(~is_other_stop & ~is_identical, "rows").alias("recount_rows"),
            total(when(is_identical, col("rows") - 1)).alias("copy_rows"),
            total(when(is_other_stop, col("rows") * col("ridership"))).alias(
                "other_stop_ridership"
            ),
        )
    )


@job
def reload_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day the keys that a full reload would add, remove, change or leave unchanged."""
    inputs = Inputs(spark, data_dir)
    incoming = (
        inputs.ridership_feed()
        .accepted()
        .groupBy(*_KEY)
        .agg(
            lit(True).alias("in_feed"),
            *(min_by(name, "row_id").alias(name) for name in _COUNT_COLUMNS),
        )
    )
    stored = inputs.stored_ridership().select(
        *_KEY,
        lit(True).alias("in_table"),
        *(col(name).alias(f"stored_{name}") for name in _COUNT_COLUMNS),
    )
    in_both = col("in_feed") & col("in_table")
    counts_match = _null_safe_equal(_COUNT_COLUMNS, "stored")
    return (
        incoming.join(stored, list(_KEY), "full")
        .groupBy(_transit_date())
        .agg(
            count_if(col("in_table").isNull()).alias("added"),
            count_if(col("in_feed").isNull()).alias("removed"),
            count_if(in_both & ~counts_match).alias("changed"),
            count_if(in_both & counts_match).alias("unchanged"),
            (total("ridership") - total("stored_ridership")).alias("ridership_change"),
        )
    )


@job
def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of both feeds: nulls, distinct values, length and most frequent value."""
    inputs = Inputs(spark, data_dir)
    unpivoted_feeds = (
        inputs.table(name)
        .withColumn("source_table", lit(name))
        .unpivot("source_table", list(dataset.fields), "column_name", "value")
        for name, dataset in _FEEDS.items()
    )
    frequencies = (
        reduce(DataFrame.unionByName, unpivoted_feeds)
        .groupBy("source_table", "column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty feed's columns still appear in the report.
    zero_counts = create_inline_frame(
        spark,
        [
            (name, column, None, 0)
            for name, dataset in _FEEDS.items()
            for column in dataset.fields
        ],
        build_schema(source_table=TEXT, column_name=TEXT, value=TEXT, count=BIGINT),
    )
    value = col("value")
    frequency = when(col("value").isNotNull(), col("count"))
    return (
        frequencies.unionByName(zero_counts)
        .groupBy("source_table", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_count"),
            sum_where(value == "", "count").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            min_by(value, when(value.isNotNull(), struct(-frequency, value))).alias(
                "top_value"
            ),
            null_to_zero(F.max(frequency)).alias("top_count"),
        )
    )


@job
def publication_lag(
    spark: SparkSession, data_dir: str, *, late_after_hours: int = 24
) -> DataFrame:
    """Measure per day how many hours the source takes to publish a key, with exact percentiles."""
    valid_rows = Inputs(spark, data_dir).ridership_feed().accepted()
    first_rows = first_per_key(
        valid_rows.select("row_id", *_KEY, "created_at", "ridership"), _KEY, ["row_id"]
    )
    lag_hours = col("lag")
    lags = first_rows.withColumn(
        "lag", micros_between("transit_timestamp", "created_at") / MICROS_PER_HOUR
    )
    histogram = lags.groupBy(_transit_date(), lag_hours).agg(
        count("*").alias("row_count"), F.sum("ridership").alias("ridership")
    )
    histogram = stage(histogram, "lags")

    is_late = lag_hours > late_after_hours
    totals = histogram.groupBy("transit_date").agg(
        F.sum("row_count").alias("row_count"),
        sum_where(is_late, "row_count").alias("late_rows"),
        sum_where(is_late, "ridership").alias("late_ridership"),
    )
    lag_seconds = floor(lag_hours * 3600)
    percentiles = values_at_percentiles(
        histogram,
        ["transit_date"],
        "lag",
        lag_seconds,
        median_lag=50,
        p99_lag=99,
        max_lag=100,
    )
    return totals.join(percentiles, "transit_date")
