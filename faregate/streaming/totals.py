"""Streaming aggregations over the ridership feed that handle arbitrarily late rows and duplicates.

Each batch is merged into the stored totals for the affected days. Its id is recorded in the same
commit, so a batch replayed after a crash is not double-counted. Batches must arrive in row id order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, shiftright

from faregate.datasets import (
    BIGINT,
    CUTOFF,
    PARTITIONED_DAILY_TABLE,
    DOUBLE,
    RIDERSHIP,
    RIDERSHIP_TABLE,
    TEXT,
    TIMESTAMP,
    TableSpec,
    build_schema,
)
from faregate.functions.parsing import parse_timestamp
from faregate.functions.wallclock import MICROS_PER_HOUR, TimestampLike, micros_between
from faregate.jobs import job
from faregate.operators.rollups import (
    complex_flags,
    daily_ridership_by_flags,
    count_rows_per_day,
)
from faregate.operators.running import RunningAggregate, with_running_aggregates
from faregate.session import stage
from faregate.sinks import keyed
from faregate.sinks.warehouse import SourceProgress, Warehouse
from faregate.sources.inputs import Inputs, feed_batch
from faregate.streaming.inbox import BatchHandler, Inbox

BOROUGH_WINDOWS = TableSpec(
    "derived_aggs.sliding_borough_totals",
    build_schema(
        window_start=TIMESTAMP,
        borough=TEXT,
        row_count=BIGINT,
        ridership=DOUBLE,
        transfers=DOUBLE,
    ),
    key=("window_start", "borough"),
    time_column="window_start",
)

COMPLEX_FRESHNESS = TableSpec(
    "audit.complex_freshness",
    build_schema(
        station_complex=TEXT,
        row_count=BIGINT,
        newest_timestamp=TIMESTAMP,
        last_row_id=BIGINT,
        late_rows=BIGINT,
        max_delay_hours=DOUBLE,
    ),
    key=("station_complex",),
)

# Row ids are unique, so a block of 2^22 of them holds about four million rows at most.
_ROW_ID_BLOCK_BITS = 22


def _make_deduplicated_totals_handler(
    warehouse: Warehouse,
    spec: TableSpec,
    columns: tuple[str, ...],
    aggregate: Callable[[DataFrame], DataFrame],
    since: TimestampLike | None = None,
) -> BatchHandler:
    """Return a handler that adds valid feed rows with unseen keys to the totals in ``spec``.

    A separate state table holds the keys seen so far, with the ``columns`` that ``aggregate`` needs.
    """
    state_table = warehouse.table(
        RIDERSHIP_TABLE.private_copy(f"stream_state.{spec.short_name}_rows", *columns)
    )
    totals = warehouse.table(spec)
    sums = [
        F.sum(name).alias(name) for name in spec.schema.names if name not in spec.key
    ]

    def process_batch(batch_df: DataFrame, progress: SourceProgress) -> None:
        keyed.insert_new(
            state_table, feed_batch(batch_df, RIDERSHIP).between(since), progress
        )
        if totals.position_of(progress.source) == progress.position - 1:
            deltas = stage(aggregate(state_table.read_last_written()), "added-totals")
            days = count_rows_per_day(deltas, spec.time_column)
            totals.replace_days(
                totals.read(days).unionByName(deltas).groupBy(*spec.key).agg(*sums),
                days,
                progress,
            )
        elif not totals.has_absorbed(progress):
            # Full recompute: this is the first batch, or another job has overwritten the totals since the last one.
            totals.replace(aggregate(state_table.read()), progress)

    return process_batch


def make_daily_totals_handler(
    warehouse: Warehouse, stations: DataFrame, since: TimestampLike = CUTOFF
) -> BatchHandler:
    """Return a handler that adds feed batches to the daily aggregate. Assumes ``stations`` is static."""
    flags = stage(complex_flags(stations), "flags")
    return _make_deduplicated_totals_handler(
        warehouse,
        PARTITIONED_DAILY_TABLE,
        ("ridership",),
        lambda df: daily_ridership_by_flags(df, flags),
        since,
    )


def make_borough_totals_handler(
    warehouse: Warehouse, window_hours: int = 3
) -> BatchHandler:
    """Return a handler that adds feed batches to each borough's sliding windows, which start on every hour."""
    measures = ("ridership", "transfers")
    window = F.window("transit_timestamp", f"{window_hours} hours", "1 hour")

    def aggregate_windows(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in measures]
        # Pre-aggregate by timestamp to avoid replicating every row into the overlapping windows.
        timestamp_totals = df.groupBy("transit_timestamp", "borough").agg(
            count("*").alias("row_count"), *sums
        )
        window_totals = timestamp_totals.groupBy(window, "borough").agg(
            F.sum("row_count").alias("row_count"), *sums
        )
        return window_totals.withColumn("window_start", col("window.start")).drop(
            "window"
        )

    return _make_deduplicated_totals_handler(
        warehouse, BOROUGH_WINDOWS, ("borough", *measures), aggregate_windows
    )


def make_freshness_handler(
    warehouse: Warehouse, late_after_hours: int = 24
) -> BatchHandler:
    """Return a handler that measures each feed row's delay against the latest event time seen for its complex."""
    table = warehouse.table(COMPLEX_FRESHNESS)

    def process_batch(batch_df: DataFrame, progress: SourceProgress) -> None:
        if table.has_absorbed(progress):
            return
        # Represent each new row as a single-row partial state for its complex. The stored state sorts before it.
        partial_states = batch_df.select(
            "station_complex",
            lit(1).cast(BIGINT).alias("row_count"),
            parse_timestamp("transit_timestamp").alias("newest_timestamp"),
            col("row_id").alias("last_row_id"),
        ).dropna()
        with_running_max = with_running_aggregates(
            table.read().unionByName(partial_states, allowMissingColumns=True),
            ["station_complex"],
            ["last_row_id"],
            shiftright("last_row_id", _ROW_ID_BLOCK_BITS),
            newest_before=RunningAggregate("max", col("newest_timestamp")),
        )
        delay_hours = (
            greatest(micros_between("newest_timestamp", "newest_before"), lit(0))
            / MICROS_PER_HOUR
        )
        state = with_running_max.groupBy("station_complex").agg(
            F.sum("row_count").alias("row_count"),
            F.max("newest_timestamp").alias("newest_timestamp"),
            F.max("last_row_id").alias("last_row_id"),
            F.sum(
                coalesce("late_rows", (delay_hours > late_after_hours).cast(BIGINT))
            ).alias("late_rows"),
            F.max(coalesce("max_delay_hours", delay_hours)).alias("max_delay_hours"),
        )
        table.replace(state, progress)

    return process_batch


def _replay_feed(
    inputs: Inputs,
    store: Warehouse,
    spec: TableSpec,
    handler: BatchHandler,
    deliveries: int,
) -> DataFrame:
    feed = inputs.table("ridership_feed")
    inbox = Inbox(store.spark, store.stream_folder(spec.short_name), feed.schema)
    inbox.replay_in_order(feed, "row_id", handler, deliveries)
    return store.table(spec).read()


@job
def stream_daily_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    since: TimestampLike = CUTOFF,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update the daily aggregate as raw ridership rows arrive."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    handler = make_daily_totals_handler(store, inputs.stored_stations(), since)
    return _replay_feed(inputs, store, PARTITIONED_DAILY_TABLE, handler, deliveries)


@job
def stream_sliding_borough_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    window_hours: int = 3,
    deliveries: int = 3,
) -> DataFrame:
    """Incrementally update each borough's totals over windows of ``window_hours`` that slide hourly."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    return _replay_feed(
        inputs,
        store,
        BOROUGH_WINDOWS,
        make_borough_totals_handler(store, window_hours),
        deliveries,
    )


@job
def stream_complex_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    late_after_hours: int = 24,
    deliveries: int = 3,
) -> DataFrame:
    """Track each complex's latest event time, and count rows that arrive more than ``late_after_hours`` behind it."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    return _replay_feed(
        inputs,
        store,
        COMPLEX_FRESHNESS,
        make_freshness_handler(store, late_after_hours),
        deliveries,
    )
