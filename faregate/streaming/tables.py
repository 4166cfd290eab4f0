"""Streaming jobs that maintain the keyed tables and the flags aggregated from them.

The target table serves as the stream's state. A watermark would drop late rows and evict old keys,
whereas a table partitioned by day retains all keys and lets a batch read only the affected partitions.
Each table records the last batch id in the commit that applies the batch, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from faregate.datasets import (
    BIGINT,
    CUTOFF,
    BOOLEAN,
    REVISED_RIDERSHIP_TABLE,
    REVISED_STATION_TABLE,
    RIDERSHIP,
    RIDERSHIP_REVISIONS,
    RIDERSHIP_TABLE,
    STATION_REVISIONS,
    TEXT,
    TableSpec,
    build_schema,
)
from faregate.functions.measures import is_true
from faregate.functions.wallclock import TimestampLike
from faregate.jobs import job
from faregate.operators.rollups import complex_flags
from faregate.plans.loads import correct_ridership, correct_stations, with_flat_point
from faregate.sinks import keyed
from faregate.sinks.warehouse import SourceProgress, Warehouse
from faregate.sources.inputs import Inputs, revision_batch
from faregate.sources.pages import (
    PAGE_FILE_OPTIONS,
    RESPONSE_SCHEMA,
    PageRecords,
    PageTransform,
)
from faregate.streaming.inbox import BatchHandler, Inbox

COMPLEX_FLAGS = TableSpec(
    "derived_aggs.complex_flags",
    build_schema(
        station_complex=TEXT,
        historical=BOOLEAN,
        provider_available=BOOLEAN,
        station_count=BIGINT,
        last_revision_id=BIGINT,
    ),
    key=("station_complex",),
)


def make_page_handler(
    warehouse: Warehouse,
    since: TimestampLike = CUTOFF,
    transform: PageTransform | None = None,
) -> BatchHandler:
    """Return a handler that inserts records with new keys. Response batches must arrive in fetch order."""

    def process_batch(responses: DataFrame, progress: SourceProgress) -> None:
        batch = PageRecords(responses, RIDERSHIP, transform).batch().between(since)
        keyed.insert_new(warehouse.table(RIDERSHIP_TABLE), batch, progress)

    return process_batch


def make_ridership_correction_handler(warehouse: Warehouse) -> BatchHandler:
    """Return a handler that upserts ridership corrections. Batches may arrive in any order."""

    def process_batch(revisions: DataFrame, progress: SourceProgress) -> None:
        correct_ridership(
            warehouse, revision_batch(revisions, RIDERSHIP_REVISIONS), progress
        )

    return process_batch


def make_station_correction_handler(warehouse: Warehouse) -> BatchHandler:
    """Return a handler that applies station flag revisions, in any order, and recomputes the complex flags."""

    def process_batch(revisions: DataFrame, progress: SourceProgress) -> None:
        correct_stations(
            warehouse, revision_batch(revisions, STATION_REVISIONS), progress
        )
        _roll_up_flags(warehouse)

    return process_batch


def _roll_up_flags(warehouse: Warehouse) -> None:
    # Recompute from the station table: an OR aggregate cannot be updated incrementally when a service is withdrawn.
    stations = warehouse.table(REVISED_STATION_TABLE).read()
    extra_aggs = count("*").alias("station_count"), F.max("revision_id").alias(
        "last_revision_id"
    )
    warehouse.table(COMPLEX_FLAGS).replace(complex_flags(stations, *extra_aggs))


@job
def stream_page_load(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    since: TimestampLike = CUTOFF,
    deliveries: int = 3,
) -> DataFrame:
    """Ingest ridership pages as their files land. The final table matches the result of a batch load."""
    store = Warehouse(spark, warehouse)
    inbox = Inbox(
        spark,
        store.stream_folder("ridership_pages"),
        RESPONSE_SCHEMA,
        "json",
        PAGE_FILE_OPTIONS,
    )
    responses = Inputs(spark, data_dir).responses("ridership")
    inbox.replay_in_order(
        responses, "fetch_id", make_page_handler(store, since), deliveries
    )
    return with_flat_point(store.table(RIDERSHIP_TABLE).read())


@job
def stream_upsert_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert corrected counts into the ridership table as they arrive, and return the corrected rows."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    table = store.table(REVISED_RIDERSHIP_TABLE)
    table.create_if_absent(inputs.stored_ridership())
    revisions = inputs.table("ridership_revisions")
    inbox = Inbox(spark, store.stream_folder("ridership_revisions"), revisions.schema)
    inbox.replay_newest_first(
        revisions, "revision_id", make_ridership_correction_handler(store), deliveries
    )
    output_columns = (
        *RIDERSHIP.key,
        "station_complex_id",
        "borough",
        "ridership",
        "transfers",
        "revision_id",
    )
    return (
        table.read()
        .where(col("revision_id").isNotNull())
        .select(*output_columns, is_true("inserted").alias("inserted"))
    )


@job
def stream_coverage_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update each complex's flags as station revisions arrive, including service withdrawals."""
    inputs = Inputs(spark, data_dir)
    store = Warehouse(spark, warehouse)
    store.table(REVISED_STATION_TABLE).create_if_absent(inputs.stored_stations())
    _roll_up_flags(store)
    revisions = inputs.table("wifi_revisions")
    inbox = Inbox(spark, store.stream_folder("wifi_revisions"), revisions.schema)
    inbox.replay_newest_first(
        revisions, "revision_id", make_station_correction_handler(store), deliveries
    )
    return store.table(COMPLEX_FLAGS).read()
