"""Write raw batches to keyed tables: validate, quarantine, deduplicate by key, commit.

The four write modes differ in how they treat existing rows. All are idempotent for both the table
and its quarantine table, and all validate each row only once: invalid rows stay in the same
DataFrame as the valid rows until those are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, md5, struct, to_json, xxhash64

from faregate.datasets import TEXT, TableSpec, build_schema
from faregate.operators.conform import VALIDATION_ERRORS_TYPE, QUARANTINED, RawBatch
from faregate.operators.day_tasks import DayPartitioner
from faregate.operators.keys import (
    first_per_key,
    last_per_key,
    merge_by_key,
    exclude_existing_keys,
)
from faregate.operators.rollups import count_rows_per_day
from faregate.session import run_concurrently, stage, temporary_staging
from faregate.sinks.warehouse import PendingWrite, SourceProgress, Table, Warehouse

QUARANTINE_SCHEMA = build_schema(record=TEXT, problems=VALIDATION_ERRORS_TYPE)

# Maximum batch size for which the keys are broadcast as 8-byte hashes.
SMALL_BATCH_ROWS = 100_000


class InvalidRowError(ValueError):
    """Raised when a batch that must be fully valid contains an invalid row."""


def reload(table: Table, batch: RawBatch) -> None:
    """Overwrite the table with the first valid row for each key."""
    _commit(
        table,
        batch,
        _deduplicate_batch(table, batch, _build_day_partitioner(table, batch)),
        table.replace,
        afresh=True,
    )


def reload_days(table: Table, batch: RawBatch, start: date, end: date) -> None:
    """Overwrite the day partitions in ``[start, end)``. Other days are neither read nor quarantined."""
    days = {start + timedelta(days=offset) for offset in range((end - start).days)}
    filtered_batch = batch.only_between(start, end)
    rows = _deduplicate_batch(
        table, filtered_batch, _build_day_partitioner(table, filtered_batch)
    )
    _commit(table, batch, rows, partial(table.replace_days, days=days))


def insert_new(
    table: Table, batch: RawBatch, progress: SourceProgress | None = None
) -> None:
    """Insert the first valid row for each new key. Existing rows are never updated."""
    if table.has_absorbed(progress):
        quarantine(table.warehouse, batch, progress)
        return
    _commit(
        table,
        batch,
        _select_new_rows(table, batch),
        partial(table.append, progress=progress),
        progress,
    )


def _select_new_rows(table: Table, batch: RawBatch) -> DataFrame:
    """Deduplicate the batch and exclude keys that already exist in the table.

    Where possible, the lookup is pruned to the batch's days and, for a small batch, to matching key hashes.
    """
    key = table.spec.key
    partitioner = _build_day_partitioner(table, batch)
    if partitioner is None:
        return exclude_existing_keys(
            _deduplicate_batch(table, batch, partitioner), table.read(), key
        )
    if not table.days():
        stored = table.read()
    elif partitioner.row_count <= SMALL_BATCH_ROWS:
        stored = _split_by_keys(table.read(partitioner.sizes), batch.keys(), key)[0]
    else:
        stored = table.read(partitioner.sizes)
        partitioner = partitioner.with_room_for(stored)
    return exclude_existing_keys(
        _deduplicate_batch(table, batch, partitioner),
        partitioner.deal(stored.select(*key)),
        partitioner.dealt_key,
    )


def _split_by_keys(
    stored: DataFrame, small_batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those whose key hash is in the batch and the rest, without a shuffle."""
    key_hashes = broadcast(small_batch.select(xxhash64(*key).alias("_hash")))
    join_condition = xxhash64(*key) == col("_hash")
    return stored.join(key_hashes, join_condition, "left_semi"), stored.join(
        key_hashes, join_condition, "left_anti"
    )


def upsert(
    table: Table,
    batch: RawBatch,
    progress: SourceProgress | None = None,
    *,
    version: str | None = None,
    insert_only: tuple[str, ...] = (),
) -> None:
    """Upsert the latest valid row for each key; see :func:`merge_by_key` for the rules and options.

    If the table is partitioned by day, only the affected partitions are rewritten.
    """
    if table.has_absorbed(progress):
        quarantine(table.warehouse, batch, progress)
        return
    table = table.with_stored_columns()
    spec = table.spec

    def merge_changes(
        stored: DataFrame, changes: DataFrame, change_count: int
    ) -> DataFrame:
        merge = partial(
            merge_by_key,
            changes=changes,
            key=spec.key,
            version=version,
            insert_only=insert_only,
        )
        if change_count > SMALL_BATCH_ROWS:
            return merge(stored)
        matched_rows, unmatched_rows = _split_by_keys(stored, changes, spec.key)
        return merge(matched_rows).unionByName(unmatched_rows)

    def write_changes(changes: DataFrame) -> None:
        if spec.time_column:
            counts_by_day = count_rows_per_day(changes, spec.time_column)
            table.replace_days(
                merge_changes(
                    table.read(counts_by_day), changes, sum(counts_by_day.values())
                ),
                counts_by_day,
                progress,
            )
        else:
            table.replace(
                merge_changes(table.read(), changes, changes.count()), progress
            )

    with temporary_staging(table.spark):
        latest_rows = stage(
            last_per_key(_validate_batch(table, batch), spec.key, batch.arrival),
            "changes",
        )
        run_concurrently(
            table.spark,
            lambda: quarantine(table.warehouse, batch, progress, checked=latest_rows),
            lambda: write_changes(
                latest_rows.where(col(QUARANTINED).isNull()).drop(QUARANTINED)
            ),
        )


def require_valid(batch: RawBatch) -> RawBatch:
    """Return the batch, or reject all of it with :class:`InvalidRowError` if any row would be quarantined."""
    invalid_row = _build_quarantine_rows(batch).first()
    if invalid_row:
        error_summary = ", ".join(
            f"{error.reason} in {error.field_name}" for error in invalid_row.problems
        )
        raise InvalidRowError(
            f"{batch.dataset.table.name} refuses {invalid_row.record}: {error_summary}"
        )
    return batch


def get_quarantine_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the quarantine table for ``spec``, which holds each rejected ``record`` as JSON with its ``problems``."""
    return warehouse.table(
        TableSpec(f"quarantine.{spec.short_name}", QUARANTINE_SCHEMA)
    )


def quarantine(
    warehouse: Warehouse,
    batch: RawBatch,
    progress: SourceProgress | None = None,
    *,
    afresh: bool = False,
    checked: DataFrame | None = None,
) -> None:
    """Write a batch's invalid rows and unparseable payloads to the quarantine table, overwriting it if ``afresh``.

    Passing validated rows as ``checked`` avoids another scan of the batch; see :meth:`RawBatch.rejected`.
    """
    table = warehouse.table(
        get_quarantine_table(warehouse, batch.dataset.table).spec.with_bookkeeping(
            digest=TEXT
        )
    )
    # The digest lets a rerun skip already quarantined rows without reading the stored records.
    rows = _build_quarantine_rows(batch, checked).withColumn("digest", md5("record"))
    if afresh:
        table.replace(rows)
    elif progress is None:
        table.append(exclude_existing_keys(rows, table.read(), ["digest"]))
    elif not table.has_absorbed(progress):
        table.append(rows, progress)


def _build_quarantine_rows(
    batch: RawBatch, checked: DataFrame | None = None
) -> DataFrame:
    def serialize(rows: DataFrame) -> DataFrame:
        record = struct(*(name for name in rows.columns if name != "problems"))
        return rows.select(to_json(record).alias("record"), "problems")

    # Rebalance to avoid small files, since each input split has only a few rejected rows.
    rows = (
        serialize(batch.rejected()).hint("rebalance")
        if checked is None
        else serialize(batch.rejected(checked))
    )
    return (
        rows
        if batch.unreadable is None
        else rows.unionByName(serialize(batch.unreadable).hint("rebalance"))
    )


def _commit(
    table: Table,
    batch: RawBatch,
    rows: DataFrame,
    commit: Callable[[PendingWrite], None],
    progress: SourceProgress | None = None,
    *,
    afresh: bool = False,
) -> None:
    """Write validated rows in a single job, then commit the valid rows and quarantine the invalid ones."""
    pending_write = table.draft(rows)
    run_concurrently(
        table.spark,
        lambda: quarantine(
            table.warehouse,
            batch,
            progress,
            afresh=afresh,
            checked=table.read_set_aside(pending_write),
        ),
        lambda: commit(pending_write),
    )


def _validate_batch(table: Table, batch: RawBatch) -> DataFrame:
    return batch.checked({*table.spec.schema.names, *batch.arrival})


def _build_day_partitioner(table: Table, batch: RawBatch) -> DayPartitioner | None:
    """Return a partitioner if the table and batch share a key that includes the time column, otherwise None."""
    spec = table.spec
    can_partition_by_day = (
        spec.time_column in spec.key and spec.key == batch.dataset.key
    )
    return (
        DayPartitioner.of(batch.keys(with_undated=True), spec.time_column)
        if can_partition_by_day
        else None
    )


def _deduplicate_batch(
    table: Table, batch: RawBatch, partitioner: DayPartitioner | None
) -> DataFrame:
    rows = _validate_batch(table, batch)
    # Repartitioning sends all rows for a key to one task, so deduplicate skewed keys first.
    if partitioner is None or partitioner.crowded:
        rows = first_per_key(rows, table.spec.key, batch.arrival)
    if partitioner is not None:
        rows = first_per_key(
            partitioner.deal(rows), partitioner.dealt_key, batch.arrival
        )
    return rows.drop(
        *(name for name in batch.arrival if name not in table.spec.schema.names)
    )
