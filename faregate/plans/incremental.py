"""Incrementally refresh the daily aggregate by recomputing only the days whose sources have changed."""

from __future__ import annotations

import json
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faregate.datasets import PARTITIONED_DAILY_TABLE, REVISED_RIDERSHIP_TABLE
from faregate.files import Folder
from faregate.functions.measures import checksum_agg
from faregate.functions.wallclock import to_date
from faregate.jobs import job
from faregate.operators.keys import merge_by_key
from faregate.operators.rollups import complex_flags, daily_ridership_by_flags
from faregate.sinks import keyed
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import Inputs

# The latest corrected count for each key, accumulated across all runs.
CORRECTIONS = REVISED_RIDERSHIP_TABLE.private_copy(
    "stream_state.corrected_counts", "ridership", "revision_id"
)

_COLUMNS_READ = (*CORRECTIONS.key, "ridership")


@job
def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Apply corrected counts to the daily aggregate, recomputing only the affected days.

    The result equals a full refresh over the stored rows with the corrections of this and all earlier
    runs. Days whose stored rows or station flags have changed since the last run (all days on the first
    run) are refreshed beforehand. ``refreshed`` marks the days with valid corrections in this run.
    """
    inputs = Inputs(spark, data_dir)
    aggregate = _DailyAggregate(inputs, Warehouse(spark, warehouse))
    aggregate.refresh_changed_days()
    keyed.upsert(
        aggregate.corrections, inputs.ridership_revisions(), version="revision_id"
    )
    corrected_days = aggregate.refresh_changed_days()
    return aggregate.table.read().withColumn(
        "refreshed", to_date("transit_date").isin(*corrected_days)
    )


class _DailyAggregate:
    """The stored aggregate and a manifest of the source versions used to compute each day.

    Each manifest is tied to one commit. If another job rewrites the table, none matches and all days are stale.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        self.table = warehouse.table(PARTITIONED_DAILY_TABLE)
        self.corrections = warehouse.table(CORRECTIONS)
        self._inputs = inputs
        self._notes = Folder(warehouse.spark, f"{self.table.path}/_sources")
        self._flags = complex_flags(inputs.stored_stations())
        self._flags_version = self._flags.agg(
            checksum_agg(*self._flags.columns)
        ).first()[0]
        self._stored_versions = inputs.ridership_versions(*_COLUMNS_READ)

    def refresh_changed_days(self) -> set[date]:
        stored = self._stored_versions
        corrected = self.corrections.day_versions()
        manifest = {
            str(day): [self._flags_version, stored.get(day), corrected.get(day)]
            for day in stored | corrected
        }
        if self._notes.has(self._note_name):
            old_manifest = json.loads(self._notes.read(self._note_name))
            stale_days = {
                date.fromisoformat(day)
                for day in manifest | old_manifest
                if manifest.get(day) != old_manifest.get(day)
            }
            if not stale_days:
                return stale_days
            self.table.replace_days(self._computed(stale_days), stale_days)
        else:
            stale_days = set(stored | corrected)
            self.table.replace(self._computed(None))
        self._notes.create(self._note_name, json.dumps(manifest))
        return stale_days

    @property
    def _note_name(self) -> str:
        return f"{self.table.last_commit.number}.json"

    def _computed(self, days: Collection[date] | None) -> DataFrame:
        stored = self._inputs.stored_ridership(days).select(*_COLUMNS_READ)
        return daily_ridership_by_flags(
            merge_by_key(stored, self.corrections.read(days), CORRECTIONS.key),
            self._flags,
        )
