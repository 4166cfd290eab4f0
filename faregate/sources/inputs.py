"""Read input tables from a data folder using explicit schemas.

Each table is stored as ``<name>.parquet``, either a file or a folder. The data folder may also be a
warehouse, in which case its keyed tables and landed pages serve as the corresponding inputs.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, map_filter

from faregate.datasets import (
    BIGINT,
    RIDERSHIP,
    RIDERSHIP_REVISIONS,
    RIDERSHIP_TABLE,
    STATION_REVISIONS,
    STATION_TABLE,
    STATIONS,
    TEXT,
    TIMESTAMP,
    DatasetSpec,
    build_schema,
)
from faregate.files import Folder
from faregate.functions.measures import checksum_agg
from faregate.functions.wallclock import to_date
from faregate.operators.conform import RawBatch
from faregate.sinks.warehouse import Table, Warehouse
from faregate.sources.landing import LANDED_PULLS, LANDED_RESPONSES
from faregate.sources.pages import RESPONSE_SCHEMA
from faregate.sources.pulls import PULL_SCHEMA

INPUT_SCHEMAS = {
    "ridership_feed": RIDERSHIP.raw_schema(row_id=BIGINT, created_at=TIMESTAMP),
    "wifi_feed": STATIONS.raw_schema(row_id=BIGINT, created_at=TIMESTAMP),
    "ridership_revisions": RIDERSHIP_REVISIONS.raw_schema(
        revision_id=BIGINT, issued_at=TIMESTAMP
    ),
    "wifi_revisions": STATION_REVISIONS.raw_schema(
        revision_id=BIGINT, issued_at=TIMESTAMP
    ),
    "pulls": PULL_SCHEMA,
    "pull_params": build_schema(pull_id=BIGINT, where_clause=TEXT, order_clause=TEXT),
    "ridership_pages": RESPONSE_SCHEMA,
    "wifi_pages": RESPONSE_SCHEMA,
    "stored_ridership": RIDERSHIP_TABLE.schema,
    "stored_wifi": STATION_TABLE.schema,
}

_WAREHOUSE_TABLES = {
    "pulls": LANDED_PULLS,
    "ridership_pages": LANDED_RESPONSES,
    "wifi_pages": LANDED_RESPONSES,
    "stored_ridership": RIDERSHIP_TABLE,
    "stored_wifi": STATION_TABLE,
}

# Dataset specs keyed by the resource name used in pulls and input tables.
RESOURCES = {"ridership": RIDERSHIP, "wifi": STATIONS}


def feed_batch(rows: DataFrame, dataset: DatasetSpec) -> RawBatch:
    """Build a batch of feed rows, using ``row_id`` as the arrival order."""
    return RawBatch(rows, dataset, arrival=("row_id",), carry=("created_at",))


def revision_batch(rows: DataFrame, dataset: DatasetSpec) -> RawBatch:
    """Build a batch of revisions, where the highest ``revision_id`` is the latest."""
    return RawBatch(rows, dataset, arrival=("revision_id",), carry=("issued_at",))


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        warehouse_table = self._in_warehouse(name)
        if warehouse_table is None:
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))
        if warehouse_table.spec == LANDED_RESPONSES:
            return (
                warehouse_table.read()
                .where(col("resource") == name.removesuffix("_pages"))
                .select(*RESPONSE_SCHEMA.names)
            )
        return warehouse_table.read()

    def responses(self, resource: str) -> DataFrame:
        """Read the landed responses for a resource."""
        return self.table(f"{resource}_pages")

    def pulls_with_params(self) -> DataFrame:
        """Return the pulls with a ``params`` map of their ``$where`` and ``$order`` clauses, if any."""
        clauses = create_map(
            lit("$where"), "where_clause", lit("$order"), "order_clause"
        )
        params = map_filter(clauses, lambda _, clause: clause.isNotNull()).alias(
            "params"
        )
        return (
            self.table("pulls")
            .join(self.table("pull_params"), "pull_id", "left")
            .select(*PULL_SCHEMA.names, params)
        )

    def stored_ridership(self, days: Collection[date] | None = None) -> DataFrame:
        """Read stored ridership, optionally filtered to ``days``. Warehouse reads use partition pruning."""
        if warehouse_table := self._in_warehouse("stored_ridership"):
            return warehouse_table.read(days)
        rows = self.table("stored_ridership")
        return (
            rows
            if days is None
            else rows.where(to_date("transit_timestamp").isin(*days))
        )

    def ridership_versions(self, *columns: str) -> dict[date, str]:
        """Map each stored day to a version string that changes when its values in ``columns`` do.

        Warehouse tables provide this from commit metadata, without a scan.
        """
        if warehouse_table := self._in_warehouse("stored_ridership"):
            return warehouse_table.day_versions()
        return dict(
            self.stored_ridership()
            .groupBy(to_date("transit_timestamp"))
            .agg(checksum_agg(*columns))
            .collect()
        )

    def stored_stations(self) -> DataFrame:
        return self.table("stored_wifi")

    def ridership_feed(self) -> RawBatch:
        return feed_batch(self.table("ridership_feed"), RIDERSHIP)

    def station_feed(self) -> RawBatch:
        return feed_batch(self.table("wifi_feed"), STATIONS)

    def ridership_revisions(self) -> RawBatch:
        return revision_batch(self.table("ridership_revisions"), RIDERSHIP_REVISIONS)

    def station_revisions(self) -> RawBatch:
        return revision_batch(self.table("wifi_revisions"), STATION_REVISIONS)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _in_warehouse(self, name: str) -> Table | None:
        if name not in _WAREHOUSE_TABLES or Folder(self.spark, self.data_dir).has(
            f"{name}.parquet"
        ):
            return None
        table = Warehouse(self.spark, self.data_dir).table(_WAREHOUSE_TABLES[name])
        return table if table.exists else None
