"""Parquet tables with atomic commits, published as catalog views.

Each write goes to a new folder. Only after it succeeds is a small commit file added, listing the
table's active folders, and the table's view updated. As a result, a failed write leaves the table
unchanged, a job can read the table it is overwriting, and a DataFrame keeps reading the snapshot
it was created from. Files are never deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType

from faregate.datasets import TEXT, TableSpec, build_schema
from faregate.files import Folder
from faregate.functions.wallclock import to_date
from faregate.operators.conform import QUARANTINED, align_to_schema
from faregate.operators.day_tasks import TASK_COLUMN
from faregate.session import new_work_folder, create_inline_frame

DAY_PARTITION = "transit_day"

# An append that leaves a day with more folders than this triggers compaction of the small ones.
FOLDERS_PER_DAY = 8

# Replacing a view takes two catalog operations, which concurrent loads must not interleave.
_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class SourceProgress:
    """A source's checkpoint: an increasing position such as an offset or a micro-batch id."""

    source: str
    position: int


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its active ``folders``, those newly ``written``, and each source's position.

    ``bookkeeping`` maps every metadata column in the active folders to its type, regardless of which job wrote it.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    bookkeeping: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PendingWrite:
    """An uncommitted write: its data ``folders`` and the ``set_aside`` folders of invalid rows, which are never committed."""

    folders: list[str]
    set_aside: list[str]


class Warehouse:
    """A collection of tables under one root folder, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_work_folder(spark, "warehouse")).uri

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def stream_folder(self, name: str) -> str:
        """Return the folder for the named stream's landed files and checkpoints."""
        return f"{self.root}/streams/{name}"

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a full refresh of the named table and read it back."""
        table = self.table(TableSpec(name, rows.schema))
        table.replace(rows)
        return table.read()


class Table:
    """A warehouse table.

    Every write takes an optional ``progress`` checkpoint. It is committed atomically with the rows, so
    a restarted job can call :meth:`has_absorbed` to skip batches it has already applied.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.path = f"{warehouse.root}/{spec.namespace}/{spec.short_name}"
        self._commits = Folder(self.spark, f"{self.path}/_commits")
        self._last_seen = Commit()

    @property
    def last_commit(self) -> Commit:
        """The latest commit, found by exponential search to avoid listing the whole commit log."""
        number, step = self._last_seen.number, 1
        while step:
            found = self._commits.has(_commit_file_name(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number != self._last_seen.number:
            self._last_seen = Commit(
                **json.loads(self._commits.read(_commit_file_name(number)))
            )
        return self._last_seen

    @property
    def exists(self) -> bool:
        return self.last_commit.number > 0

    def with_stored_columns(self) -> Table:
        """Return the table with other jobs' metadata columns added to its schema, so rewrites preserve them."""
        stored_types = self.last_commit.bookkeeping
        extra_columns = {
            name: DataType.fromDDL(ddl)
            for name, ddl in stored_types.items()
            if name not in self.spec.schema.names
        }
        return (
            self.warehouse.table(self.spec.with_bookkeeping(**extra_columns))
            if extra_columns
            else self
        )

    def days(self) -> set[date]:
        """Return the days that have a partition."""
        return set(self.day_versions())

    def day_versions(self) -> dict[date, str]:
        """Map each day partition to a version string that changes whenever its rows do."""
        partitions = (
            folders for folders in self._folders_by_day() if DAY_PARTITION in folders[0]
        )
        return {self._day_of(folders[0]): " ".join(folders) for folders in partitions}

    def position_of(self, source: str) -> int | None:
        return self.last_commit.positions.get(source)

    def has_absorbed(self, progress: SourceProgress | None) -> bool:
        committed_position = self.position_of(progress.source) if progress else None
        return (
            committed_position is not None and committed_position >= progress.position
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days``. Files in other partitions are not listed."""
        folders = self.last_commit.folders
        return self._scan(
            folders if days is None else [f for f in folders if self._day_of(f) in days]
        )

    def read_last_written(self) -> DataFrame:
        """Read the rows stored by the latest write."""
        return self._scan(self.last_commit.written)

    def draft(self, rows: DataFrame) -> PendingWrite:
        """Write rows without committing them. Rows with a non-null ``QUARANTINED`` value go to a separate folder.

        Rows that :class:`DayPartitioner` has already partitioned by day are written without another shuffle.
        """
        load_id = f"v{uuid.uuid4().hex[:16]}"
        time_column = self.spec.time_column
        is_prepartitioned = TASK_COLUMN in rows.columns
        rows = rows.drop(TASK_COLUMN)
        if QUARANTINED in rows.columns:
            rows = align_to_schema(
                rows, self.spec.with_columns(**{QUARANTINED: TEXT}).schema
            )
            rows = rows.withColumn(
                "load",
                when(col(QUARANTINED).isNull(), load_id).otherwise(f"{load_id}-aside"),
            )
            output_path = self.path
            partition_columns = ["load"]
        else:
            rows = align_to_schema(rows, self.spec.schema)
            output_path = f"{self.path}/load={load_id}"
            partition_columns = []
        if time_column:
            rows = rows.withColumn(DAY_PARTITION, to_date(time_column))
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            rows = rows if is_prepartitioned else rows.hint("rebalance", DAY_PARTITION)
            partition_columns.append(DAY_PARTITION)
        rows.write.mode("append").options(**self.spec.write_options).partitionBy(
            *partition_columns
        ).parquet(output_path)

        root = Folder(self.spark, self.path)
        load_folder = f"load={load_id}"
        quarantine_folder = f"load={load_id}-aside"
        days = root.names(f"{load_folder}/{DAY_PARTITION}=*")
        folders = (
            [f"{load_folder}/{day}" for day in days]
            if time_column
            else root.names(load_folder)
        )
        return PendingWrite(folders, root.names(quarantine_folder))

    def read_set_aside(self, pending_write: PendingWrite) -> DataFrame:
        schema = build_schema(**{QUARANTINED: TEXT})
        if not pending_write.set_aside:
            return create_inline_frame(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in pending_write.set_aside)
        )

    def create_if_absent(self, rows: DataFrame | None = None) -> None:
        """Create the table, empty or from ``rows``. If it already exists, only publish its view."""
        if self.exists:
            self.publish()
        elif rows is None:
            self.truncate()
        else:
            self.replace(rows)

    def truncate(self) -> None:
        """Empty the table, creating it if needed, and reset its checkpoints."""
        self._commit(Commit(self.last_commit.number + 1))

    def replace(
        self, rows: DataFrame | PendingWrite, progress: SourceProgress | None = None
    ) -> None:
        """Overwrite the table with ``rows`` and discard previous checkpoints."""
        self._advance(Commit(self.last_commit.number), [], self._write(rows), progress)

    def append(
        self, rows: DataFrame | PendingWrite, progress: SourceProgress | None = None
    ) -> None:
        base = self.last_commit
        self._advance(base, base.folders, self._write(rows), progress)
        self._merge(
            self._small(folders)
            for folders in self._folders_by_day()
            if len(folders) > FOLDERS_PER_DAY
        )

    def replace_days(
        self,
        rows: DataFrame | PendingWrite,
        days: Collection[date],
        progress: SourceProgress | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, leaving other partitions unchanged."""
        base = self.last_commit
        new_folders = self._write(rows)
        unexpected_days = [
            str(day) for day in map(self._day_of, new_folders) if day not in days
        ]
        if unexpected_days:
            raise ValueError(
                f"Rows fall outside the days being replaced: {', '.join(unexpected_days)}"
            )
        self._advance(
            base,
            [f for f in base.folders if self._day_of(f) not in days],
            new_folders,
            progress,
        )

    def compact(self) -> None:
        """Compact appended folders into one per day without changing the table's rows."""
        self._merge(self._folders_by_day())

    def publish(self) -> None:
        """Create or replace the table's catalog view over its active folders."""
        spec = self.spec
        columns = {
            c.name: c.dataType.simpleString()
            for c in spec.schema
            if c.name not in spec.bookkeeping
        }
        if not columns:
            return
        query = self._view_query(
            columns | ({DAY_PARTITION: "date"} if spec.time_column else {})
        )
        location = _to_sql_literal(f"{self.warehouse.root}/{spec.namespace}")
        with _catalog_lock:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {spec.namespace} LOCATION {location}"
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {spec.name} AS {query}")

    def _view_query(self, columns: dict[str, str]) -> str:
        folders = self.last_commit.folders
        if not folders:
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
            return f"SELECT {null_columns} LIMIT 0"
        select_list = ", ".join(f"`{name}`" for name in columns)
        path_glob = f"{self.path}/{{{','.join(folders)}}}"
        return f"SELECT {select_list} FROM parquet.`{path_glob}` WITH ('basePath' = {_to_sql_literal(self.path)})"

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self.spec.schema
        if not folders:
            return create_inline_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, rows: DataFrame | PendingWrite) -> list[str]:
        return (rows if isinstance(rows, PendingWrite) else self.draft(rows)).folders

    def _advance(
        self,
        base: Commit,
        retained_folders: list[str],
        new_folders: list[str],
        progress: SourceProgress | None,
    ) -> None:
        positions = base.positions | (
            {progress.source: progress.position} if progress else {}
        )
        metadata_types = {
            name: self.spec.schema[name].dataType.simpleString()
            for name in self.spec.bookkeeping
        }
        self._commit(
            Commit(
                base.number + 1,
                retained_folders + new_folders,
                new_folders,
                positions,
                base.bookkeeping | metadata_types,
            )
        )

    def _folders_by_day(self) -> list[list[str]]:
        """Group the active folders by day partition. An unpartitioned table has a single group."""
        by_day = defaultdict(list)
        for folder in self.last_commit.folders:
            by_day[folder.partition("/")[2]].append(folder)
        return list(by_day.values())

    def _small(self, folders: list[str]) -> list[str]:
        """Select the folders to compact.

        To limit write amplification, the largest are skipped while they exceed all smaller ones combined.
        """
        folders_by_size = sorted(
            (Folder(self.spark, f"{self.path}/{folder}").size(), folder)
            for folder in folders
        )
        while len(folders_by_size) > 2 and folders_by_size[-1][0] > sum(
            size for size, _ in folders_by_size[:-1]
        ):
            folders_by_size.pop()
        return [folder for _, folder in folders_by_size]

    def _merge(self, groups: Iterable[list[str]]) -> None:
        to_compact = {
            folder for folders in groups if len(folders) > 1 for folder in folders
        }
        if to_compact:
            base = self.last_commit
            table = self.with_stored_columns()
            folders = [f for f in base.folders if f not in to_compact] + table._write(
                table._scan(sorted(to_compact))
            )
            self._commit(replace(base, number=base.number + 1, folders=folders))

    def _commit(self, commit: Commit) -> None:
        self._commits.create(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        self._last_seen = commit
        self.publish()

    def _day_of(self, folder: str) -> date:
        if DAY_PARTITION not in folder:
            raise ValueError(f"{self.spec.name} is not laid out by day")
        return date.fromisoformat(folder.rpartition("=")[2])


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
