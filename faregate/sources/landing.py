"""Fetch pages for many pulls in parallel, land every response, and checkpoint each pull's progress.

A remote dataset changes between requests, and Spark rereads a source for every action. Loads
therefore read from landed responses, which also preserve bad pages for debugging.

Pages are fetched in batches, one page at a time per task. Each batch commits its responses and then
its offsets, so a committed page is never refetched after an executor loss or a restart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from faregate.datasets import BIGINT, INT, TEXT, TableSpec, build_schema
from faregate.functions.measures import null_to_zero
from faregate.operators.keys import last_per_key, exclude_existing_keys
from faregate.operators.ordering import SortKey, number_rows
from faregate.session import ship_code_with_tasks, temporary_staging
from faregate.sinks.warehouse import SourceProgress, Warehouse
from faregate.sources.endpoint import Endpoint, ScanFailedError
from faregate.sources.pages import RESPONSE_SCHEMA
from faregate.sources.paging import Paging
from faregate.sources.pulls import PULL_SCHEMA, exceeds_page_limit

PARAMS = MapType(TEXT, TEXT)

# Lets server operators trace each request in their logs to its pull.
PULL_HEADER = "X-Pull-Id"

# Parquet's defaults suit small values, but a response body can be several megabytes. By default the writer
# buffers 100 rows before checking their size, the reader loads thousands of rows from a row group at once,
# and each row group's min/max body statistics stay in memory until the file is closed.
BODY_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2**20),
    "parquet.block.row.count.limit": "64",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.column.statistics.enabled#body": "false",
    "parquet.enable.dictionary#body": "false",
}

LANDED_PULLS = TableSpec("landing.pulls", PULL_SCHEMA, key=("pull_id",))
LANDED_RESPONSES = TableSpec(
    "landing.responses",
    RESPONSE_SCHEMA,
    key=("fetch_id",),
    write_options=BODY_WRITE_OPTIONS,
).with_columns(resource=TEXT, record_count=INT)

# A pull's first run begins at its start offset; each later run resumes where the previous one failed.
# `turn` is a sequence number across all runs. `outcome` is null while a run is in progress.
PULL_RUNS = TableSpec(
    "landing.pull_runs",
    build_schema(
        turn=BIGINT,
        pull_id=BIGINT,
        run=INT,
        resource=TEXT,
        page_size=INT,
        max_pages=INT,
        params=PARAMS,
    ),
    key=("turn",),
).with_columns(next_offset=BIGINT, page_count=BIGINT, outcome=TEXT)

# A fetch id packs the run's sequence number, page index and attempt. These are the bit widths of the last two.
_PAGE_BITS, _ATTEMPT_BITS = 28, 4

# Minimum pages per partition in each batch, unless the caller sets `lane_pages`.
_MIN_PAGES_PER_PARTITION = 16

# Every batch rewrites the whole runs table, so by default it covers this fraction of the runs, with this minimum.
_WAVE_SHARE, _LEAST_WAVE_PULLS = 0.25, 1_000


def turn_of_fetch() -> Column:
    """Extract the run's sequence number (``turn``) from ``fetch_id``."""
    return shiftright("fetch_id", _PAGE_BITS + _ATTEMPT_BITS).alias("turn")


@dataclass(frozen=True)
class LandingIngestor:
    """Runs pulls against an API and stores the results in a warehouse's ``landing`` tables.

    ``resource_ids`` maps each ``resource`` to its API id. A dataset's size is unknown, so each pull is
    split into ``lanes`` partitions of interleaved pages, each ending at its first page without records.
    A batch fetches ``lane_pages`` pages per partition for up to ``wave_pulls`` pulls, with at most
    ``max_connections`` concurrent requests.

    If ``lane_pages`` is unset, a batch fetches as many pages as the run has read so far, so long pulls need
    few batches. If ``wave_pulls`` is unset, a batch covers a quarter of all runs, so adding pulls increases
    the batch size rather than the batch count.

    Fetch ids are ordered by run and offset rather than by response arrival, so downstream deduplication
    is deterministic.
    """

    warehouse: Warehouse
    endpoint: Endpoint
    resource_ids: Mapping[str, str]
    lanes: int = 4
    lane_pages: int | None = None
    wave_pulls: int | None = None
    max_connections: int | None = None

    def __post_init__(self) -> None:
        if self.endpoint.retries >= 2**_ATTEMPT_BITS:
            raise ValueError(
                f"A request can be retried {2**_ATTEMPT_BITS - 1} times at most"
            )

    def carry_out(self, pulls: DataFrame, max_runs: int | None = None) -> DataFrame:
        """Start new pulls, resume failed and interrupted ones, and return the latest run of each.

        An optional ``params`` map column holds a pull's query parameters, such as ``$where`` and
        ``$order``. A pull with an unknown resource or invalid pagination fails without sending a request.
        A pull that has failed ``max_runs`` times is not retried.
        """
        with temporary_staging(self.warehouse.spark):
            self._begin_runs(pulls, max_runs)
        while self._land_wave():
            pass
        return self._latest_runs().join(pulls, "pull_id", "left_semi")

    def runs(self) -> DataFrame:
        """Return all runs with their ``outcome``, ``next_offset`` and ``page_count``."""
        return self.warehouse.table(PULL_RUNS).read()

    def visited(self, runs: DataFrame, min_run_seq: int = 0) -> DataFrame:
        """Return each run's responses up to and including the page it stopped at, excluding pages fetched beyond it."""
        responses = (
            self.warehouse.table(LANDED_RESPONSES).read().select(*RESPONSE_SCHEMA.names)
        )
        recent_responses = responses.where(
            col("fetch_id") >= min_run_seq << (_PAGE_BITS + _ATTEMPT_BITS)
        )
        join_condition = (turn_of_fetch() == col("turn")) & (
            col("page_offset") <= col("next_offset")
        )
        return recent_responses.join(
            runs.select("turn", "next_offset"), join_condition, "left_semi"
        )

    def _latest_runs(self) -> DataFrame:
        return last_per_key(self.runs().drop("params"), ["pull_id"], ["run"])

    def _begin_runs(self, pulls: DataFrame, max_runs: int | None) -> None:
        pulls_table = self.warehouse.table(LANDED_PULLS)
        pulls_table.append(
            exclude_existing_keys(
                pulls.select(*PULL_SCHEMA.names), pulls_table.read(), ["pull_id"]
            )
        )

        can_retry = (col("outcome") == "failed") & (
            lit(True) if max_runs is None else col("run") < max_runs
        )
        pending_pulls = (
            pulls.join(
                self._latest_runs().select("pull_id", "run", "outcome", "next_offset"),
                "pull_id",
                "left",
            )
            .where(col("run").isNull() | can_retry)
            .withColumns(
                {
                    "run": null_to_zero("run") + 1,
                    "next_offset": coalesce("next_offset", "start_offset"),
                }
            )
        )
        is_valid = col("resource").isin(*self.resource_ids) & (col("next_offset") >= 0)
        outcome = (
            when(col("page_size") < 1, "failed")
            .when(exceeds_page_limit(col("next_offset")), "capped")
            .when(~is_valid, "failed")
        )
        new_runs = number_rows(pending_pulls, [SortKey(col("pull_id"))]).withColumns(
            {
                "turn": col("seq") + self.runs().count(),
                "params": (
                    col("params")
                    if "params" in pulls.columns
                    else lit(None).cast(PARAMS)
                ),
                "page_count": lit(0).cast(BIGINT),
                "outcome": outcome,
            }
        )
        self.warehouse.table(PULL_RUNS).append(new_runs.select(*PULL_RUNS.schema.names))

    def _land_wave(self) -> bool:
        """Fetch and commit one batch of pages. Return False if no run is in progress."""
        runs = self.warehouse.table(PULL_RUNS)
        responses = self.warehouse.table(LANDED_RESPONSES)
        is_active = col("outcome").isNull()
        start_seq, run_count = (
            runs.read().agg(F.min(when(is_active, col("turn"))), count("*")).first()
        )
        if start_seq is None:
            return False
        progress = SourceProgress("waves", (runs.position_of("waves") or 0) + 1)
        if not responses.has_absorbed(progress):
            end_seq = start_seq + (
                self.wave_pulls
                or max(_LEAST_WAVE_PULLS, math.ceil(run_count * _WAVE_SHARE))
            )
            responses.append(
                self._fetch(runs.read().where(is_active & (col("turn") < end_seq))),
                progress,
            )
        runs.replace(
            _advance_runs(runs.read(), responses.read_last_written()), progress
        )
        return True

    def _fetch(self, runs: DataFrame) -> DataFrame:
        endpoint = self.endpoint
        resource_ids = self.resource_ids
        partitions_per_run = self.lanes
        pages_per_partition = self.lane_pages
        arrow_schema = to_arrow_schema(LANDED_RESPONSES.schema)

        def fetch_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for run in chain.from_iterable(batch.to_pylist() for batch in batches):
                offsets = Paging(
                    run["page_size"], run["next_offset"], run["max_pages"]
                ).offsets(run["lane"], partitions_per_run)
                page_limit = pages_per_partition or max(
                    _MIN_PAGES_PER_PARTITION, run["page_count"] // partitions_per_run
                )
                for row in _fetch_responses(
                    endpoint,
                    resource_ids[run["resource"]],
                    run,
                    islice(offsets, page_limit),
                ):
                    yield pa.RecordBatch.from_pylist([row], arrow_schema)

        # Number the partitions of all runs consecutively to distribute them evenly across tasks.
        partition_id = pmod(
            col("turn") * partitions_per_run + col("lane"), lit(2**31 - 1)
        ).cast("int")
        num_tasks = (
            self.max_connections or self.warehouse.spark.sparkContext.defaultParallelism
        )
        run_partitions = runs.withColumn(
            "lane", explode(lit(list(range(partitions_per_run))))
        ).repartitionById(num_tasks, partition_id)
        ship_code_with_tasks()
        return run_partitions.sortWithinPartitions("turn", "lane").mapInArrow(
            fetch_partitions, LANDED_RESPONSES.schema
        )


def _fetch_responses(
    endpoint: Endpoint, resource_id: str, run: dict, offsets: Iterator[int]
) -> Iterator[dict]:
    pull_endpoint = replace(
        endpoint, headers={**endpoint.headers, PULL_HEADER: str(run["pull_id"])}
    )
    pages = pull_endpoint.fetch_pages(
        resource_id, offsets, run["page_size"], dict(run["params"] or ())
    )
    for response in chain.from_iterable(pages):
        page_index = (
            run["page_count"]
            + (response.offset - run["next_offset"]) // run["page_size"]
        )
        yield {
            "fetch_id": (run["turn"] << _PAGE_BITS | page_index) << _ATTEMPT_BITS
            | response.attempt,
            "pull_id": run["pull_id"],
            "page_offset": response.offset,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "http_status": response.status,
            "body": response.body,
            "resource": run["resource"],
            "record_count": None if response.records is None else len(response.records),
        }


def _advance_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Advance each run to its first empty or failed page in ``responses``, or otherwise past its last page."""
    pages = responses.groupBy(turn_of_fetch(), "page_offset").agg(
        F.max("record_count").alias("record_count")
    )
    run_progress = pages.groupBy("turn").agg(
        F.min(
            when(
                null_to_zero("record_count") == 0, struct("page_offset", "record_count")
            )
        ).alias("stop"),
        F.max("page_offset").alias("last_offset"),
    )
    next_offset = coalesce(
        "stop.page_offset", col("last_offset") + col("page_size"), "next_offset"
    )
    new_page_count = call_function(
        "div", next_offset - col("next_offset"), greatest("page_size", lit(1))
    )
    outcome = (
        when(col("outcome").isNotNull(), col("outcome"))
        .when(col("stop.record_count") == 0, "complete")
        .when(col("stop").isNotNull(), "failed")
        .when(exceeds_page_limit(next_offset), "capped")
    )
    updates = {
        "next_offset": next_offset,
        "page_count": col("page_count") + new_page_count,
        "outcome": outcome,
    }
    return (
        runs.join(run_progress, "turn", "left")
        .withColumns(updates)
        .select(*runs.columns)
    )


def require_success(runs: DataFrame, hint: str = "") -> None:
    """Raise :class:`ScanFailedError` if any run failed, reporting one failed pull and its resume offset."""
    if failed_run := runs.where(col("outcome") == "failed").first():
        message = f"Pull {failed_run.pull_id} of {failed_run.resource} failed at offset {failed_run.next_offset}."
        raise ScanFailedError(f"{message} {hint}".strip())
