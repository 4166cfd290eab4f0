"""A landing directory read as a checkpointed file stream that can stop and restart at any time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faregate.files import Folder
from faregate.session import run_concurrently, temporary_staging
from faregate.sinks.warehouse import SourceProgress

BatchHandler = Callable[[DataFrame, SourceProgress], None]
"""Processes a micro-batch. After a crash it is called again with the same rows and progress."""

# A file is often read by a single task, so a delivery of a few large files would leave most cores idle.
FILE_ROWS = 100_000


@dataclass(frozen=True)
class Inbox:
    """A file stream over ``<folder>/deliveries/<any name>/``, checkpointed in ``<folder>/progress``."""

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def deliver(self, name: str, df: DataFrame) -> None:
        """Atomically write the rows as one delivery, unless a delivery with that name already exists."""
        if not self._deliveries.has(name):
            self._deliveries.move_in(self._draft(df), name)

    @property
    def _deliveries(self) -> Folder:
        return Folder(self.spark, f"{self.folder}/deliveries")

    def _draft(self, df: DataFrame) -> str:
        temp_path = f"{self.folder}/drafts/{uuid.uuid4().hex}"
        df.write.format(self.file_format).option(
            "maxRecordsPerFile", FILE_ROWS
        ).options(**self.options).save(temp_path)
        return temp_path

    def start(self, handler: BatchHandler, **trigger: object) -> StreamingQuery:
        """Start the stream from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch ids are scoped to a query id, which has the same lifetime as the checkpoint.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_staging(self.spark):
                handler(
                    batch_df,
                    SourceProgress(f"stream {query_id or self.folder}", batch_id),
                )

        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(self.schema)
            .options(**self.options)
        )
        return (
            reader.load(f"{self.folder}/deliveries/*")
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, handler: BatchHandler) -> None:
        """Process the files that have landed since the last run, then stop."""
        self.start(handler, availableNow=True).awaitTermination()

    def replay_in_order(
        self, df: DataFrame, id_column: str, handler: BatchHandler, deliveries: int
    ) -> None:
        """Replay a table through the stream by an increasing id, restarting the stream for every delivery.

        Later calls resume after the highest id that has landed, so the table may grow between calls.
        """
        delivery_names = self._deliveries.names("up_to_*")
        if delivery_names:
            self.catch_up(handler)
            df = df.where(
                col(id_column)
                > max(int(name.removeprefix("up_to_")) for name in delivery_names)
            )
        ranges = _id_ranges(df, id_column, deliveries)
        if not ranges:
            return
        # A range may span only a few source files, so write all ranges concurrently, then publish them in order.
        write_tasks = (
            partial(self._draft, df.where(col(id_column).between(*bounds)))
            for bounds in ranges
        )
        for (_, last), temp_path in zip(
            ranges, run_concurrently(self.spark, *write_tasks)
        ):
            self._deliveries.move_in(temp_path, f"up_to_{last}")
            self.catch_up(handler)

    def replay_newest_first(
        self, df: DataFrame, version: str, handler: BatchHandler, deliveries: int
    ) -> None:
        """Replay a table newest versions first. The handler must be idempotent and order-independent.

        The table may gain rows of any version, so later calls replay it in full if it has grown.
        """
        row_count = df.count()
        for first, last in reversed(_id_ranges(df, version, deliveries)):
            self.deliver(
                f"from_{first}_to_{last}_of_{row_count}",
                df.where(col(version).between(first, last)),
            )
            self.catch_up(handler)


def _id_ranges(df: DataFrame, column: str, max_ranges: int) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` evenly spaced, inclusive ranges that cover an integer column."""
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // max_ranges + 1
    return [
        (first, min(first + width - 1, max_id))
        for first in range(min_id, max_id + 1, width)
    ]
