"""Spark session setup, staging in the cluster's shared scratch folder, and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import faregate
from faregate.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even when that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default codegen cache holds, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The folders that stage() has created inside the current temporary_staging() block.
_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("faregate").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    Local mode falls back to a temporary folder. On a cluster it must be configured, because
    node-local files are inaccessible to other nodes and are lost with the node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faregate-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/faregate/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and return a DataFrame that reads it back.

    This truncates lineage and survives executor loss. Downstream steps also get column pruning and
    accurate size statistics, which Spark uses to decide whether to broadcast a join side.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, label)
    df.write.parquet(folder)
    _temporary_folders.get([]).append(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the folders staged inside the block on exit. Consume any staged results before then."""
    staged_folders: list[str] = []
    token = _temporary_folders.set(staged_folders)
    try:
        yield staged_folders
    finally:
        _temporary_folders.reset(token)
        for folder in staged_folders:
            Folder(spark, folder).remove()


def cleans_up(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that takes a session to delete its staged folders, except those its result reads."""

    @wraps(func)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with temporary_staging(spark) as staged_folders:
            result = func(spark, *args, **kwargs)
            input_folder_names = (
                {file.split("/")[-2] for file in result.inputFiles()}
                if staged_folders
                else set()
            )
            retained_folders = [
                folder
                for folder in staged_folders
                if folder.split("/")[-1] in input_folder_names
            ]
            staged_folders[:] = set(staged_folders) - set(retained_folders)
        _temporary_folders.get([]).extend(retained_folders)
        return result

    return wrapper


def create_inline_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_code_with_tasks() -> None:
    """Pickle this library's code by value with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(faregate)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
