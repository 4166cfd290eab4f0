"""Derive the progress of each paginated pull from its landed responses.

A pull advances from its start offset in steps of its page size, using the latest response at each
offset. It stops at its page limit, at a missing or invalid response, or at an empty page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count_if,
    floor,
    max_by,
    try_mod,
    when,
)

from faregate.datasets import BIGINT, INT, TEXT, TIMESTAMP, build_schema
from faregate.functions.measures import is_true, null_to_zero
from faregate.operators.running import RunningAggregate, with_running_aggregates
from faregate.operators.skew import salted_join
from faregate.session import stage

PULL_SCHEMA = build_schema(
    pull_id=BIGINT,
    resource=TEXT,
    page_size=INT,
    start_offset=BIGINT,
    max_pages=INT,
    started_at=TIMESTAMP,
)

_PAGES_PER_BLOCK = 100_000


def visited_pages(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the responses that each pull reached, including the one that stopped it.

    ``pages`` has one row per response with its ``resource``, ids and ``record_count``. A page is
    visited if the number of preceding non-empty pages equals its index, meaning there are no gaps.
    """
    pull_keys = ["resource", "pull_id"]
    latest_pages = pages.groupBy(*pull_keys, "page_offset").agg(
        F.max("fetch_id").alias("fetch_id"),
        max_by("record_count", "fetch_id").alias("record_count"),
    )
    latest_pages = stage(latest_pages, "latest-pages")
    relative_offset = col("page_offset") - col("start_offset")
    is_valid_offset = (
        (col("page_size") >= 1)
        & (relative_offset >= 0)
        & (try_mod(relative_offset, "page_size") == 0)
        & ~exceeds_page_limit(col("page_offset"))
    )
    indexed_pages = (
        salted_join(latest_pages, pulls, pull_keys, ["page_offset"])
        .where(is_valid_offset)
        .select(
            *latest_pages.columns,
            call_function("div", relative_offset, col("page_size")).alias("_index"),
        )
    )
    pages_with_counts = with_running_aggregates(
        indexed_pages,
        ["pull_id"],
        ["_index"],
        floor(col("_index") / _PAGES_PER_BLOCK),
        _pages_before=RunningAggregate("sum", when(col("record_count") > 0, 1)),
    )
    return pages_with_counts.where(col("_pages_before") == col("_index")).select(
        *latest_pages.columns
    )


def summarise_pull_outcomes(pulls: DataFrame, visited: DataFrame) -> DataFrame:
    """Return each pull's outcome (``capped``, ``complete`` or ``failed``), next offset, and page and record counts."""
    progress = visited.groupBy("pull_id").agg(
        count_if(col("record_count") > 0).alias("page_count"),
        F.sum("record_count").alias("record_count"),
        bool_or(col("record_count") == 0).alias("saw_the_end"),
    )
    next_offset = col("start_offset") + null_to_zero("page_count") * col("page_size")
    outcome = (
        when(col("page_size") < 1, "failed")
        .when(exceeds_page_limit(next_offset), "capped")
        .when(col("saw_the_end"), "complete")
        .otherwise("failed")
    )
    return pulls.join(progress, "pull_id", "left").select(
        "pull_id",
        "resource",
        outcome.alias("outcome"),
        next_offset.alias("next_offset"),
        null_to_zero("page_count").alias("page_count"),
        null_to_zero("record_count").alias("record_count"),
    )


def exceeds_page_limit(offset: Column) -> Column:
    return is_true(offset >= col("max_pages").cast("bigint") * col("page_size"))
