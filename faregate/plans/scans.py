"""Jobs that scan the source, as a table or as landed pages, without loading it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    inline_outer,
    lit,
    map_filter,
    size,
    try_element_at,
)

from faregate.datasets import CUTOFF, RIDERSHIP
from faregate.functions.parsing import is_time_since, parse_timestamp
from faregate.functions.wallclock import TimestampLike
from faregate.jobs import job
from faregate.operators.ordering import SortKey
from faregate.operators.skew import salted_join
from faregate.session import stage
from faregate.sinks import keyed
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import RESOURCES, Inputs
from faregate.sources.pages import (
    PageRecords,
    PageTransform,
    decode_pages,
    field_names_of_page,
)
from faregate.sources.paging import Paging
from faregate.sources.pulls import summarise_pull_outcomes, visited_pages
from faregate.sources.table_scan import scan_table

# Raw fields included in the scan output.
OUTPUT_FIELDS = (*RIDERSHIP.key, "ridership")


def read_all_responses(inputs: Inputs) -> DataFrame:
    """Union the landed responses of both datasets, adding a ``resource`` column."""
    tables = (
        inputs.responses(name).withColumn("resource", lit(name)) for name in RESOURCES
    )
    return reduce(DataFrame.unionByName, tables)


@job
def pull_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's outcome (complete, capped or failed) and its resume offset."""
    inputs = Inputs(spark, data_dir)
    pulls = inputs.table("pulls")
    return summarise_pull_outcomes(
        pulls, visited_pages(pulls, decode_pages(read_all_responses(inputs)))
    )


@job
def paged_scan(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Return the raw records read by each ridership pull, with their sequence numbers.

    Failed pulls contribute no records and are written to ``audit.failed_pulls``.
    """
    inputs = Inputs(spark, data_dir)
    pulls = inputs.table("pulls").where(col("resource") == "ridership")
    records = PageRecords(inputs.responses("ridership"), RIDERSHIP)
    pull_pages = stage(
        visited_pages(pulls, records.pages().withColumn("resource", lit("ridership"))),
        "visited",
    )
    failed_outcomes = summarise_pull_outcomes(pulls, pull_pages).where(
        col("outcome") == "failed"
    )
    failed_pulls = Warehouse(spark, warehouse).store(
        "audit.failed_pulls", failed_outcomes
    )
    successful_pull_pages = salted_join(
        pull_pages,
        failed_pulls.select("pull_id"),
        ["pull_id"],
        ["fetch_id"],
        "left_anti",
    )
    seq = (col("page_offset") + col("position")).alias("seq")
    scanned_records = records.batch().rows.join(
        successful_pull_pages, "fetch_id", "left_semi"
    )
    return scanned_records.select(
        "pull_id", "page_offset", "position", seq, *OUTPUT_FIELDS
    )


@job
def filtered_ordered_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    since: TimestampLike = CUTOFF,
    newest_first: bool = True,
    page_size: int = 10_000,
) -> DataFrame:
    """Assign a stable position and page, in timestamp order, to each feed row at or after ``since``."""
    feed = (
        Inputs(spark, data_dir).table("ridership_feed").select("row_id", *OUTPUT_FIELDS)
    )
    sort_keys = [SortKey(parse_timestamp("transit_timestamp"), descending=newest_first)]
    return scan_table(
        feed,
        Paging(page_size),
        where=is_time_since(col("transit_timestamp"), since),
        order=sort_keys,
    )


@job
def page_window(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 1_000,
    start_offset: int = 2_500,
    max_pages: int = 20,
) -> DataFrame:
    """Read up to ``max_pages`` pages of the feed in row id order, starting at ``start_offset``."""
    feed = (
        Inputs(spark, data_dir).table("ridership_feed").select("row_id", *OUTPUT_FIELDS)
    )
    return scan_table(feed, Paging(page_size, start_offset, max_pages))


@job
def pages_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode station records into field/value rows without a schema, preserving unknown fields.

    Each record gets a row for every field found on its page, with a null value if the record lacks it.
    """
    pages = decode_pages(Inputs(spark, data_dir).table("wifi_pages")).withColumn(
        "names", field_names_of_page()
    )
    return (
        pages.select("fetch_id", "names", inline_outer("records"))
        .select(
            "fetch_id", "position", "fields", explode_outer("names").alias("field_name")
        )
        .where(col("field_name").isNotNull())
        .select(
            "fetch_id",
            "position",
            "field_name",
            try_element_at("fields", "field_name").alias("field_value"),
        )
    )


def keep_counted_records(pages: DataFrame) -> DataFrame:
    """Drop unknown fields and records with null ridership, then count each page's remaining records."""

    def drop_unknown_fields(record: Column) -> Column:
        return record.withField(
            "fields",
            map_filter(record["fields"], lambda name, _: name.isin(*RIDERSHIP.fields)),
        )

    records_with_ridership = F.filter(
        "records", lambda record: record["fields"]["ridership"].isNotNull()
    )
    cleaned_pages = pages.withColumn(
        "records", F.transform(records_with_ridership, drop_unknown_fields)
    )
    return cleaned_pages.withColumn("page_records", size("records").cast("bigint"))


@job
def page_transform_hook(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    transform: PageTransform | None = keep_counted_records,
) -> DataFrame:
    """Apply a custom transform to each raw ridership page, then validate and cast the resulting records."""
    records = PageRecords(
        Inputs(spark, data_dir).responses("ridership"), RIDERSHIP, transform
    )
    batch = records.batch()
    keyed.quarantine(Warehouse(spark, warehouse), batch)
    return batch.accepted().select(
        *batch.arrival, *OUTPUT_FIELDS, *records.added_columns
    )
