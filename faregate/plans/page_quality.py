"""Data quality checks on landed pages: schema drift and duplicate keys across pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    map_keys,
    row_number,
    transform,
    when,
)

from faregate.datasets import BOOLEAN, RIDERSHIP, TEXT, build_schema
from faregate.functions.measures import is_true, null_to_zero
from faregate.jobs import job
from faregate.plans.scans import read_all_responses
from faregate.session import create_inline_frame, stage
from faregate.sources.inputs import RESOURCES, Inputs
from faregate.sources.pages import PageRecords, decode_pages


@job
def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting the records and pages that contain each field, declared or not."""
    pages = decode_pages(read_all_responses(Inputs(spark, data_dir)))
    # Append a null sentinel to each page's field names, so the null group counts all non-empty pages.
    field_names = array_append(
        flatten(transform("records", lambda record: map_keys(record["fields"]))), None
    )
    field_stats = (
        pages.where(col("record_count") > 0)
        .select("resource", "fetch_id", explode(field_names).alias("field_name"))
        .groupBy("resource", "field_name")
        .agg(
            count("*").alias("record_count"),
            count_distinct("fetch_id").alias("pages_with"),
            F.min("fetch_id").alias("first_fetch_id"),
            F.max("fetch_id").alias("last_fetch_id"),
        )
    )
    field_stats = stage(field_stats, "fields")
    page_totals = field_stats.where(col("field_name").isNull()).select(
        "resource", col("pages_with").alias("pages")
    )
    declared_fields = create_inline_frame(
        spark,
        [
            (resource, name, True)
            for resource, dataset in RESOURCES.items()
            for name in dataset.fields
        ],
        build_schema(resource=TEXT, field_name=TEXT, declared=BOOLEAN),
    )
    return (
        field_stats.where(col("field_name").isNotNull())
        .join(declared_fields, ["resource", "field_name"], "full")
        .join(page_totals, "resource", "left")
        .select(
            "resource",
            "field_name",
            is_true("declared").alias("declared"),
            null_to_zero("record_count").alias("record_count"),
            null_to_zero("pages_with").alias("pages_with"),
            (null_to_zero("pages") - null_to_zero("pages_with")).alias("pages_without"),
            "first_fetch_id",
            "last_fetch_id",
        )
    )


@job
def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that each pull returned at multiple offsets, a sign that it skipped other rows.

    Only valid records from the latest successful page at each offset are considered.
    """
    records = PageRecords(Inputs(spark, data_dir).responses("ridership"), RIDERSHIP)
    successful_pages = records.pages().where(col("record_count").isNotNull())
    latest_pages = successful_pages.groupBy("pull_id", "page_offset").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    valid_records = (
        records.batch().accepted().join(latest_pages, "fetch_id", "left_semi")
    )
    key_offset_counts = stage(
        valid_records.groupBy("pull_id", *RIDERSHIP.key, "page_offset").count(),
        "sightings",
    )

    # Spark also applies the rank limit before the shuffle, so each task shuffles at most two rows per key.
    offset_rank = row_number().over(
        Window.partitionBy("pull_id", *RIDERSHIP.key).orderBy("page_offset")
    )
    is_duplicate = col("nth") == 2
    key_stats = (
        key_offset_counts.withColumn("nth", offset_rank)
        .where(col("nth") <= 2)
        .groupBy("pull_id")
        .agg(
            count_if(~is_duplicate).alias("key_count"),
            count_if(is_duplicate).alias("overlap_keys"),
            F.min(when(is_duplicate, col("page_offset"))).alias("first_overlap_offset"),
        )
    )
    return (
        key_offset_counts.groupBy("pull_id")
        .agg(F.sum("count").alias("record_count"))
        .join(key_stats, "pull_id")
    )
