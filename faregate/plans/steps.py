"""Individual steps of the loads and the daily aggregate, each run over a full input.

Use these jobs to debug a stored value: they show one step's output on real data alongside the source
ids and raw values. They use the same expressions as the loads.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DataType

from faregate.datasets import (
    CARRIERS,
    CUTOFF,
    BOOLEAN,
    DOUBLE,
    RIDERSHIP,
    STATIONS,
    TIMESTAMP,
)
from faregate.functions.geo import flatten_point
from faregate.functions.parsing import is_time_since, null_if_json_null, parse_timestamp
from faregate.functions.wallclock import TimestampLike, day_start
from faregate.jobs import job
from faregate.operators.conform import TEXT_FORMATS, RawBatch
from faregate.operators.keys import first_per_key, exclude_existing_keys
from faregate.operators.ordering import SortKey
from faregate.operators.rollups import (
    has_any_carrier,
    complex_days,
    complex_flags,
    daily_ridership_by_flags,
)
from faregate.sources.inputs import Inputs
from faregate.sources.pages import PageRecords, pandas_page_transform
from faregate.sources.paging import Paging
from faregate.sources.table_scan import scan_table


@job
def filter_since(
    spark: SparkSession, data_dir: str, *, since: TimestampLike = CUTOFF
) -> DataFrame:
    """Return the raw ridership rows with a timestamp at or after ``since``."""
    return (
        Inputs(spark, data_dir)
        .table("ridership_feed")
        .where(is_time_since(col("transit_timestamp"), since))
    )


@job
def stable_order(
    spark: SparkSession, data_dir: str, *, page_size: int = 1_000
) -> DataFrame:
    """Return the position and page of each raw station row in the default sort order."""
    return scan_table(
        Inputs(spark, data_dir).table("wifi_feed").select("row_id", *STATIONS.key),
        Paging(page_size),
    )


@job
def latest_n(
    spark: SparkSession, data_dir: str, *, page_size: int = 10_000, max_pages: int = 20
) -> DataFrame:
    """Return the latest ridership rows, limited to ``max_pages`` pages."""
    feed = Inputs(spark, data_dir).table("ridership_feed")
    timestamps = feed.select(
        "row_id", parse_timestamp("transit_timestamp").alias("transit_timestamp")
    ).dropna()
    sort_keys = [SortKey(col("transit_timestamp"), descending=True)]
    return scan_table(
        timestamps, Paging(page_size, max_pages=max_pages), order=sort_keys
    )


@job
def to_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested fields of each station record serialised as JSON strings."""
    batch = PageRecords(Inputs(spark, data_dir).responses("wifi"), STATIONS).batch()
    return batch.rows.select(*batch.arrival, *STATIONS.json_fields)


def fill_county_from_page(page: pd.DataFrame) -> pd.DataFrame:
    """Fill each missing county with the page's first non-null county for the same borough."""
    page = page.reindex(columns=page.columns.union(["borough", "county"], sort=False))
    county_by_borough = (
        page.dropna(subset=["borough", "county"]).groupby("borough")["county"].first()
    )
    return page.assign(
        county=page["county"].where(
            page["county"].notna(), page["borough"].map(county_by_borough)
        )
    )


@job
def transform_hook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station record's borough and county after applying a pandas page transform."""
    transform = pandas_page_transform(fill_county_from_page)
    batch = PageRecords(
        Inputs(spark, data_dir).responses("wifi"), STATIONS, transform
    ).batch()
    return batch.rows.select(*batch.arrival, "station_complex", "borough", "county")


@job
def null_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the missing JSON fields of each raw station row, treating the string ``null`` as missing."""
    missing_flags = (
        null_if_json_null(col(name)).isNull().alias(f"{name}_missing")
        for name in STATIONS.json_fields
    )
    return Inputs(spark, data_dir).table("wifi_feed").select("row_id", *missing_flags)


@job
def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw station row's key, filling a missing station name with the complex name."""
    feed = Inputs(spark, data_dir).station_feed()
    return feed.rows.select(
        "row_id", *(feed.cleaned(name).alias(name) for name in STATIONS.key)
    )


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw carrier flags renamed to match the station table's columns."""
    feed = Inputs(spark, data_dir).station_feed()
    return feed.rows.select(
        "row_id", *(feed.cleaned(name).alias(name) for name in CARRIERS)
    )


@job
def fill_empty_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw station row's point string, defaulting to the empty point when missing."""
    feed = Inputs(spark, data_dir).station_feed()
    return feed.rows.select(
        "row_id", feed.cleaned("georeference").alias("georeference")
    )


def _parse_distinct_values(feed: RawBatch, data_type: DataType) -> DataFrame:
    """Count and parse the distinct raw values in each field of a type. Unparseable values become null."""
    unpivoted = feed.rows.unpivot(
        [], feed.dataset.fields_of_type(data_type), "field_name", "raw_value"
    ).dropna()
    value_counts = unpivoted.groupBy("field_name", "raw_value").agg(
        count("*").alias("row_count")
    )
    return value_counts.withColumn(
        "typed_value", TEXT_FORMATS[data_type].parse(col("raw_value"))
    )


@job
def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw boolean string in the station feed with its parsed value."""
    return _parse_distinct_values(Inputs(spark, data_dir).station_feed(), BOOLEAN)


@job
def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw numeric string in the ridership feed with its parsed value."""
    return _parse_distinct_values(Inputs(spark, data_dir).ridership_feed(), DOUBLE)


@job
def cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw timestamp string in the ridership feed with its parsed value."""
    return _parse_distinct_values(Inputs(spark, data_dir).ridership_feed(), TIMESTAMP)


@job
def geojson_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates parsed from each raw ridership row's GeoJSON point."""
    feed = Inputs(spark, data_dir).ridership_feed()
    points = feed.rows.withColumn("point", feed.parsed("georeference"))
    return points.select("row_id", "georeference", *flatten_point(col("point")))


@job
def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid station rows cast to the table's types, without deduplicating."""
    typed_rows = Inputs(spark, data_dir).station_feed().accepted()
    return typed_rows.select("*", *flatten_point(col("georeference"))).drop(
        "created_at", "georeference"
    )


@job
def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid feed rows by ridership key, keeping the first in arrival order."""
    feed = Inputs(spark, data_dir).ridership_feed()
    return first_per_key(
        feed.accepted().select("row_id", *RIDERSHIP.key, "ridership"),
        RIDERSHIP.key,
        feed.arrival,
    )


@job
def anti_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows whose key is not yet in the stored ridership table."""
    inputs = Inputs(spark, data_dir)
    incoming = inputs.ridership_feed().accepted().select("row_id", *RIDERSHIP.key)
    return exclude_existing_keys(
        incoming, inputs.stored_ridership(), RIDERSHIP.key
    ).select(*incoming.columns)


@job
def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's carrier flags and whether any of them is true."""
    stations = Inputs(spark, data_dir).stored_stations()
    return stations.select(
        *STATIONS.key, *CARRIERS, has_any_carrier().alias("provider_available")
    )


@job
def rollup_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complex's historical flag and its count of historical stations."""
    flags = complex_flags(
        Inputs(spark, data_dir).stored_stations(),
        count_if("historical").alias("stations"),
    )
    return flags.drop("provider_available")


@job
def rollup_any_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complex's cellular coverage flag and its count of covered stations."""
    flags = complex_flags(
        Inputs(spark, data_dir).stored_stations(),
        count_if(has_any_carrier()).alias("stations"),
    )
    return flags.drop("historical")


@job
def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the ridership table to the three columns that the daily aggregate reads."""
    ridership = Inputs(spark, data_dir).stored_ridership()
    return ridership.select(
        day_start("transit_timestamp").alias("transit_date"),
        "station_complex",
        "ridership",
    )


@job
def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored timestamp with its day bucket and row count."""
    day = day_start("transit_timestamp").alias("transit_date")
    ridership = Inputs(spark, data_dir).stored_ridership()
    return ridership.groupBy("transit_timestamp", day).agg(
        count("*").alias("row_count")
    )


@job
def sum_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complex's daily ridership before the join, including unmatched complexes."""
    return complex_days(Inputs(spark, data_dir).stored_ridership())


@job
def join_rolled_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complex's daily ridership to its flags, dropping unmatched complexes."""
    inputs = Inputs(spark, data_dir)
    return complex_days(inputs.stored_ridership()).join(
        complex_flags(inputs.stored_stations()), "station_complex"
    )


@job
def group_by_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily aggregate from the current tables without writing it."""
    inputs = Inputs(spark, data_dir)
    return daily_ridership_by_flags(
        inputs.stored_ridership(), complex_flags(inputs.stored_stations())
    )
