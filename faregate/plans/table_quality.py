"""Data quality checks on stored tables: date gaps, coordinate mismatches and unmatched join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    lead,
    when,
)

from faregate.functions.geo import (
    has_two_coordinates,
    get_latitude,
    get_longitude,
    coordinates_in_range,
)
from faregate.jobs import job
from faregate.operators.rollups import complex_days
from faregate.sources.inputs import Inputs


@job
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each complex's missing date ranges between its first date and the table's latest date."""
    daily_ridership = complex_days(Inputs(spark, data_dir).stored_ridership())
    max_date = daily_ridership.agg(F.max("transit_date")).scalar()
    next_report_date = lead("transit_date").over(
        Window.partitionBy("station_complex").orderBy("transit_date")
    )
    gaps = daily_ridership.withColumn("next_report", next_report_date).select(
        "station_complex",
        date_add("transit_date", 1).alias("first_missing"),
        coalesce(date_sub("next_report", 1), max_date).alias("last_missing"),
        col("next_report").isNull().alias("ongoing"),
    )
    missing_days = datediff("last_missing", "first_missing") + 1
    return gaps.where(missing_days > 0).select(
        "station_complex",
        "first_missing",
        "last_missing",
        missing_days.alias("missing_days"),
        "ongoing",
    )


@job
def georeference_mismatches(
    spark: SparkSession, data_dir: str, *, tolerance_degrees: float = 0.001
) -> DataFrame:
    """Compare each row's point with its latitude and longitude columns, and count rows by complex and status."""
    point = col("georeference")
    longitude = col("longitude")
    latitude = col("latitude")
    point_lon = get_longitude(point)
    point_lat = get_latitude(point)

    def is_within_tolerance(candidate_lon: Column, candidate_lat: Column) -> Column:
        return (
            greatest(F.abs(candidate_lon - longitude), F.abs(candidate_lat - latitude))
            <= tolerance_degrees
        )

    status = (
        when(~has_two_coordinates(point), "no_point")
        .when(latitude.isNull() | longitude.isNull(), "no_columns")
        .when(
            ~(
                coordinates_in_range(point_lon, point_lat)
                & coordinates_in_range(longitude, latitude)
            ),
            "out_of_range",
        )
        .when(is_within_tolerance(point_lon, point_lat), "agrees")
        .when(is_within_tolerance(point_lat, point_lon), "swapped")
        .otherwise("displaced")
    )
    ridership = Inputs(spark, data_dir).stored_ridership()
    return ridership.groupBy("station_complex", status.alias("status")).agg(
        count("*").alias("row_count")
    )


@job
def unmatched_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List complex names found in only one dataset, with the ridership that an exact-match join drops."""
    inputs = Inputs(spark, data_dir)
    ridership_stats = (
        inputs.stored_ridership()
        .groupBy("station_complex")
        .agg(
            count("*").alias("ridership_rows"),
            F.sum("ridership").alias("ridership"),
            F.min("transit_timestamp").alias("first_seen"),
            F.max("transit_timestamp").alias("last_seen"),
        )
    )
    station_counts = (
        inputs.stored_stations()
        .groupBy("station_complex")
        .agg(count("*").alias("station_rows"))
    )
    found_in = when(col("station_rows").isNull(), "ridership").when(
        col("ridership_rows").isNull(), "wifi"
    )
    return (
        ridership_stats.join(station_counts, "station_complex", "full")
        .where(found_in.isNotNull())
        .withColumns(
            {
                "found_in": found_in,
                "row_count": coalesce("ridership_rows", "station_rows"),
            }
        )
        .select(
            "station_complex",
            "found_in",
            "row_count",
            "ridership",
            "first_seen",
            "last_seen",
        )
    )
