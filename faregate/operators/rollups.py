"""Roll up stations and hourly ridership to complexes, and break down daily ridership by complex flags.

Ridership is always pre-aggregated per complex before joining to station data. This avoids join
skew from busy complexes and leaves at most one row per complex and day to shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, hour

from faregate.datasets import CARRIERS
from faregate.functions.measures import any_of
from faregate.functions.names import split_line_names
from faregate.functions.wallclock import to_date, day_start


def has_any_carrier() -> Column:
    """Return whether a station has cellular service; null unless one carrier is true or all are false."""
    return any_of(col(carrier) for carrier in CARRIERS)


def complex_flags(stations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per complex with ``historical``, ``provider_available`` and any ``extra_aggs``.

    A flag is true if it is true at any station, else false if it is false at any, else null.
    Carriers are combined within each station first; combining them after the roll-up would turn
    some nulls into false.
    """
    return stations.groupBy("station_complex").agg(
        bool_or("historical").alias("historical"),
        bool_or(has_any_carrier()).alias("provider_available"),
        *extra_aggs,
    )


def complex_lines(stations: DataFrame) -> DataFrame:
    """Return one row per complex and ``line_name`` that serves any of its stations."""
    return stations.select(
        "station_complex", explode(split_line_names("lines")).alias("line_name")
    ).distinct()


def count_rows_per_day(df: DataFrame, time_column: str) -> dict[date, int]:
    """Count rows per day. Safe to collect, since the result size is bounded by the number of days."""
    return dict(df.groupBy(to_date(time_column)).count().collect())


def filter_known_ridership(ridership: DataFrame) -> DataFrame:
    """Return the rows with non-null ridership."""
    return ridership.where(col("ridership").isNotNull())


def complex_days(ridership: DataFrame) -> DataFrame:
    """Sum ridership per complex and ``transit_date``; null if all of the day's values are null."""
    day = to_date("transit_timestamp").alias("transit_date")
    return ridership.groupBy("station_complex", day).agg(
        F.sum("ridership").alias("ridership")
    )


def hourly_ridership_by_complex(ridership: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ridership and ``row_count`` per complex, ``transit_date``, ``hour_of_day`` and any ``extra_keys``."""
    return ridership.groupBy(
        *extra_keys,
        "station_complex",
        to_date("transit_timestamp").alias("transit_date"),
        hour("transit_timestamp").alias("hour_of_day"),
    ).agg(count("*").alias("row_count"), F.sum("ridership").alias("ridership"))


def daily_ridership_by_flags(ridership: DataFrame, flags: DataFrame) -> DataFrame:
    """Sum daily ridership by :func:`complex_flags`. Rows without an exact complex name match are dropped.

    The join has no broadcast hint, since the number of complexes grows with the network. Spark
    broadcasts the flags when their measured size allows it.
    """
    return (
        complex_days(ridership)
        .join(flags, "station_complex")
        .groupBy(
            day_start("transit_date").alias("transit_date"),
            "historical",
            "provider_available",
        )
        .agg(F.sum("ridership").alias("ridership"))
    )
