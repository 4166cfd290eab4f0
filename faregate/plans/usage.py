"""Ridership reports by time, location, payment method and fare class.

Window functions run over a complex's days or weeks after aggregation, so partition size is bounded
by the date range, regardless of how many input rows the complex has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    max_by,
    median,
    sequence,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from faregate.functions.measures import null_to_zero, total
from faregate.functions.wallclock import (
    at_hour,
    is_weekend,
    iso_weekday,
    week_start,
    month_start,
)
from faregate.jobs import job
from faregate.operators.rollups import (
    complex_days,
    hourly_ridership_by_complex,
    filter_known_ridership,
)
from faregate.session import stage
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import Inputs


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


@job
def ridership_cube(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store totals for every combination of month, borough, mode and payment method.

    ``rolled_up`` is the grouping id bitmask, with a bit set for each rolled-up dimension, from 8 for the
    month down to 1 for the payment method. It distinguishes subtotal nulls from nulls in the data.
    """
    dimensions = ("transit_month", "borough", "transit_mode", "payment_method")
    # Pre-aggregate the hourly rows, because the cube expands each input row into sixteen.
    pre_aggregated = (
        Inputs(spark, data_dir)
        .stored_ridership()
        .withColumn("transit_month", month_start("transit_timestamp"))
        .groupBy(*dimensions, "station_complex")
        .agg(count("*").alias("row_count"), *_sums("ridership", "transfers"))
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        count_distinct("station_complex").alias("complex_count"),
        *_sums("row_count", "ridership", "transfers"),
    )
    columns = (
        "rolled_up",
        *dimensions,
        "row_count",
        "complex_count",
        "ridership",
        "transfers",
    )
    return Warehouse(spark, warehouse).store(
        "derived_aggs.ridership_cube", cube.select(*columns)
    )


@job
def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 24 hours of each day on which a complex has data, filling missing hours with 0."""
    map_entry = struct("hour_of_day", struct("row_count", "ridership"))
    hour_totals = try_element_at("hours", "hour")
    return (
        hourly_ridership_by_complex(Inputs(spark, data_dir).stored_ridership())
        .groupBy("station_complex", "transit_date")
        .agg(map_from_entries(collect_list(map_entry)).alias("hours"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select(
            "station_complex",
            at_hour("transit_date", col("hour")).alias("hour_start"),
            null_to_zero(hour_totals["row_count"]).alias("row_count"),
            when(hour_totals.isNull(), 0.0)
            .otherwise(hour_totals["ridership"])
            .alias("ridership"),
        )
    )


@job
def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each complex's hour-of-week profile. Missing hours count as 0; days with no rows are excluded."""
    weekday_window = Window.partitionBy("station_complex", "weekday")
    return (
        hourly_ridership_by_complex(Inputs(spark, data_dir).stored_ridership())
        .withColumn("weekday", iso_weekday("transit_date"))
        .withColumn(
            "nth_day", dense_rank().over(weekday_window.orderBy("transit_date"))
        )
        .withColumn("day_count", F.max("nth_day").over(weekday_window).cast("bigint"))
        .groupBy("station_complex", "weekday", "hour_of_day", "day_count")
        .agg(
            (total("ridership") / col("day_count")).alias("mean_ridership"),
            F.max(null_to_zero("ridership")).alias("max_ridership"),
        )
    )


@job
def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each complex's daily peak hour (the earliest on ties) and its share of the day's ridership."""
    return (
        hourly_ridership_by_complex(
            filter_known_ridership(Inputs(spark, data_dir).stored_ridership())
        )
        .groupBy("station_complex", "transit_date")
        .agg(
            max_by("hour_of_day", struct("ridership", -col("hour_of_day"))).alias(
                "peak_hour"
            ),
            F.max("ridership").alias("peak_ridership"),
            F.sum("ridership").alias("day_ridership"),
        )
        .withColumn("peak_share", try_divide("peak_ridership", "day_ridership"))
    )


@job
def payment_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment method's weekly share of a complex's ridership, with the previous week's share."""
    week_window = Window.partitionBy("station_complex", "week_start")
    previous_week_window = (
        Window.partitionBy("station_complex", "payment_method")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        Inputs(spark, data_dir)
        .stored_ridership()
        .groupBy(
            "station_complex",
            week_start("transit_timestamp").alias("week_start"),
            "payment_method",
        )
        .agg(total("ridership").alias("ridership"))
        .withColumn(
            "rider_share", try_divide("ridership", F.sum("ridership").over(week_window))
        )
        .withColumn("previous_share", F.max("rider_share").over(previous_week_window))
    )


@job
def fare_class_transfer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fare class's transfer rate with the borough-wide rate, for weekdays and weekends."""
    transfer_rate = try_divide("transfers", "ridership")
    fare_class_totals = (
        Inputs(spark, data_dir)
        .stored_ridership()
        .where(col("ridership").isNotNull() & col("transfers").isNotNull())
        .groupBy(
            "borough",
            "fare_class_category",
            is_weekend("transit_timestamp").alias("weekend"),
        )
        .agg(*_sums("ridership", "transfers"))
        # A struct join key is null-safe, so rows with a null borough still match.
        .withColumn("area", struct("borough", "weekend"))
    )
    # Use a join rather than a window: the number of fare classes per borough grows with the network.
    # Staging the area rates gives Spark accurate size statistics, so it broadcasts them.
    fare_class_totals = stage(fare_class_totals, "fare-classes")
    area_rates = (
        fare_class_totals.groupBy("area")
        .agg(*_sums("ridership", "transfers"))
        .select("area", transfer_rate.alias("borough_rate"))
    )
    return (
        fare_class_totals.withColumn("transfer_rate", transfer_rate)
        .join(stage(area_rates, "areas"), "area")
        .drop("area")
    )


@job
def rolling_weekly_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complex's daily ridership with its seven-day rolling mean and week-over-week ratio."""
    date_window = Window.partitionBy("station_complex").orderBy(
        unix_date("transit_date")
    )
    rolling_7d_window = date_window.rangeBetween(-6, Window.currentRow)
    return (
        complex_days(filter_known_ridership(Inputs(spark, data_dir).stored_ridership()))
        .withColumns(
            {
                "days_in_window": count("*").over(rolling_7d_window).cast("int"),
                "mean_7d": avg("ridership").over(rolling_7d_window),
                "week_ago": F.max("ridership").over(date_window.rangeBetween(-7, -7)),
            }
        )
        .withColumn("week_ratio", try_divide("ridership", "week_ago"))
    )


@job
def daily_ridership_anomalies(
    spark: SparkSession, data_dir: str, *, min_days: int = 5, max_spreads: float = 6.0
) -> DataFrame:
    """Detect daily ridership outliers per complex and weekday, such as those from events or partial loads.

    ``usual`` is the median and ``spread`` is the median absolute deviation (MAD), which is robust
    to outliers.
    """
    weekday_window = Window.partitionBy("station_complex", "weekday")
    deviation = col("ridership") - col("usual")
    mad = col("spread")
    return (
        complex_days(filter_known_ridership(Inputs(spark, data_dir).stored_ridership()))
        .withColumn("weekday", iso_weekday("transit_date"))
        .withColumns(
            {
                "usual": median("ridership").over(weekday_window),
                "days": count("*").over(weekday_window),
            }
        )
        .withColumn("spread", median(F.abs(deviation)).over(weekday_window))
        .where(
            (col("days") >= min_days)
            & (mad > 0)
            & (F.abs(deviation) > max_spreads * mad)
        )
        .select(
            "station_complex",
            "transit_date",
            "ridership",
            "usual",
            "spread",
            (deviation / mad).alias("score"),
        )
    )
