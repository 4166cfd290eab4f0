"""Jobs that forecast next week's ridership and impute null ridership values.

Both models are ratios of grouped sums, so they are fitted with ordinary aggregations. Both also
report a simple mean as a ``baseline`` for evaluation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dayofmonth,
    element_at,
    explode,
    hour,
    lit,
    median,
    struct,
    try_divide,
    when,
)

from faregate.datasets import RIDERSHIP
from faregate.functions.wallclock import iso_weekday
from faregate.jobs import job
from faregate.operators.rollups import complex_days, filter_known_ridership
from faregate.session import stage
from faregate.sources.inputs import Inputs

# Lookback window for estimating a complex's current level. The level adjustment is damped by half.
_RECENT_DAYS = 21
_LEVEL_DAMPING = 0.5

# Pseudo-count added to both observed and expected riders to shrink each weekday factor towards 1.
_PRIOR_RIDERS = 50.0


def _sanitise_count(value: Column) -> Column:
    """Replace negative, infinite, NaN and null values with 0."""
    return when((value > 0) & (value < float("inf")), value).otherwise(0.0)


@job
def forecast_daily_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: str = "2024-01-08",
    min_history_days: int = 14,
) -> DataFrame:
    """Forecast each complex's ridership for the week starting on ``first_day``, training on earlier days only.

    A weekday's typical value is the average of its mean and its median, which is more robust to holidays
    and events. It is scaled by the damped ratio of the complex's recent ridership to its typical values.
    """
    start = date.fromisoformat(first_day)
    day = col("transit_date")
    daily_ridership = complex_days(
        filter_known_ridership(Inputs(spark, data_dir).stored_ridership())
    )
    daily_ridership = stage(
        daily_ridership.where(day < start + timedelta(days=7)), "complex-days"
    )

    weekday_window = Window.partitionBy("station_complex", "weekday")
    history = (
        daily_ridership.where(day < start)
        .withColumn("weekday", iso_weekday(day))
        .withColumn("weekday_mean", avg("ridership").over(weekday_window))
        .withColumn(
            "typical",
            (col("weekday_mean") + median("ridership").over(weekday_window)) / 2,
        )
    )
    recent_ratio = when(
        day >= start - timedelta(days=_RECENT_DAYS), try_divide("ridership", "typical")
    )
    weekday_aggs = (
        F.max(when(col("weekday") == weekday, struct("weekday_mean", "typical")))
        for weekday in range(1, 8)
    )
    models = history.groupBy("station_complex").agg(
        count("*").alias("history_days"),
        avg("ridership").alias("mean"),
        coalesce(median(recent_ratio), lit(1.0)).alias("level"),
        array(*weekday_aggs).alias("weekdays"),
    )

    weekday_stats = element_at("weekdays", iso_weekday(day))
    forecast = coalesce(weekday_stats["typical"], "mean") * (
        1 + _LEVEL_DAMPING * (col("level") - 1)
    )
    return (
        models.where(col("history_days") >= min_history_days)
        .withColumn(
            "transit_date",
            explode(lit([start + timedelta(days=offset) for offset in range(7)])),
        )
        .join(
            daily_ridership.where(day >= start),
            ["station_complex", "transit_date"],
            "left",
        )
        .select(
            "station_complex",
            "transit_date",
            _sanitise_count(forecast).alias("forecast"),
            col("ridership").alias("actual"),
            coalesce(weekday_stats["weekday_mean"], "mean").alias("baseline"),
        )
    )


@job
def impute_missing_ridership(
    spark: SparkSession, data_dir: str, *, held_out_day: int = 10
) -> DataFrame:
    """Impute null ridership values, plus one held-out day of each month to measure the error.

    The estimate is the mean of the row's series (complex, hour, payment method and fare class)
    multiplied by a network-wide seasonal factor for that weekday and hour.
    """
    series_key = [
        "station_complex",
        "hour_of_day",
        "payment_method",
        "fare_class_category",
    ]
    timestamp = col("transit_timestamp")
    ridership = Inputs(spark, data_dir).stored_ridership()
    ridership = ridership.withColumns(
        {"hour_of_day": hour(timestamp), "weekday": iso_weekday(timestamp)}
    )
    is_training = col("ridership").isNotNull() & (
        dayofmonth(timestamp.cast("date")) != held_out_day
    )

    # Each window partition has at most seven rows, one per weekday.
    series_window = Window.partitionBy(*series_key)
    training = (
        ridership.where(is_training)
        .groupBy(*series_key, "weekday")
        .agg(F.sum("ridership").alias("riders"), count("*").alias("rows"))
        .withColumn(
            "series_mean",
            F.sum("riders").over(series_window) / F.sum("rows").over(series_window),
        )
    )
    training = stage(training, "series")
    series_means = training.groupBy(*series_key).agg(
        F.max("series_mean").alias("series_mean")
    )
    expected_riders = F.sum(col("series_mean") * col("rows"))
    seasonal_factors = training.groupBy("weekday", "hour_of_day").agg(
        try_divide(
            F.sum("riders") + _PRIOR_RIDERS, expected_riders + _PRIOR_RIDERS
        ).alias("factor")
    )

    baseline = coalesce(
        "series_mean", training.agg(try_divide(F.sum("riders"), F.sum("rows"))).scalar()
    )
    return (
        ridership.where(~is_training)
        .join(series_means, series_key, "left")
        # Small enough to broadcast: one row per hour of the week.
        .join(broadcast(seasonal_factors), ["weekday", "hour_of_day"], "left")
        .select(
            *RIDERSHIP.key,
            col("ridership").alias("actual"),
            _sanitise_count(baseline * coalesce("factor", lit(1.0))).alias("estimate"),
            baseline.alias("baseline"),
        )
    )
