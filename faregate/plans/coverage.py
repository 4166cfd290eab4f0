"""Ridership reports by current Wi-Fi and cellular coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, lit, row_number, try_divide

from faregate.datasets import CARRIERS
from faregate.functions.measures import is_true, total, sum_where
from faregate.functions.wallclock import week_start
from faregate.jobs import job
from faregate.operators.rollups import complex_days, complex_flags
from faregate.sources.inputs import Inputs


@job
def daily_ridership_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily ridership by carrier and whether that carrier serves the complex."""
    inputs = Inputs(spark, data_dir)
    carrier_flags = (
        inputs.stored_stations()
        .groupBy("station_complex")
        .agg(*(bool_or(c).alias(c) for c in CARRIERS))
    )
    return (
        complex_days(inputs.stored_ridership())
        .join(carrier_flags, "station_complex")
        .unpivot(["transit_date", "ridership"], list(CARRIERS), "carrier", "available")
        .groupBy("transit_date", "carrier", "available")
        .agg(count("*").alias("complex_count"), F.sum("ridership").alias("ridership"))
    )


@job
def weekly_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's weekly share of riders with Wi-Fi, with cellular service and with no matching station."""
    inputs = Inputs(spark, data_dir)
    flags = complex_flags(
        inputs.stored_stations(),
        bool_or("wifi_available").alias("wifi_available"),
        lit(True).alias("listed"),
    )

    def ridership_share(condition: Column) -> Column:
        return try_divide(sum_where(condition, "riders"), total("riders"))

    return (
        inputs.stored_ridership()
        .groupBy(
            week_start("transit_timestamp").alias("week_start"),
            "borough",
            "station_complex",
        )
        .agg(F.sum("ridership").alias("riders"))
        .join(flags, "station_complex", "left")
        .groupBy("week_start", "borough")
        .agg(
            total("riders").alias("ridership"),
            ridership_share(col("wifi_available")).alias("wifi_share"),
            ridership_share(col("provider_available")).alias("provider_share"),
            ridership_share(col("listed").isNull()).alias("unmatched_share"),
        )
    )


@job
def uncovered_complex_ranking(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Rank each borough's busiest complexes without known cellular service, to plan installations."""
    inputs = Inputs(spark, data_dir)
    uncovered = complex_flags(inputs.stored_stations()).where(
        ~is_true("provider_available")
    )
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole borough.
    rank_window = Window.partitionBy("borough").orderBy(
        desc("ridership"), "station_complex"
    )
    return (
        inputs.stored_ridership()
        .where(col("borough") != "")
        .groupBy("borough", "station_complex")
        .agg(total("ridership").alias("ridership"))
        .join(uncovered, "station_complex")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "borough",
            "place",
            "station_complex",
            "historical",
            "provider_available",
            "ridership",
        )
    )
