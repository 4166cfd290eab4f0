"""Reports on the network of transit lines connecting complexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from faregate.functions.measures import null_to_zero, total
from faregate.jobs import job
from faregate.operators.graph import compute_hop_counts
from faregate.operators.rollups import complex_days, complex_lines
from faregate.operators.skew import salted_join
from faregate.session import stage
from faregate.sources.inputs import Inputs


@job
def ridership_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ridership per line, counting each complex both in full and split evenly across its lines."""
    inputs = Inputs(spark, data_dir)
    lines = complex_lines(inputs.stored_stations())
    line_counts = lines.groupBy("station_complex").count()
    daily_ridership = complex_days(inputs.stored_ridership()).join(
        line_counts, "station_complex"
    )
    return (
        salted_join(
            lines,
            daily_ridership,
            ["station_complex"],
            ["line_name"],
            key_sizes=line_counts,
        )
        .groupBy("line_name", "transit_date")
        .agg(
            count("*").alias("complex_count"),
            total("ridership").alias("ridership_served"),
            total(col("ridership") / col("count")).alias("ridership_shared"),
        )
    )


@job
def rides_from_busiest_complex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the busiest complex to every other; null if unreachable."""
    inputs = Inputs(spark, data_dir)
    stations = inputs.stored_stations()
    ridership_totals = (
        inputs.stored_ridership()
        .groupBy("station_complex")
        .agg(F.sum("ridership").alias("ridership"))
    )
    complexes = (
        stations.select("station_complex")
        .distinct()
        .join(ridership_totals, "station_complex", "left")
    )
    complexes = stage(
        complexes.withColumn("ridership", null_to_zero("ridership")), "complexes"
    )
    busiest = complexes.orderBy(desc("ridership"), "station_complex").limit(1)
    hop_counts = compute_hop_counts(
        complex_lines(stations), "station_complex", "line_name", busiest
    )
    return complexes.join(hop_counts, "station_complex", "left").select(
        "station_complex", col("hops").alias("rides"), "ridership"
    )
