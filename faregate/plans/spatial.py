"""Geospatial reports that relate stations and ridership by location instead of by name.

They use the stored points, not the latitude and longitude columns, and great-circle distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, floor, lit

from faregate.datasets import STATIONS
from faregate.functions.measures import is_true, null_to_zero, total, sum_where
from faregate.functions.wallclock import week_start
from faregate.jobs import job
from faregate.operators.graph import connected_components
from faregate.operators.proximity import (
    filter_valid_positions,
    find_nearest_with_other_label,
    build_proximity_edges,
    aggregate_within_distance,
    with_position,
)
from faregate.operators.rollups import has_any_carrier, complex_flags
from faregate.operators.skew import salted_join
from faregate.session import stage
from faregate.sources.inputs import Inputs

# Map zoom levels in cells per degree. Each evenly divides the finest, so it can be rolled up from that grid.
GRID_LEVELS = (8, 32, 128)


def complex_positions(df: DataFrame) -> DataFrame:
    """Return the distinct valid positions of each complex, labelled with its name."""
    return (
        filter_valid_positions(df)
        .select(col("station_complex").alias("label"), "lon", "lat")
        .distinct()
    )


@job
def nearest_covered_station(
    spark: SparkSession, data_dir: str, *, metres: float = 2_000.0
) -> DataFrame:
    """For each station without known cellular coverage, find the nearest other complex with coverage."""
    stations = Inputs(spark, data_dir).stored_stations()
    covered = stations.where(has_any_carrier())
    uncovered = stations.where(~is_true(has_any_carrier()))
    nearest = find_nearest_with_other_label(
        complex_positions(uncovered), complex_positions(covered), metres
    ).withColumnsRenamed(
        {"label": "station_complex", "target_label": "nearest_complex"}
    )
    joined = salted_join(
        with_position(uncovered),
        nearest,
        ["station_complex", "lon", "lat"],
        STATIONS.key,
        "left",
    )
    return joined.select(*STATIONS.key, "nearest_complex", "distance_m")


@job
def ridership_near_stations(
    spark: SparkSession, data_dir: str, *, metres: float = 500.0
) -> DataFrame:
    """Sum the ridership within ``metres`` of each station, regardless of complex name."""
    inputs = Inputs(spark, data_dir)
    stations = filter_valid_positions(inputs.stored_stations()).select(
        *STATIONS.key, "lon", "lat"
    )
    entrances = (
        filter_valid_positions(inputs.stored_ridership())
        .groupBy(col("station_complex").alias("label"), "lon", "lat")
        .agg(count("*").alias("row_count"), F.sum("ridership").alias("ridership"))
    )
    positions = stations.select("lon", "lat").distinct()
    nearby_totals = aggregate_within_distance(
        positions, stage(entrances, "entrances"), metres, ["row_count", "ridership"]
    )
    return salted_join(
        stations, nearby_totals, ["lon", "lat"], STATIONS.key, "left"
    ).select(
        *STATIONS.key,
        null_to_zero("row_count").alias("row_count"),
        null_to_zero("label_count").alias("complex_count"),
        null_to_zero("ridership").alias("ridership"),
    )


@job
def ridership_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly ridership, total and without known cellular coverage, per grid cell at three zoom levels."""
    inputs = Inputs(spark, data_dir)
    max_resolution = max(GRID_LEVELS)
    resolution = col("cells_per_degree")
    fine_cells = (
        filter_valid_positions(inputs.stored_ridership())
        .groupBy(
            floor(col("lon") * max_resolution).alias("cell_x"),
            floor(col("lat") * max_resolution).alias("cell_y"),
            week_start("transit_timestamp").alias("week_start"),
            "station_complex",
        )
        .agg(F.sum("ridership").alias("riders"))
    )
    cell_indices = [
        floor(col(axis) * resolution / max_resolution).cast("int").alias(axis)
        for axis in ("cell_x", "cell_y")
    ]
    return (
        fine_cells.join(
            complex_flags(inputs.stored_stations()), "station_complex", "left"
        )
        .withColumn("cells_per_degree", explode(lit(list(GRID_LEVELS))))
        .groupBy(resolution, *cell_indices, "week_start")
        .agg(
            total("riders").alias("ridership"),
            sum_where(~is_true("provider_available"), "riders").alias(
                "uncovered_ridership"
            ),
        )
    )


@job
def walkable_complex_clusters(
    spark: SparkSession, data_dir: str, *, metres: float = 500.0
) -> DataFrame:
    """Group complexes into connected components by proximity and flag the components with cellular coverage."""
    stations = Inputs(spark, data_dir).stored_stations()
    edges = build_proximity_edges(complex_positions(stations), metres)
    members = stage(
        connected_components(complex_flags(stations), "station_complex", edges),
        "clusters",
    )
    clusters = members.groupBy("component").agg(
        F.min("station_complex").alias("cluster_name"),
        count("*").alias("cluster_size"),
        is_true(bool_or("provider_available")).alias("cluster_covered"),
    )
    return salted_join(members, clusters, ["component"], ["station_complex"]).select(
        "station_complex", "cluster_name", "cluster_size", "cluster_covered"
    )
