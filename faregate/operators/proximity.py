"""Exact spatial queries: distance joins, radius aggregations, nearest neighbours and proximity edges.

A *location* is a row with a non-null ``label`` and with ``lon`` and ``lat`` in degrees. Callers
deduplicate to distinct locations first, so that many rows at one position cost no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
)

from faregate.functions.geo import (
    chord_length_m,
    haversine_distance_m,
    is_valid_point,
    get_latitude,
    get_longitude,
)
from faregate.operators.cell_search import (
    LOCATION_COLUMNS,
    TOLERANCE_M,
    get_grid_cell,
    explode_neighbour_cells,
    with_ecef_coordinates,
    search_cells,
)
from faregate.operators.skew import salted_join
from faregate.session import stage

# Number of salt buckets for ranking the candidates between two grid cells, so that no task gets them all.
_PROOF_SLICES = 256
# Approximate maximum number of queries, and of targets, in one tile.
_TILE_PLACES = 256


def with_position(rows: DataFrame, point_column: str = "georeference") -> DataFrame:
    """Add the point's ``lon`` and ``lat``, both null if its coordinates are invalid."""
    is_valid = is_valid_point(col(point_column))
    return rows.withColumns(
        {
            "lon": when(is_valid, get_longitude(col(point_column))),
            "lat": when(is_valid, get_latitude(col(point_column))),
        }
    )


def filter_valid_positions(
    rows: DataFrame, point_column: str = "georeference"
) -> DataFrame:
    """Return the rows with a valid position, adding its ``lon`` and ``lat``."""
    return with_position(rows, point_column).where(col("lon").isNotNull())


def join_within_distance(
    queries: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Join each query to every target within ``radius_m``, regardless of label, and add ``distance_m``.

    All columns are kept; the target's location columns become ``target_label``, ``target_lon`` and ``target_lat``.
    Dense cells are split into tiles to distribute pair generation over many tasks.
    """
    spark = queries.sparkSession
    tile_key = ["_cell", "_row", "_column"]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    query_cells = with_ecef_coordinates(queries).select(
        *queries.columns, explode_neighbour_cells(radius_m).alias("_cell")
    )
    target_cells = with_ecef_coordinates(targets).select(
        *targets.columns, get_grid_cell(radius_m).alias("_cell")
    )

    def count_splits(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("_cell").agg(ceil(count("*") / _TILE_PLACES).alias(axis))

    tile_grid = stage(
        count_splits(query_cells, "_row").join(
            count_splits(target_cells, "_column"), "_cell"
        ),
        "tiles",
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            salted_join(df, tile_grid, ["_cell"], LOCATION_COLUMNS)
            .withColumn(
                hashed_axis, pmod(xxhash64(*LOCATION_COLUMNS), col(hashed_axis))
            )
            .withColumn(
                replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
            )
            .repartition(num_partitions, *tile_key)
        )

    tiled_targets = assign_tiles(target_cells, "_column", "_row").withColumnsRenamed(
        {name: f"target_{name}" for name in LOCATION_COLUMNS}
    )
    distance = haversine_distance_m(
        col("lon"), col("lat"), col("target_lon"), col("target_lat")
    )
    pairs = (
        assign_tiles(query_cells, "_row", "_column")
        .join(tiled_targets, tile_key)
        .drop(*tile_key)
    )
    return pairs.withColumn("distance_m", distance).where(col("distance_m") <= radius_m)


def aggregate_within_distance(
    centres: DataFrame, locations: DataFrame, radius_m: float, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` and compute the exact ``label_count`` over the locations within ``radius_m`` of each centre.

    ``centres`` holds distinct ``lon`` and ``lat``; centres with no location in range are omitted. A location
    that can never share a search circle with another of the same label always counts as one label. Such
    locations are pooled, so that a cell inside a circle is aggregated as a whole, however many labels it holds.
    """
    points = with_ecef_coordinates(locations)
    same_label_counts = (
        points.select("label", explode_neighbour_cells(2 * radius_m).alias("_cell"))
        .groupBy("label", "_cell")
        .count()
    )
    is_isolated = col("count") == 1
    point_cells = points.withColumn("_cell", get_grid_cell(2 * radius_m))
    pooled = salted_join(
        point_cells, same_label_counts, ["label", "_cell"], LOCATION_COLUMNS
    ).select(
        when(is_isolated, "pooled")
        .otherwise(concat(lit("named "), "label"))
        .alias("label"),
        "lon",
        "lat",
        *measures,
        is_isolated.cast("bigint").alias("_labels"),
    )
    matches = search_cells(
        centres.select(lit("centre").alias("label"), "lon", "lat"),
        stage(pooled, "places"),
        radius_m,
        lambda candidates: candidates.withColumn("worth", lit(math.inf)),
        per_label=True,
        totals=[*measures, "_labels"],
    )
    unpooled_label = when(col("_labels") == 0, col("target_label"))
    return matches.groupBy("lon", "lat").agg(
        (F.sum("_labels") + count_distinct(unpooled_label)).alias("label_count"),
        *(F.sum(name).alias(name) for name in measures),
    )


def find_nearest_with_other_label(
    queries: DataFrame, targets: DataFrame, radius_m: float, within: Sequence[str] = ()
) -> DataFrame:
    """Find each query's nearest target within ``radius_m`` that has a different label and equal ``within`` columns.

    The result has the query's columns, ``target_label`` (the smallest on ties) and ``distance_m``.
    """
    query_key = [*LOCATION_COLUMNS, *within]

    def prune_by_distance_bound(candidates: DataFrame) -> DataFrame:
        upper_bound = F.min("known_at").over(Window.partitionBy(*query_key))
        return candidates.withColumn("worth", upper_bound + TOLERANCE_M).where(
            col("at_least") <= col("worth")
        )

    return (
        search_cells(queries, targets, radius_m, prune_by_distance_bound, within=within)
        .groupBy(*query_key)
        .agg(F.min(struct("distance_m", "target_label")).alias("_nearest"))
        .select(*query_key, "_nearest.target_label", "_nearest.distance_m")
    )


def build_proximity_edges(locations: DataFrame, radius_m: float) -> DataFrame:
    """Build edges ``a``, ``b`` between labels with the same connectivity as all pairs within ``radius_m``.

    Locations in a grid cell whose diagonal is under ``radius_m`` are all in range of each other, so each
    is linked only to the cell's smallest label. One pair in range is then enough to connect two cells.
    """
    max_chord_m = chord_length_m(radius_m)
    cell_radius_m = 0.99 * max_chord_m / math.sqrt(3) / 2 - TOLERANCE_M
    point_cells = with_ecef_coordinates(locations).select(
        *LOCATION_COLUMNS, get_grid_cell(cell_radius_m).alias("_patch")
    )
    leaders = point_cells.groupBy("_patch").agg(F.min("label").alias("leader"))
    with_leaders = stage(
        salted_join(point_cells, leaders, ["_patch"], LOCATION_COLUMNS).drop("_patch"),
        "places",
    )

    def prune_redundant_candidates(candidates: DataFrame) -> DataFrame:
        # Candidates not confirmed to be in range tie for last rank, so they are kept only if none is confirmed.
        confirmed_hash = when(
            col("known_at") < max_chord_m - TOLERANCE_M,
            xxhash64(*LOCATION_COLUMNS, "known_at"),
        )
        window = Window.partitionBy(
            "label",
            "target_label",
            pmod(xxhash64(*LOCATION_COLUMNS), lit(_PROOF_SLICES)),
        )
        ranked = candidates.withColumn(
            "_rank", rank().over(window.orderBy(confirmed_hash.asc_nulls_last()))
        )
        return ranked.where(col("_rank") == 1).withColumn(
            "worth", col("known_at") + TOLERANCE_M
        )

    by_leader = with_leaders.select(
        col("leader").alias("label"), "lon", "lat"
    ).distinct()
    matches = search_cells(
        by_leader, by_leader, radius_m, prune_redundant_candidates, per_label=True
    )
    return (
        with_leaders.select("label", "leader")
        .union(matches.select("label", "target_label"))
        .distinct()
        .toDF("a", "b")
    )
