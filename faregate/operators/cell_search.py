"""Grid-based distance join that subdivides dense cells instead of cross joining their points.

Cells are cubes in Earth-centred (ECEF) coordinates. Bounds use chord distances, which have the same
ordering as great-circle distances and never exceed them.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from faregate.functions.geo import chord_length_m, to_ecef, haversine_distance_m
from faregate.operators.skew import repartition_for_explode, salted_join
from faregate.session import stage

# Spark config key and default for the maximum number of targets in a cell before it is subdivided.
CELL_TARGETS_SETTING = "spark.faregate.proximity.cellTargets"
CELL_TARGETS = 64

LOCATION_COLUMNS = ("label", "lon", "lat")

# Widens every geometric bound, so that floating-point error never excludes a true match.
TOLERANCE_M = 1e-4

_AXES = ("x", "y", "z")
_SUBDIVISION = 4
# Cells at this level are millions of times smaller than the radius and are not subdivided further.
_MAX_LEVEL = 12


def with_ecef_coordinates(points: DataFrame) -> DataFrame:
    """Add the ECEF coordinates required by :func:`get_grid_cell` and :func:`explode_neighbour_cells`."""
    return points.withColumns(to_ecef(col("lon"), col("lat")))


def get_grid_cell(radius_m: float, level: int = 0) -> Column:
    """Return a point's grid cell at ``level``. A level-0 cell just encloses a sphere of radius ``radius_m``."""
    cell_size = 2 * (radius_m + TOLERANCE_M) / _SUBDIVISION**level
    return struct(*(floor(col(axis) / cell_size).alias(axis) for axis in _AXES))


def explode_neighbour_cells(radius_m: float) -> Column:
    """Explode each point into the eight level-0 cells that cover its search radius."""
    min_cell = {
        axis: floor(col(axis) / (2 * (radius_m + TOLERANCE_M)) - 0.5) for axis in _AXES
    }
    axis_indices = [
        [(min_cell[axis] + offset).alias(axis) for offset in (0, 1)] for axis in _AXES
    ]
    return explode(array(*(struct(*cell) for cell in product(*axis_indices))))


def search_cells(
    queries: DataFrame,
    targets: DataFrame,
    radius_m: float,
    prune: Callable[[DataFrame], DataFrame],
    *,
    per_label: bool = False,
    totals: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Join queries to differently labelled targets within ``radius_m``, adding ``target_label`` and ``distance_m``.

    Each query is first joined to summaries of nearby cells. Each query-cell candidate has a lower
    bound on the distance to the cell's targets (``at_least``) and the distance to one known target
    (``known_at``). ``prune`` filters the candidates and adds ``worth``, the maximum distance at which
    to report their targets. Small cells are then expanded into query-target pairs, and dense cells
    are subdivided and searched at the next level.

    With ``per_label``, each cell has one summary per ``target_label``. ``totals`` lists target
    columns that the caller only needs to sum: a cell entirely within the radius then produces a
    single row with their sums and no distance. ``within`` lists additional equi-join keys on which
    queries and targets must match.
    """
    max_cell_targets = int(
        queries.sparkSession.conf.get(CELL_TARGETS_SETTING, str(CELL_TARGETS))
    )
    group_cols = [*within, "target_label"] if per_label else list(within)
    query_cols = [*LOCATION_COLUMNS, *_AXES, *group_cols]
    targets = with_ecef_coordinates(targets).withColumnsRenamed(
        {name: f"target_{name}" for name in LOCATION_COLUMNS}
    )
    use_cell_totals = lit(bool(totals)) & (
        col("at_most") < chord_length_m(radius_m) - TOLERANCE_M
    )

    frontier = with_ecef_coordinates(queries).withColumn(
        "_parent", explode_neighbour_cells(radius_m)
    )
    join_keys = ["_parent", *within]
    results = []
    for level in range(_MAX_LEVEL + 1):
        cell = get_grid_cell(radius_m, level)
        summaries = _summarise_cells(
            targets,
            get_grid_cell(radius_m, max(level - 1, 0)),
            cell,
            group_cols,
            totals,
        )
        candidates = prune(
            _with_distance_bounds(
                salted_join(frontier, summaries, join_keys, LOCATION_COLUMNS), radius_m
            )
        )
        candidates = stage(
            candidates.select(
                *query_cols, *totals, "_cell", "_size", "at_most", "worth"
            ),
            "visits",
        )
        should_subdivide = (col("_size") > max_cell_targets) & lit(level < _MAX_LEVEL)

        indexed_targets = targets.withColumns(
            {"_cell": cell, "_target": struct(*_AXES)}
        ).drop(*_AXES)
        leaf_candidates = candidates.where(~use_cell_totals & ~should_subdivide).drop(
            *totals
        )
        pairs = salted_join(
            leaf_candidates, indexed_targets, ["_cell", *group_cols], LOCATION_COLUMNS
        )
        results.append(_filter_pairs_within_radius(pairs, radius_m, [*within, *totals]))
        results.append(
            candidates.where(use_cell_totals).select(
                *LOCATION_COLUMNS, *group_cols, *totals
            )
        )

        next_frontier = candidates.where(~use_cell_totals & should_subdivide).select(
            *query_cols, col("_cell").alias("_parent")
        )
        if next_frontier.isEmpty():
            break
        frontier = repartition_for_explode(next_frontier)
        join_keys = ["_parent", *group_cols]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def _summarise_cells(
    targets: DataFrame,
    parent_cell: Column,
    cell: Column,
    group_cols: Sequence[str],
    totals: Sequence[str],
) -> DataFrame:
    """Compute each cell's count, sums, bounding box and two sample targets, with different labels if possible."""
    target = struct("target_label", *_AXES)
    return targets.groupBy(
        parent_cell.alias("_parent"), cell.alias("_cell"), *group_cols
    ).agg(
        count("*").alias("_size"),
        F.min(target).alias("_first"),
        F.max(target).alias("_last"),
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("_low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("_high"),
        *(F.sum(name).alias(name) for name in totals),
    )


def _with_distance_bounds(candidates: DataFrame, radius_m: float) -> DataFrame:
    """Add distance bounds and keep candidates whose cell may have a differently labelled target in range."""
    # Per-axis distance of the query below and above the bounding box; negative if it is not past that side.
    gaps = [
        (col("_low")[axis] - col(axis), col(axis) - col("_high")[axis])
        for axis in _AXES
    ]
    known_target = when(
        col("_first.target_label") != col("label"), col("_first")
    ).otherwise(col("_last"))
    bounds = {
        "at_least": _length(greatest(below, above, lit(0.0)) for below, above in gaps),
        "at_most": _length(least(below, above) for below, above in gaps),
        "known_at": _euclidean_distance_to(known_target),
    }
    in_range = col("at_least") <= radius_m + TOLERANCE_M
    return candidates.withColumns(bounds).where(
        in_range & (known_target["target_label"] != col("label"))
    )


def _filter_pairs_within_radius(
    pairs: DataFrame, radius_m: float, passthrough_cols: Sequence[str]
) -> DataFrame:
    distance = haversine_distance_m(
        col("lon"), col("lat"), col("target_lon"), col("target_lat")
    )
    return (
        pairs.where(
            (_euclidean_distance_to(col("_target")) <= col("worth"))
            & (col("target_label") != col("label"))
        )
        .select(
            *LOCATION_COLUMNS,
            "target_label",
            distance.alias("distance_m"),
            *passthrough_cols,
        )
        .where(col("distance_m") <= radius_m)
    )


def _euclidean_distance_to(point: Column) -> Column:
    return _length(col(axis) - point[axis] for axis in _AXES)


def _length(offsets: Iterable[Column]) -> Column:
    return sqrt(reduce(operator.add, (offset * offset for offset in offsets)))
