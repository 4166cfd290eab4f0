"""Connected components and breadth-first search implemented as iterative joins.

Each iteration is staged in the shared folder, which truncates lineage and limits executor loss to one iteration.
Joins are salted to spread a high-degree node, a giant component or a large group over many tasks.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from faregate.operators.skew import salted_join
from faregate.session import stage

# Number of parent pointers each node follows in one contraction step.
_POINTER_JUMPS = 3


def connected_components(
    nodes: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` label to ``nodes``, shared by two nodes if and only if a path connects them.

    ``edges`` has the columns ``a`` and ``b``. Each contraction step points every node at its neighbour
    with the lowest hash and merges nodes whose pointers lead to the same target. Reseeding the hash at
    each step shrinks any graph, including long chains, by a constant fraction on average, so the
    number of steps is logarithmic and the edge count never grows (Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    mappings: list[DataFrame] = []
    edges = _stage_edges(edges)
    # Upper bound on both node degree and component size.
    max_key_rows = edges.count() + 1
    while not edges.isEmpty():
        mapping = _merge_step(edges, max_key_rows, seed=len(mappings))
        mappings.append(mapping)
        # Keep the original endpoints so that edges between two large components can still be salted.
        endpoints = edges.withColumns({"old_a": col("a"), "old_b": col("b")})
        edges = _stage_edges(
            _relabel(
                _relabel(endpoints, "a", mapping, max_key_rows),
                "b",
                mapping,
                max_key_rows,
            )
        )

    labelled = nodes.withColumn("component", col(node_column))
    if not mappings:
        return labelled
    # Compose the mappings in reverse order, so that each join is only as large as its own step.
    final_mapping = reduce(
        lambda acc, earlier: _relabel(earlier, "target", acc, max_key_rows),
        reversed(mappings),
    )
    return _relabel(labelled, "component", final_mapping, max_key_rows)


def _stage_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.where(col("a") != col("b"))
    return stage(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
        "edges",
    )


def _merge_step(edges: DataFrame, max_key_rows: int, seed: int) -> DataFrame:
    """Map each ``source`` node to a ``target`` in the same component."""

    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("source"),
        least(sort_key("a"), sort_key("b")).alias("low"),
    )
    parents = stage(
        endpoints.groupBy("source").agg(F.min("low")["node"].alias("target")), "hooks"
    )
    return reduce(
        lambda acc, _: _relabel(acc, "target", parents, max_key_rows),
        range(_POINTER_JUMPS - 1),
        parents,
    )


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, max_key_rows: int
) -> DataFrame:
    lookup = mapping.select(col("source").alias(column), col("target").alias("_label"))
    joined = salted_join(
        df, lookup, [column], df.columns, "left", max_key_rows=max_key_rows
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def compute_hop_counts(
    memberships: DataFrame, member: str, group: str, origins: DataFrame
) -> DataFrame:
    """Return the minimum ``hops`` from any origin to each reachable member, with 0 for the origins.

    Any two members of a group are one hop apart. The search traverses groups through their shared
    members, so member pairs within a group are never materialised. ``memberships`` must have
    distinct rows, and ``origins`` must have the ``member`` column.
    """
    memberships = stage(memberships.select(member, group), "memberships")
    join = partial(
        salted_join,
        spread_by=[member, group],
        how="left_semi",
        max_key_rows=memberships.count(),
    )
    shared_members = memberships.groupBy(member).count().where(col("count") > 1)
    shared_memberships = stage(
        join(memberships, stage(shared_members, "members"), [member]), "crossings"
    )

    levels: list[DataFrame] = []
    frontier = stage(
        join(memberships, origins, [member]).select(group).distinct(), "frontier"
    )
    while not frontier.isEmpty():
        levels.append(frontier)
        frontier_members = (
            join(shared_memberships, frontier, [group]).select(member).distinct()
        )
        adjacent_groups = (
            join(shared_memberships, frontier_members, [member])
            .select(group)
            .distinct()
        )
        # In an undirected graph, any already visited neighbour is in the last two levels.
        frontier = stage(
            adjacent_groups.join(
                reduce(DataFrame.union, levels[-2:]), group, "left_anti"
            ),
            "frontier",
        )

    reached = origins.select(member, lit(0).alias("hops"))
    if levels:
        group_hops = (
            level.withColumn("hops", lit(hops))
            for hops, level in enumerate(levels, start=1)
        )
        member_hops = join(
            memberships, reduce(DataFrame.union, group_hops), [group], how="inner"
        )
        reached = reached.union(member_hops.select(member, "hops"))
    return reached.groupBy(member).agg(F.min("hops").alias("hops"))
