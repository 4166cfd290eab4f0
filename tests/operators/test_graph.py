import random

from faregate.operators.graph import connected_components, compute_hop_counts
from faregate.operators.skew import SLICE_ROWS_SETTING
from tests.brute_force import find_components
from tests.compare import collect_groups
from tests.made_up import frame


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(0)
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1_000, n) for n in range(1_001, 1_200)]
    random_edges = [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + [(5, 4), (3_000, 3_000)]
    nodes = {node for edge in edges for node in edge} | {4_000}
    nodes_df = frame(spark, "n int", [(n,) for n in nodes])
    components_df = connected_components(
        nodes_df, "n", frame(spark, "a int, b int", edges)
    )
    assert collect_groups(components_df, "component", "n") == find_components(
        nodes, edges
    )


def test_hop_counts_match_breadth_first_search(spark):
    rng = random.Random(1)
    chain = {(member, group) for group in range(12) for member in (group, group + 1)}
    memberships = (
        chain
        | {(rng.randrange(12, 70), rng.randrange(20, 60)) for _ in range(90)}
        | {(12, 20)}
    )
    expected, level = {0: 0}, 0
    while level in expected.values():
        frontier_groups = {
            group for member, group in memberships if expected.get(member) == level
        }
        level += 1
        expected = {
            member: level for member, group in memberships if group in frontier_groups
        } | expected
    hops_df = compute_hop_counts(
        frame(spark, "m int, g int", memberships),
        "m",
        "g",
        frame(spark, "m int", [(0,)]),
    )
    assert dict(hops_df.collect()) == expected
    assert len(expected) < len({member for member, _ in memberships})


def test_slicing_high_degree_nodes_preserves_components(spark, set_conf):
    set_conf(SLICE_ROWS_SETTING, 20)
    edges = [(hub, n) for hub in (0, 1_000) for n in range(hub + 1, hub + 300)] + [
        (5_000, 5_001)
    ]
    nodes = {node for edge in edges for node in edge}
    nodes_df = frame(spark, "n int", [(n,) for n in nodes])
    components_df = connected_components(
        nodes_df, "n", frame(spark, "a int, b int", edges)
    )
    assert collect_groups(components_df, "component", "n") == find_components(
        nodes, edges
    )
    assert "_slice" in components_df._jdf.queryExecution().analyzed().toString()


def test_slicing_skewed_groups_preserves_hop_counts(spark, set_conf):
    set_conf(SLICE_ROWS_SETTING, 20)
    memberships = [(n, 0) for n in range(200)] + [(n, 1) for n in range(100, 300)]
    hops_df = compute_hop_counts(
        frame(spark, "m int, g int", memberships),
        "m",
        "g",
        frame(spark, "m int", [(0,)]),
    )
    assert dict(hops_df.collect()) == {n: (n > 0) + (n >= 200) for n in range(300)}
    assert "_slice" in hops_df._jdf.queryExecution().analyzed().toString()


def test_origin_without_groups_reaches_only_itself(spark):
    hops_df = compute_hop_counts(
        frame(spark, "m int, g int", [(1, 1), (2, 1)]),
        "m",
        "g",
        frame(spark, "m int", [(0,)]),
    )
    assert dict(hops_df.collect()) == {0: 0}
