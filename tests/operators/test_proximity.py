import random

import pytest

from faregate.operators import proximity
from faregate.operators.cell_search import CELL_TARGETS_SETTING
from faregate.operators.proximity import (
    find_nearest_with_other_label,
    join_within_distance,
    build_proximity_edges,
    aggregate_within_distance,
)
from tests.brute_force import find_components, metres_between
from tests.compare import collect_rows
from tests.made_up import frame


def random_places(seed, count, num_labels):
    """Generate labelled points in a dense cluster, a town-sized area, across the antimeridian and near the North Pole."""
    rng = random.Random(seed)
    region_samplers = [
        lambda: (10 + rng.random() / 5_000, 50 + rng.random() / 5_000),
        lambda: (9.98 + rng.random() / 20, 49.98 + rng.random() / 20),
        lambda: (rng.choice([1, -1]) * (180 - rng.random() / 100), rng.random() / 30),
        lambda: (rng.uniform(-180, 180), 90 - rng.random() / 60),
    ]
    return [
        (f"L{rng.randrange(num_labels)}", *rng.choice(region_samplers)())
        for _ in range(count)
    ]


def places(spark, rows):
    return frame(spark, "label string, lon double, lat double", rows)


@pytest.fixture(params=[5, 1_000], ids=["subdivided", "flat"])
def any_cell_size(request, set_conf):
    set_conf(CELL_TARGETS_SETTING, request.param)


@pytest.mark.parametrize("labels", [3, 90], ids=["shared labels", "mostly lone labels"])
def test_aggregate_within_distance_counts_each_point_and_label_once(
    spark, any_cell_size, labels
):
    centres = random_places(1, 60, 1)
    targets = [
        (*point, weight) for weight, point in enumerate(random_places(2, 200, labels))
    ]
    neighbours = {
        centre[1:]: [t for t in targets if metres_between(centre[1:], t[1:3]) <= 500]
        for centre in centres
    }
    expected = [
        (*coords, len({t[0] for t in matches}), sum(t[3] for t in matches))
        for coords, matches in neighbours.items()
        if matches
    ]
    targets_df = frame(
        spark, "label string, lon double, lat double, weight int", targets
    )
    assert collect_rows(
        aggregate_within_distance(places(spark, centres), targets_df, 500, ["weight"])
    ) == sorted(expected)


def test_tiled_distance_join_returns_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_TILE_PLACES", 5)
    queries = random_places(6, 120, 3)
    targets = random_places(7, 200, 3)
    expected = [
        (*q, *t)
        for q in queries
        for t in targets
        if metres_between(q[1:], t[1:]) <= 500
    ]
    pairs_df = join_within_distance(places(spark, queries), places(spark, targets), 500)
    assert collect_rows(pairs_df.drop("distance_m")) == sorted(expected)


def test_nearest_with_other_label_matches_brute_force(spark, any_cell_size):
    queries, targets = random_places(3, 120, 3), random_places(4, 200, 3)
    targets += [("tied", *targets[0][1:]), ("A tie", *targets[0][1:])]
    expected = {}
    for query in queries:
        distance_m, label = min(
            (metres_between(query[1:], t[1:]), t[0])
            for t in targets
            if t[0] != query[0]
        )
        if distance_m <= 400:
            expected[query] = (label, pytest.approx(distance_m, abs=1e-6))
    actual = find_nearest_with_other_label(
        places(spark, queries), places(spark, targets), 400
    ).collect()
    assert {row[:3]: row[3:] for row in actual} == expected
    assert len(actual) == len(expected) < len(queries)


def test_proximity_edges_preserve_connected_components(spark, any_cell_size):
    rows = random_places(5, 300, 5_000)
    labels = {row[0] for row in rows}
    brute_force_edges = [
        (a[0], b[0]) for a in rows for b in rows if metres_between(a[1:], b[1:]) <= 300
    ]
    edges = build_proximity_edges(places(spark, rows), 300).collect()
    assert find_components(labels, edges) == find_components(labels, brute_force_edges)
    assert len(edges) < len(brute_force_edges) / 5
