"""Brute-force reference implementations for testing the distributed algorithms."""

import math
import re
import unicodedata


def find_components(nodes, edges) -> set[frozenset]:
    component = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def metres_between(a, b) -> float:
    """Return the great-circle distance between two (longitude, latitude) points, using their unit vectors."""

    def to_unit_vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def normalise_name(name: str) -> str:
    return re.sub(
        "[^a-z0-9]", "", unicodedata.normalize("NFKD", name.partition("(")[0]).lower()
    )
