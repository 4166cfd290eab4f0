"""A built-in station page transform, which also serves as an example of writing one with pandas."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

from faregate.datasets import STATIONS
from faregate.functions.parsing import DECIMAL_PATTERN
from faregate.sources.pages import pandas_page_transform


@pandas_page_transform
def locate_wifi_stations(page: pd.DataFrame) -> pd.DataFrame:
    """Select known fields, drop records with null ``wifi_available``, and fill empty points from the coordinates."""
    page = (
        page.reindex(columns=STATIONS.fields)
        .astype(object)
        .rename(columns={"at_t": "att"})
    )
    page = page[page["wifi_available"].notna()]
    return page.assign(
        station_name=page["station_name"].where(
            page["station_name"].notna(), page["station_complex"]
        ),
        georeference=list(
            map(
                _fill_point_coordinates,
                page["georeference"],
                page["longitude"],
                page["latitude"],
            )
        ),
    )


def _fill_point_coordinates(
    point: str, longitude: object, latitude: object
) -> str | dict:
    if _is_number(longitude) and _is_number(latitude) and _is_empty_point(point):
        return {"type": "Point", "coordinates": [float(longitude), float(latitude)]}
    return point


def _is_number(value: object) -> bool:
    is_decimal = isinstance(value, str) and re.fullmatch(
        DECIMAL_PATTERN, value.strip(" \t\r\n"), re.ASCII
    )
    return bool(is_decimal) and math.isfinite(float(value))


def _is_empty_point(text: str) -> bool:
    try:
        point = json.loads(text)
    except ValueError:
        return False
    return (
        isinstance(point, dict)
        and point.get("type") == "Point"
        and point.get("coordinates") == []
    )
