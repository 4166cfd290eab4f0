import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from faregate.functions import wallclock
from faregate.functions.geo import (
    EARTH_RADIUS_M,
    flatten_point,
    haversine_distance_m,
    is_valid_point,
)
from faregate.functions.names import (
    split_line_names,
    extract_line_names,
    normalise_name,
)
from tests.made_up import frame, point


@pytest.mark.parametrize(
    "zone", ["UTC", "America/New_York", "America/Havana", "Asia/Kathmandu"]
)
def test_calendar_buckets_ignore_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    times = frame(spark, "time timestamp_ntz", [(datetime(2024, 3, 10, 4, 30, 0, 1),)])
    row = times.select(
        wallclock.day_start("time"),
        wallclock.week_start("time"),
        wallclock.iso_weekday("time"),
        wallclock.at_hour("time", lit(2)),
        wallclock.micros_between(wallclock.timestamp_lit("2024-03-09 23:30"), "time"),
    ).first()
    five_hours = 5 * wallclock.MICROS_PER_HOUR
    assert tuple(row) == (
        datetime(2024, 3, 10),
        date(2024, 3, 4),
        7,
        datetime(2024, 3, 10, 2),
        five_hours + 1,
    )


def test_distinguishes_empty_and_null_points(spark):
    input_points = [point(1.0, 2.0), point(), None, point(181.0, 0.0)]
    points = frame(
        spark,
        "p struct<type: string, coordinates: array<double>>",
        [(p,) for p in input_points],
    )
    assert list(
        map(
            tuple,
            points.select(*flatten_point(col("p")), is_valid_point(col("p"))).collect(),
        )
    ) == [
        (1.0, 2.0, False, True),
        (None, None, True, False),
        (None, None, None, False),
        (181.0, 0.0, False, False),
    ]


@pytest.mark.parametrize(
    "ends, degrees",
    [
        ((0, 0, 0, 90), 90),
        ((179.5, 0, -179.5, 0), 1),
        ((10, 20, -170, -20), 180),
        ((5, 5, 5, 5), 0),
    ],
)
def test_great_circle_distance(spark, ends, degrees):
    (metres,) = spark.range(1).select(haversine_distance_m(*map(lit, ends))).first()
    assert metres == pytest.approx(EARTH_RADIUS_M * math.radians(degrees))


def test_normalise_name_keeps_only_letters_and_digits(spark):
    expected = {
        "Café  St. (A,C)": "cafest",
        "ＳＱ ½-ﬁve": "sq12five",
        "Børé": "bre",
        "(A) Hill": "",
        "A（B": "ab",
    }
    names = frame(spark, "name string", [(name,) for name in expected])
    assert dict(names.select("name", normalise_name("name")).collect()) == expected


def test_splits_and_extracts_line_names(spark):
    names = ["Old (West) Sq (A, C) ", "Sq"]
    columns = [
        split_line_names(lit(" B , a,,B,\tC")),
        *(extract_line_names(lit(name)) for name in names),
    ]
    assert tuple(spark.range(1).select(*columns).first()) == (
        ["B", "a", "\tC"],
        ["A", "C"],
        [],
    )
