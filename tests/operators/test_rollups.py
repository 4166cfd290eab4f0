from datetime import datetime

from faregate.operators.rollups import complex_flags, daily_ridership_by_flags
from tests.compare import collect_rows
from tests.made_up import frame


def test_daily_ridership_by_flags_matches_expected_totals(spark):
    stations_df = frame(
        spark,
        "station_complex string, historical boolean, att boolean, sprint boolean, t_mobile boolean, verizon boolean",
        [
            ("two stations", True, False, False, False, False),
            ("two stations", False, False, False, False, True),
            ("unserved", False, False, False, False, False),
            ("unknown", None, False, None, False, False),
            ("unknown", None, None, False, False, False),
            ("one carrier", False, None, True, None, None),
            ("half known", None, False, None, False, False),
            ("half known", False, False, False, False, False),
            ("no riders", True, True, True, True, True),
        ],
    )
    first_day = datetime(2024, 1, 1)
    second_day = datetime(2024, 1, 2)
    ridership_df = frame(
        spark,
        "transit_timestamp timestamp_ntz, station_complex string, ridership double",
        [
            (first_day, "two stations", 10),
            (datetime(2024, 1, 1, 23, 59, 59), "two stations", 5),
            (first_day, "unserved", 7),
            (first_day, "unknown", 3),
            (first_day, "half known", 2),
            (first_day, "Two Stations", 100),
            (second_day, "two stations", 1),
            (second_day, "two stations", None),
            (second_day, "one carrier", None),
        ],
    )
    assert collect_rows(
        daily_ridership_by_flags(ridership_df, complex_flags(stations_df))
    ) == [
        (first_day, None, None, 3.0),
        (first_day, False, False, 9.0),
        (first_day, True, True, 15.0),
        (second_day, False, True, None),
        (second_day, True, True, 1.0),
    ]
