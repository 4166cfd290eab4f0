from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from faregate.functions.parsing import (
    BOOLEAN_FORMAT,
    NUMBER_FORMAT,
    POINT_FORMAT,
    TIMESTAMP_FORMAT,
    time_in_range,
)
from tests.made_up import frame


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def assert_parses(spark, text_format, valid: dict, invalid: list):
    df = frame(spark, "text string", [(text,) for text in [*valid, *invalid, None]])
    text = col("text")
    rows = df.select(text, text_format.parse(text), text_format.accepts(text)).collect()
    assert {raw: value for raw, value, _ in rows} == valid | dict.fromkeys(
        [*invalid, None]
    )
    accepted = {raw: is_accepted for raw, _, is_accepted in rows if raw is not None}
    assert accepted == {raw: raw in valid for raw in [*valid, *invalid]}


def test_parses_timestamps_as_wall_clock_time(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    valid = {
        "2024-03-10T02:30:00.000": dst_gap_time,
        " 2024-03-10 02:30:00Z\r\n": dst_gap_time,
        "2024-03-10T02:30:00-05:00": dst_gap_time,
        "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    }
    invalid = [
        "",
        "2024",
        "2024-01-01",
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
    ]
    invalid += [
        "2024-1-1T00:00:00",
        "2024-01-01T00:00:00.1234567",
        "0000-01-01T00:00:00",
        "2024-01-01t00:00:00",
    ]
    assert_parses(spark, TIMESTAMP_FORMAT, valid, invalid)


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        "12": 12.0,
        " +1.5\t": 1.5,
        "1e3": 1000.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1E-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "1,204",
        "12d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "0x1p3",
        "1 2",
        "١",
        "\f1",
    ]
    assert_parses(spark, NUMBER_FORMAT, valid, invalid)


def test_parses_unambiguous_boolean_spellings(spark):
    valid = dict.fromkeys(["Yes", " yES\n", "y", "t", "tr", "on", "1"], True)
    valid |= dict.fromkeys(["No", "n", "f", "FALS", "of", "off", "0"], False)
    assert_parses(spark, BOOLEAN_FORMAT, valid, ["", "o", "maybe", "yess", "10", "yeſ"])


def test_parses_points_with_zero_or_two_coordinates(spark):
    def make_point(*coordinates):
        return Row(type="Point", coordinates=list(coordinates))

    valid = {
        '{"type":"Point","coordinates":[-73.5,40.75]}': make_point(-73.5, 40.75),
        '{"type": "Point", "coordinates": [1, 2]}': make_point(1.0, 2.0),
        '{"coordinates":[1e-7, 2.5E3],"bbox":[0,0,9,9],"type":"\\u0050oint"}': make_point(
            1e-7, 2500.0
        ),
        '{"type":"Point","coordinates":[ ]}': make_point(),
    }
    # These inputs are intentionally malformed.
    invalid = [
        "",
        "[1,2]",
        '{"type":"Point"}',
        '{"type":"LineString","coordinates":[[1,2],[3,4]]}',
        '{"type":"Point","coordinates":[1]}',
        '{"type":"Point","coordinates":[1,null]}',
        '{"type":"Point","coordinates":["1","2"]}',
        '{"type":"Point","coordinates":"[1,2]"}',
        '{"type":"Point","coordinates":[01,2]}',
        '{"type":"Point","coordinates":[1,2',
        '{"type":"Point","coordinates":[1,2]}}',
        '{"type":"Point","coordinates":[1,2]},{}] junk',
        '{"type":"Point","coordinates":[1,2]},{"type":"0"}] junk',
        "{'type':'Point','coordinates':[1,2]}",
    ]
    assert_parses(spark, POINT_FORMAT, valid, invalid)


@pytest.mark.parametrize(
    "since, until",
    [("2024-01-02", "2024-01-04"), ("2024-01-02 12:00", "2024-01-03 12:00")],
)
def test_string_range_filter_matches_timestamp_comparison(spark, since, until):
    times = [
        datetime(2024, 1, day, hour) for day in range(1, 6) for hour in (0, 11, 12, 23)
    ]
    texts = {
        pad + time.isoformat(separator): time
        for time in times
        for pad in ("", "\t")
        for separator in "T "
    }
    filtered = frame(spark, "text string", [(text,) for text in texts]).where(
        time_in_range(col("text"), since, until)
    )
    start = datetime.fromisoformat(since)
    end = datetime.fromisoformat(until)
    assert {row.text for row in filtered.collect()} == {
        text for text, time in texts.items() if start <= time < end
    }
