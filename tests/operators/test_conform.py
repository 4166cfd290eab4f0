from datetime import datetime

import pytest
from pyspark.sql import Row

from faregate.datasets import BIGINT, RIDERSHIP, STATIONS, TEXT, build_schema
from faregate.operators.conform import RawBatch, align_to_schema
from faregate.sources.inputs import feed_batch
from tests.compare import collect_rows
from tests.made_up import feed_row, frame, input_frame


def stations(spark, *rows):
    defaults = {"station_complex": "Alder Sq", "lines": "A"}
    feed_rows = [defaults | row | {"row_id": row_id} for row_id, row in enumerate(rows)]
    return feed_batch(input_frame(spark, "wifi_feed", feed_rows), STATIONS)


def test_station_name_defaults_to_complex_name_only_when_null(spark):
    batch = stations(spark, {}, {"station_name": ""}, {"station_name": "null"})
    assert collect_rows(batch.accepted(), "row_id", "station_name") == [
        (0, "Alder Sq"),
        (1, ""),
        (2, "null"),
    ]


def test_missing_points_are_empty_for_stations_and_null_for_ridership(spark):
    station_batch = stations(spark, {}, {"georeference": "null", "location": "null"})
    assert (
        collect_rows(station_batch.accepted(), "georeference", "location")
        == [(Row(type="Point", coordinates=[]), None)] * 2
    )
    ridership_batch = feed_batch(
        input_frame(spark, "ridership_feed", [feed_row(1, georeference="null")]),
        RIDERSHIP,
    )
    assert collect_rows(ridership_batch.accepted(), "georeference") == [(None,)]


def test_rejected_rows_list_all_errors_with_source_column_names(spark):
    batch = stations(
        spark,
        {"station_complex": None, "at_t": "maybe", "latitude": "1,5"},
        {"at_t": "Yes"},
    )
    ((row_id, problems),) = collect_rows(batch.rejected(), "row_id", "problems")
    assert row_id == 0
    assert problems == [
        ("station_complex", None, "null_key"),
        ("latitude", "1,5", "bad_number"),
        ("at_t", "maybe", "bad_flag"),
    ]
    assert collect_rows(batch.accepted(), "row_id", "att") == [(1, True)]


def test_missing_columns_are_null_and_unknown_columns_raise(spark):
    raw_df = frame(
        spark, "n int, lines string, station_complex string", [(1, "A", "Alder Sq")]
    )
    assert collect_rows(
        RawBatch(raw_df, STATIONS, ("n",)).accepted(), "station_name", "att"
    ) == [("Alder Sq", None)]
    with pytest.raises(ValueError, match="kiosk"):
        RawBatch(raw_df.withColumnRenamed("lines", "kiosk"), STATIONS, ("n",))


def test_time_range_includes_start_and_excludes_end(spark):
    timestamps = [
        "2023-12-31T23:59:59.999999",
        "2024-01-01T00:00:00",
        "2024-01-02T00:00:00",
        "2024-01-01 junk",
    ]
    feed_df = input_frame(
        spark,
        "ridership_feed",
        [feed_row(i, transit_timestamp=ts) for i, ts in enumerate(timestamps)],
    )
    batch = feed_batch(feed_df, RIDERSHIP).between("2024-01-01", "2024-01-02")
    assert collect_rows(batch.accepted(), "row_id") == [(1,)]
    assert collect_rows(batch.rejected(), "row_id") == [(3,)]
    assert collect_rows(batch.keys(), "transit_timestamp") == [(datetime(2024, 1, 1),)]


def test_align_to_schema_matches_by_name_without_casting(spark):
    schema = build_schema(a=BIGINT, b=TEXT, c=TEXT)
    assert collect_rows(
        align_to_schema(frame(spark, "c string, a bigint", [("x", 1)]), schema)
    ) == [(1, None, "x")]
    with pytest.raises(ValueError, match="a string"):
        align_to_schema(frame(spark, "a string", [("1",)]), schema)
