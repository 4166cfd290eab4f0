from datetime import datetime

import pytest

from faregate.datasets import DAILY_TABLE, RIDERSHIP_TABLE
from faregate.sinks.warehouse import Table
from faregate.sources.inputs import INPUT_SCHEMAS
from faregate.sources.pages import pandas_page_transform
from faregate.streaming import tables, totals
from faregate.streaming.inbox import Inbox
from tests.compare import collect_rows
from tests.made_up import (
    NOON,
    feed_row,
    input_frame,
    point,
    record,
    response,
    revision,
    station,
)


def test_rerun_processes_only_new_feed_rows(spark, warehouse, inputs_from):
    for row_count in (2, 2, 5):
        data_dir = inputs_from(
            ridership_feed=[feed_row(row_id - 3) for row_id in range(row_count)]
        )
        state_df = totals.stream_complex_freshness(
            spark, data_dir, warehouse=warehouse.root, deliveries=2
        )
        assert collect_rows(state_df, "row_count") == [(row_count,)]


def test_rerun_applies_late_correction_with_lower_revision_id(
    spark, warehouse, inputs_from
):
    corrections = [revision(1), revision(9), revision(4, station_complex="Birch St")]
    for row_count, expected in [(2, [(9,)]), (3, [(4,), (9,)])]:
        data_dir = inputs_from(ridership_revisions=corrections[:row_count])
        corrected_df = tables.stream_upsert_ridership(
            spark, data_dir, warehouse=warehouse.root, deliveries=1
        )
        assert collect_rows(corrected_df, "revision_id") == expected


def make_stream_feeder(warehouse, table_name, batch_handler):
    """Return a function that writes rows to an input table's inbox and processes all pending data."""
    inbox = Inbox(
        warehouse.spark, warehouse.stream_folder(table_name), INPUT_SCHEMAS[table_name]
    )

    def feed(delivery_name, *rows):
        inbox.deliver(
            delivery_name, input_frame(warehouse.spark, table_name, list(rows))
        )
        inbox.catch_up(batch_handler)

    return feed


def test_two_streams_can_interleave_writes_to_same_table(warehouse):
    feed_pages = make_stream_feeder(
        warehouse, "ridership_pages", tables.make_page_handler(warehouse)
    )
    feed_corrections = make_stream_feeder(
        warehouse,
        "ridership_revisions",
        tables.make_ridership_correction_handler(warehouse),
    )
    feed_pages("first", response(1, [record()]))
    feed_corrections("first", revision(1, ridership="7"))
    feed_corrections("empty")
    feed_pages("second", response(2, [record(), record(station_complex="Birch St")]))
    stored_df = warehouse.table(tables.REVISED_RIDERSHIP_TABLE).read()
    assert collect_rows(stored_df, "station_complex", "ridership") == [
        ("Alder Sq", 7.0),
        ("Birch St", 1.0),
    ]


def test_streaming_load_writes_pandas_transform_output(warehouse):
    transform = pandas_page_transform(
        lambda page_pdf: page_pdf.iloc[1:].assign(georeference=[point(1, 2)])
    )
    feed = make_stream_feeder(
        warehouse,
        "ridership_pages",
        tables.make_page_handler(warehouse, transform=transform),
    )
    feed("first", response(1, [record(ridership="1"), record(ridership="2")]))
    assert collect_rows(
        warehouse.table(RIDERSHIP_TABLE).read(), "ridership", "georeference.coordinates"
    ) == [(2, [1, 2])]


def test_coverage_flags_reflect_latest_revision_after_each_batch(spark, warehouse):
    def make_revision(revision_id, at_t):
        other_carriers = {"sprint": "No", "t_mobile": "No", "verizon": "No"}
        return station(
            "Sq", revision_id=revision_id, issued_at=NOON, at_t=at_t, **other_carriers
        )

    feed = make_stream_feeder(
        warehouse, "wifi_revisions", tables.make_station_correction_handler(warehouse)
    )
    for revision_id, at_t, expected in [
        (1, "Yes", (True, 1)),
        (4, "No", (False, 4)),
        (2, "Yes", (False, 4)),
    ]:
        feed(f"change-{revision_id}", make_revision(revision_id, at_t))
        assert collect_rows(
            spark.table(tables.COMPLEX_FLAGS.name),
            "provider_available",
            "last_revision_id",
        ) == [expected]


def test_daily_totals_include_late_rows_and_ignore_late_duplicates(spark, warehouse):
    stations_df = input_frame(spark, "stored_wifi", [station("Alder Sq")])
    feed = make_stream_feeder(
        warehouse,
        "ridership_feed",
        totals.make_daily_totals_handler(warehouse, stations_df),
    )
    feed("first", feed_row(1), feed_row(2, transit_timestamp="2025-06-01T00:00:00"))
    (june_file,) = (
        file
        for file in spark.table(DAILY_TABLE.name).inputFiles()
        if "2025-06-01" in file
    )
    feed(
        "second",
        feed_row(3, ridership="100"),
        feed_row(4, payment_method="tap", ridership="2"),
    )
    assert june_file in spark.table(DAILY_TABLE.name).inputFiles()
    assert collect_rows(spark.table(DAILY_TABLE.name), "transit_date", "ridership") == [
        (datetime(2024, 1, 5), 3.0),
        (datetime(2025, 6, 1), 1.0),
    ]
