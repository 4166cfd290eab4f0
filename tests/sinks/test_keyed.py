import json
from datetime import date

import pytest

from faregate.datasets import RIDERSHIP, RIDERSHIP_TABLE
from faregate.sinks import keyed
from faregate.sinks.warehouse import SourceProgress
from faregate.sources.inputs import feed_batch
from tests.compare import collect_rows
from tests.made_up import feed_row, input_frame


def make_batch(spark, *rows):
    return feed_batch(input_frame(spark, "ridership_feed", list(rows)), RIDERSHIP)


def content(table):
    return collect_rows(table.read(), "station_complex", "ridership")


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(RIDERSHIP_TABLE)
    previous_day_row = feed_row(
        2, station_complex="earlier", transit_timestamp="2024-01-04T08:00:00"
    )
    keyed.reload(
        table, make_batch(spark, feed_row(1, station_complex="old"), previous_day_row)
    )
    return table


@pytest.fixture
def batch(spark):
    return make_batch(
        spark,
        feed_row(1, station_complex="old", ridership=None),
        feed_row(2, station_complex="new", ridership="many"),
        feed_row(3, station_complex="new", ridership="3"),
        feed_row(
            4,
            station_complex="new",
            ridership="4",
            transit_timestamp="2024-01-05 08:00:00Z",
        ),
    )


def reload_fifth(table, batch):
    keyed.reload_days(table, batch, date(2024, 1, 5), date(2024, 1, 6))


@pytest.mark.parametrize(
    "write, expected",
    [
        (keyed.reload, [("new", 3), ("old", None)]),
        (reload_fifth, [("earlier", 1), ("new", 3), ("old", None)]),
        (keyed.insert_new, [("earlier", 1), ("new", 3), ("old", 1)]),
        (keyed.upsert, [("earlier", 1), ("new", 4), ("old", None)]),
    ],
)
def test_writes_are_idempotent_and_preserve_unaffected_partitions(
    table, batch, write, expected
):
    previous_day_files = set(table.read([date(2024, 1, 4)]).inputFiles())
    for _ in range(2):
        write(table, batch)
        assert content(table) == expected
        ((record, errors),) = (
            keyed.get_quarantine_table(table.warehouse, RIDERSHIP_TABLE)
            .read()
            .collect()
        )
        assert (json.loads(record)["row_id"], errors) == (
            2,
            [("ridership", "many", "bad_number")],
        )
    assert write is keyed.reload or previous_day_files <= set(table.read().inputFiles())


@pytest.mark.parametrize(
    "write, new, old", [(keyed.insert_new, 3, 1), (keyed.upsert, 4, None)]
)
def test_batch_above_broadcast_threshold_produces_same_result(
    table, batch, monkeypatch, write, new, old
):
    monkeypatch.setattr(keyed, "SMALL_BATCH_ROWS", 1)
    write(table, batch)
    assert content(table) == [("earlier", 1), ("new", new), ("old", old)]


@pytest.mark.parametrize("write", [keyed.insert_new, keyed.upsert])
def test_empty_and_already_committed_batches_leave_rows_unchanged(
    spark, table, batch, write
):
    write(table, make_batch(spark), SourceProgress("feed", 3))
    write(table, batch, SourceProgress("feed", 3))
    assert content(table) == [("earlier", 1), ("old", 1)]


def test_strict_load_rejects_entire_batch_on_invalid_row(spark, table):
    with pytest.raises(keyed.InvalidRowError, match="null_key in payment_method"):
        keyed.insert_new(
            table,
            keyed.require_valid(
                make_batch(spark, feed_row(1), feed_row(2, payment_method=None))
            ),
        )
    assert content(table) == [("earlier", 1), ("old", 1)]


def test_invalid_rows_with_duplicate_keys_are_all_quarantined_and_not_loaded(
    spark, table
):
    keyed.reload(
        table,
        make_batch(spark, *(feed_row(row_id, transfers="?") for row_id in range(3))),
    )
    assert content(table) == [] and spark.table(RIDERSHIP_TABLE.name).count() == 0
    records = collect_rows(
        keyed.get_quarantine_table(table.warehouse, RIDERSHIP_TABLE).read(), "record"
    )
    assert [json.loads(record)["row_id"] for (record,) in records] == [0, 1, 2]
