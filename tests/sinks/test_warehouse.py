from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from faregate.datasets import INT, TIMESTAMP, TableSpec, build_schema
from faregate.sinks.warehouse import FOLDERS_PER_DAY, SourceProgress, Table, Warehouse
from tests.compare import collect_rows
from tests.made_up import frame

EVENTS = TableSpec(
    "demo.events", build_schema(time=TIMESTAMP, n=INT), time_column="time"
)


def events(spark, *days_and_numbers):
    return frame(
        spark,
        "time timestamp_ntz, n int",
        [(datetime(2024, 1, day), n) for day, n in days_and_numbers],
    )


def numbers(df):
    return [n for (n,) in collect_rows(df, "n")]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(EVENTS)
    table.replace(events(spark, (1, 1), (2, 2), (3, 3)))
    return table


def test_view_reflects_latest_commit_while_dataframes_keep_their_snapshot(spark, table):
    snapshot_df = table.read()
    table.append(events(spark, (1, 4)))
    assert numbers(spark.table(EVENTS.name)) == numbers(table.read()) == [1, 2, 3, 4]
    assert numbers(spark.table(EVENTS.name).where("transit_day = '2024-01-01'")) == [
        1,
        4,
    ]
    assert numbers(table.read_last_written()) == [4]
    table.truncate()
    assert numbers(spark.table(EVENTS.name)) == numbers(table.read()) == []
    assert numbers(snapshot_df) == [1, 2, 3]


def test_replace_days_preserves_files_in_other_partitions(spark, table):
    first_day_files = table.read([date(2024, 1, 1)]).inputFiles()
    table.replace_days(events(spark, (2, 20)), {date(2024, 1, 2), date(2024, 1, 3)})
    assert numbers(spark.table(EVENTS.name)) == [1, 20]
    assert len(first_day_files) == 1 and first_day_files[0] in table.read().inputFiles()
    with pytest.raises(ValueError, match="2024-01-01"):
        table.replace_days(events(spark, (1, 10)), {date(2024, 1, 2)})


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = events(spark, (1, 7), (2, 8)).withColumn(
        "n", when(col("n") < 8, 0).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, SourceProgress("feed", 5))
    assert numbers(spark.table(EVENTS.name)) == numbers(table.read()) == [1, 2, 3]
    assert not table.has_absorbed(SourceProgress("feed", 5))


def test_rows_and_progress_persist_across_sessions(spark, table):
    table.append(events(spark), SourceProgress("feed", 7))
    table.append(events(spark, (4, 4)), SourceProgress("stream", 0))
    reopened = Warehouse(spark.newSession(), table.warehouse.root).table(EVENTS)
    assert numbers(reopened.read()) == [1, 2, 3, 4]
    assert [
        reopened.has_absorbed(SourceProgress("feed", position))
        for position in (6, 7, 8)
    ] == [True, True, False]
    assert not any(
        map(
            reopened.has_absorbed,
            [None, SourceProgress("stream", 1), SourceProgress("another", 0)],
        )
    )
    reopened.replace(events(spark))
    assert reopened.position_of("feed") is None


def test_concurrent_write_conflict_fails_later_commit(spark, table, monkeypatch):
    def write_after_concurrent_commit(df):
        table.warehouse.table(EVENTS).append(events(spark, (5, 5)))
        return Table._write(table, df)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(events(spark, (6, 6)))
    assert numbers(table.read()) == [1, 2, 3, 5]


def test_metadata_columns_can_be_added_to_existing_table(spark, table):
    extended_table = table.warehouse.table(EVENTS.with_bookkeeping(run=INT))
    extended_table.append(events(spark, (1, 4)).withColumn("run", lit(2)))
    assert collect_rows(extended_table.read(), "n", "run") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 2),
    ]
    assert spark.table(EVENTS.name).columns == ["time", "n", "transit_day"]


def test_handles_special_characters_in_path_and_edge_case_dates(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "the team's data")).table(EVENTS)
    timestamps = ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
    df = frame(spark, "time string", [(ts,) for ts in timestamps]).select(
        col("time").cast(TIMESTAMP)
    )
    table.replace(df)
    assert table.days() == {date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)}
    assert collect_rows(
        spark.table(EVENTS.name).select(col("time").cast("string"))
    ) == [(ts,) for ts in timestamps]


def test_compaction_merges_fragmented_partitions_and_preserves_rows_and_progress(
    spark, table
):
    table.append(events(spark, (1, 4)), SourceProgress("feed", 2))
    unfragmented_files = set(
        table.read([date(2024, 1, 2), date(2024, 1, 3)]).inputFiles()
    )
    table.compact()
    assert len(set(table.read().inputFiles()) - unfragmented_files) == 1
    assert numbers(spark.table(EVENTS.name)) == [1, 2, 3, 4]
    assert numbers(table.read_last_written()) == [4] and table.position_of("feed") == 2


def test_folder_count_stays_bounded_across_many_small_appends(spark, table):
    for number in range(4, 24):
        table.append(
            events(spark, (1, number), (2, -number)), SourceProgress("feed", number)
        )
        assert len(table.last_commit.folders) <= 2 * FOLDERS_PER_DAY + 1
        assert numbers(table.read_last_written()) == [-number, number]
    reopened = table.warehouse.table(EVENTS)
    assert (
        numbers(reopened.read()) == [*range(-23, -3), *range(1, 24)]
        and reopened.position_of("feed") == 23
    )
