from datetime import datetime

import pytest

from faregate.plans.incremental import incremental_daily_refresh
from tests.compare import collect_rows
from tests.made_up import revision, station, stored_row

FIFTH, SIXTH, SEVENTH = (datetime(2024, 1, day) for day in (5, 6, 7))
STORED = [
    stored_row(),
    stored_row(payment_method="tap"),
    stored_row(transit_timestamp=SIXTH),
]


@pytest.fixture
def run(spark, warehouse, inputs_from):
    def run_refresh(
        revisions=(), stored=STORED, job=incremental_daily_refresh, **flags
    ):
        stations = [station("Alder Sq", **flags)]
        data_dir = inputs_from(
            stored_ridership=stored,
            stored_wifi=stations,
            ridership_revisions=list(revisions),
        )
        return job(spark, data_dir, warehouse=warehouse.root)

    return run_refresh


def days(daily_df):
    return collect_rows(daily_df, "transit_date", "ridership", "refreshed")


def test_rewrites_only_revised_date_partitions(spark, run):
    revisions = [
        revision(1, ridership="8"),
        revision(2, transit_timestamp=str(SIXTH), ridership="?"),
    ]
    first_run_df = run(revisions)
    second_run_df = run(revisions)
    assert days(second_run_df) == [(FIFTH, 9.0, True), (SIXTH, 1.0, False)]
    (unchanged_file,) = set(first_run_df.inputFiles()) & set(second_run_df.inputFiles())
    assert "2024-01-06" in unchanged_file
    assert collect_rows(spark.table("quarantine.subway_ridership"), "problems") == [
        ([("ridership", "?", "bad_number")],)
    ]


def test_revisions_accumulate_across_runs_and_stale_revisions_are_ignored(run):
    run(
        [
            revision(5, ridership="8"),
            revision(6, transit_timestamp=str(SIXTH), ridership="3"),
        ]
    )
    second_batch = [
        revision(7, payment_method="tap", ridership="20"),
        revision(2, ridership="100"),
    ]
    assert days(run(second_batch)) == [(FIFTH, 28.0, True), (SIXTH, 3.0, False)]


def test_reflects_inserted_updated_and_deleted_stored_days_without_refreshed_flag(run):
    run([revision(1, ridership="8")])
    stored_rows = [
        stored_row(),
        stored_row(payment_method="tap", ridership=2.0),
        stored_row(transit_timestamp=SEVENTH),
    ]
    assert days(run(stored=stored_rows)) == [
        (FIFTH, 10.0, False),
        (SEVENTH, 1.0, False),
    ]
