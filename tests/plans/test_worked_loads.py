"""Feed load and data quality tests on a small dataset, with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from faregate.plans import coverage_changes, feed_quality, page_quality, scans
from tests.compare import collect_rows
from tests.made_up import (
    NOON,
    feed_row,
    record,
    response,
    revision,
    station,
    stored_row,
    write_inputs,
)

ALDER = "Alder Sq"
BIRCH = "Birch St"
CEDAR = "Cedar Av"
NEW_YEARS_EVE = date(2023, 12, 31)
FOURTH = date(2024, 1, 4)
FIFTH = date(2024, 1, 5)
NINTH = date(2024, 1, 9)
SIXTH = datetime(2024, 1, 6)
EIGHTH = datetime(2024, 1, 8)
NO_CARRIER = {"at_t": "No", "sprint": "No", "t_mobile": "No", "verizon": "No"}

TABLES = {
    "stored_ridership": [
        stored_row(ridership=10.0, borough="North"),
        stored_row(
            transit_timestamp=datetime(2024, 1, 4, 8),
            station_complex=BIRCH,
            ridership=20.0,
        ),
        stored_row(transit_timestamp=datetime(2024, 1, 9, 8), ridership=30.0),
    ],
    "ridership_feed": [
        feed_row(1, ridership="11"),
        feed_row(2, station_complex=BIRCH, ridership="1,204"),
        feed_row(3, station_complex=BIRCH, ridership="3"),
        feed_row(5, station_complex=BIRCH, ridership="3.0"),
        feed_row(6, station_complex=BIRCH, ridership="4"),
        feed_row(7, station_complex=BIRCH, ridership="5", transit_mode="tram"),
        feed_row(8, transit_timestamp="2023-12-31T12:00:00", ridership="7"),
        feed_row(9, transit_timestamp="soon", payment_method=None, borough=""),
    ],
    "ridership_revisions": [
        revision(1, ridership="12"),
        revision(2, ridership=None, transfers="2"),
        revision(3, ridership="n/a"),
        revision(4, station_complex=CEDAR, ridership="6"),
    ],
    "ridership_pages": [
        response(
            1,
            [
                record(ridership="2", gate="A"),
                record(ridership=None),
                record(transfers="x"),
            ],
        ),
        response(2, "Back shortly", http_status=503),
        response(
            3, [record(ridership="8"), record(payment_method="tap", ridership="9")]
        ),
    ],
    "stored_wifi": [station(ALDER, historical=True, att=True, county="Fen")],
    "wifi_feed": [
        station(ALDER, row_id=1, created_at=NOON, at_t="No"),
        station(BIRCH, row_id=2, created_at=NOON, at_t="maybe"),
        station(CEDAR, row_id=3, created_at=NOON, at_t="y"),
    ],
    "wifi_revisions": [
        station(ALDER, revision_id=1, issued_at=SIXTH, **NO_CARRIER),
        station(ALDER, revision_id=2, issued_at=EIGHTH, **NO_CARRIER),
        station(ALDER, revision_id=3, issued_at=EIGHTH, at_t="perhaps"),
        station(
            BIRCH, revision_id=4, issued_at=SIXTH, station_name=None, verizon="Yes"
        ),
    ],
    "wifi_pages": [
        response(
            1,
            [
                station(ALDER, station_name=None, at_t="Yes"),
                station(BIRCH, gate=[1], wifi_available="No"),
            ],
        ),
        response(2, "[{"),
        response(
            3,
            [
                station(
                    ALDER,
                    at_t="No",
                    wifi_available="Yes",
                    latitude=" 2",
                    longitude="1e1",
                )
            ],
        ),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("worked"), **TABLES)
    return lambda job, *columns, **options: collect_rows(
        job(spark, data_dir, **options), *columns
    )


@pytest.fixture
def refusals(spark):
    """Return a function that lists the field name and reason of each error quarantined by the last job."""

    def get_validation_errors(table_name):
        return collect_rows(
            spark.table(f"quarantine.{table_name}").selectExpr("inline(problems)"),
            "field_name",
            "reason",
        )

    return get_validation_errors


FEED_VALIDATION_ERRORS = [
    ("payment_method", "null_key"),
    ("ridership", "bad_number"),
    ("transit_timestamp", "bad_time"),
]


def test_page_transform_counts_records_before_validation(run, refusals):
    rows = run(
        scans.page_transform_hook, "fetch_id", "position", "ridership", "page_records"
    )
    assert rows == [(1, 0, 2, 2), (3, 0, 8, 2), (3, 1, 9, 2)]
    assert refusals("subway_ridership") == [
        ("body", "error_status"),
        ("transfers", "bad_number"),
    ]


def test_page_window_includes_all_pages_starting_below_upper_bound(run):
    rows = run(
        scans.page_window,
        "seq",
        "page_offset",
        "row_id",
        page_size=2,
        start_offset=1,
        max_pages=2,
    )
    assert rows == [(1, 1, 2), (2, 1, 3), (3, 3, 5), (4, 3, 6)]


def test_pages_to_rows_emits_one_row_per_record_and_page_field(run):
    rows = run(scans.pages_to_rows)
    assert len(rows) == 2 * 6 + 7
    assert [row for row in rows if row[2] == "gate"] == [
        (1, 0, "gate", None),
        (1, 1, "gate", "[1]"),
    ]


def test_schema_drift_reports_unknown_partial_and_missing_fields(run):
    assert [
        row
        for row in run(page_quality.page_schema_drift)
        if row[1] in ("gate", "transfers", "county")
    ] == [
        ("ridership", "gate", False, 1, 1, 1, 1, 1),
        ("ridership", "transfers", True, 1, 1, 1, 1, 1),
        ("wifi", "county", True, 0, 0, 2, None, None),
        ("wifi", "gate", False, 1, 1, 1, 1, 1),
    ]


def test_noop_revision_does_not_create_new_version(run, refusals):
    assert run(
        coverage_changes.wifi_coverage_history,
        "station_name",
        "version",
        "att",
        "valid_from",
        "valid_to",
    ) == [
        (ALDER, 1, True, None, SIXTH),
        (ALDER, 2, False, SIXTH, None),
        (BIRCH, 1, None, SIXTH, None),
    ]
    assert refusals("wifi_locations") == [("at_t", "bad_flag")]


def test_as_of_join_uses_coverage_at_event_time_and_excludes_rows_before_first_version(
    run,
):
    assert run(coverage_changes.daily_ridership_as_of_coverage) == [
        (FIFTH, True, 1, 10),
        (NINTH, False, 1, 30),
    ]


def test_restatement_reclassifies_all_historical_ridership_for_complex(run):
    assert [
        (day.day, *rest) for day, *rest in run(coverage_changes.coverage_restatement)
    ] == [
        (4, None, True, 0, 20),
        (5, True, False, 0, 10),
        (5, True, True, 10, 0),
        (9, True, False, 0, 30),
        (9, True, True, 30, 0),
    ]


def test_key_violations_include_invalid_rows(run):
    assert run(feed_quality.key_violations) == [
        (None, ALDER, None, "full", "null_key", 1, 9, 9),
        (datetime(2024, 1, 5, 8), BIRCH, "card", "full", "duplicate", 5, 2, 7),
    ]


def test_rejected_values_lists_each_invalid_field_with_raw_value(run):
    assert run(feed_quality.rejected_values) == [
        ("ridership_feed", 2, "ridership", "1,204", "bad_number"),
        ("ridership_feed", 9, "payment_method", None, "null_key"),
        ("ridership_feed", 9, "transit_timestamp", "soon", "bad_time"),
        ("wifi_feed", 2, "at_t", "maybe", "bad_flag"),
    ]


def test_reconciliation_assigns_one_outcome_per_feed_row(run):
    assert run(feed_quality.load_reconciliation) == [
        (None, "invalid", 1, 1),
        (NEW_YEARS_EVE, "before_cutoff", 1, 7),
        (FIFTH, "aggregated", 1, 11),
        (FIFTH, "duplicate", 3, 12),
        (FIFTH, "invalid", 1, None),
        (FIFTH, "unmatched", 1, 3),
    ]


def test_duplicate_ridership_keeps_precision_when_first_value_is_large(
    spark, inputs_from
):
    data_dir = inputs_from(
        ridership_feed=[feed_row(1, ridership="1e17"), feed_row(2, ridership="3")]
    )
    reconciliation_df = feed_quality.load_reconciliation(spark, data_dir)
    assert collect_rows(reconciliation_df, "fate", "ridership") == [
        ("duplicate", 3),
        ("unmatched", 1e17),
    ]


def test_duplicate_loss_report_classifies_dropped_rows(run):
    assert run(feed_quality.duplicate_loss_report) == [(BIRCH, 1, 1, 1, 5)]


def test_reload_change_report_counts_added_removed_and_changed_keys(run):
    assert run(feed_quality.reload_change_report) == [
        (NEW_YEARS_EVE, 1, 0, 0, 0, 7),
        (FOURTH, 0, 1, 0, 0, -20),
        (FIFTH, 1, 0, 1, 0, 4),
        (NINTH, 0, 1, 0, 0, -30),
    ]


def test_column_profile_distinguishes_empty_strings_from_nulls(run):
    profiles = {
        row[1]: row[2:]
        for row in run(feed_quality.feed_column_profile)
        if row[0] == "ridership_feed"
    }
    assert profiles["station_complex"] == (8, 0, 0, 2, 8, BIRCH, 5)
    assert profiles["borough"] == (8, 7, 1, 1, 0, "", 1)
    assert profiles["transfers"] == (8, 8, 0, 0, None, None, 0)


def test_publication_lag_over_one_day_counts_as_late(run):
    assert run(feed_quality.publication_lag) == [
        (NEW_YEARS_EVE, 1, 1, 7, 120, 120, 120),
        (FIFTH, 2, 0, 0, 4, 4, 4),
    ]
