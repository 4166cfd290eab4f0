"""Report tests on a small stored dataset, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from faregate.plans import coverage, identity, network, spatial, table_quality, usage
from tests.compare import collect_rows
from tests.made_up import feed_row, point, station, stored_row, write_inputs

MONDAY = date(2024, 1, 1)
SATURDAY = date(2024, 1, 6)
NEXT_MONDAY = date(2024, 1, 8)
NO_CARRIER = dict.fromkeys(["att", "sprint", "t_mobile", "verizon"], False)

# At the equator, 0.003 degrees of longitude is 333.6 metres.
PLACES = {
    "A": dict(
        station_complex_id="007",
        borough="North",
        georeference=point(10, 0),
        longitude=10,
        latitude=0,
    ),
    "B": dict(
        station_complex_id="7",
        borough="North",
        georeference=point(10.003, 0),
        longitude=0,
        latitude=10.003,
    ),
    "Old B": dict(station_complex_id="7"),
}


def ridership_row(complex_name, day, hour, ridership, **columns):
    timestamp = datetime(2024, 1, day, hour)
    return stored_row(
        station_complex=complex_name,
        transit_timestamp=timestamp,
        ridership=ridership,
        **PLACES[complex_name],
        **columns
    )


TABLES = {
    "stored_ridership": [
        ridership_row("A", 1, 8, 6, transfers=3),
        ridership_row(
            "A", 1, 8, 2, transfers=0, payment_method="tap", fare_class_category="pass"
        ),
        ridership_row("A", 1, 17, 8),
        ridership_row("A", 8, 8, 4),
        ridership_row("A", 8, 9, None),
        ridership_row("B", 6, 12, 4, transfers=1),
        ridership_row("Old B", 1, 7, 5),
    ],
    "stored_wifi": [
        station(
            "A", lines="1, 2", georeference=point(10, 0), wifi_available=True, att=True
        ),
        station("B", lines="2,3", georeference=point(10.003, 0), **NO_CARRIER),
        station("C", lines="3", georeference=point(10.006, 0)),
        station("D", lines="", georeference=point(11, 0)),
    ],
    "ridership_feed": [
        feed_row(1, station_complex="New B", station_complex_id="7"),
        feed_row(2, station_complex="E"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("worked"), **TABLES)
    return lambda job, *columns, where="true": collect_rows(
        job(spark, data_dir).where(where), *columns
    )


def test_cube_distinguishes_null_borough_from_grand_total(run):
    assert run(usage.ridership_cube, where="rolled_up IN (11, 15)") == [
        (11, None, None, None, None, 1, 1, 5, None),
        (11, None, "North", None, None, 6, 2, 24, 4),
        (15, None, None, None, None, 7, 3, 29, 4),
    ]


def test_dense_series_zero_fills_missing_hours_and_preserves_null_ridership(run):
    hourly_rows = run(
        usage.dense_hourly_series,
        "hour_start",
        "row_count",
        "ridership",
        where="station_complex = 'A'",
    )
    assert len(hourly_rows) == 48
    nonempty_hours = [
        (hour_start.day, hour_start.hour, *metrics)
        for hour_start, *metrics in hourly_rows
        if metrics != [0, 0]
    ]
    assert nonempty_hours == [
        (1, 8, 2, 8),
        (1, 17, 1, 8),
        (8, 8, 1, 4),
        (8, 9, 1, None),
    ]


def test_hour_of_week_profile_counts_empty_hours_on_days_with_data(run):
    rows = run(usage.hour_of_week_profile, where="station_complex = 'A'")
    assert rows == [("A", 1, 8, 2, 6, 8), ("A", 1, 9, 2, 0, 0), ("A", 1, 17, 2, 4, 8)]


def test_peak_hour_ties_resolve_to_earliest_hour(run):
    rows = run(usage.daily_peak_hours, where="station_complex = 'A'")
    assert rows == [("A", MONDAY, 8, 8, 16, 0.5), ("A", NEXT_MONDAY, 8, 4, 4, 1)]


def test_payment_share_trend_includes_previous_week_share(run):
    assert run(usage.payment_share_trend, where="station_complex = 'A'") == [
        ("A", MONDAY, "card", 14, 0.875, None),
        ("A", MONDAY, "tap", 2, 0.125, None),
        ("A", NEXT_MONDAY, "card", 4, 1, 0.875),
    ]


def test_transfer_rates_are_ratios_of_sums(run):
    assert run(usage.fare_class_transfer_rates) == [
        ("North", "full", False, 6, 3, 0.5, 0.375),
        ("North", "full", True, 4, 1, 0.25, 0.25),
        ("North", "pass", False, 2, 0, 0, 0.375),
    ]


def test_rolling_window_excludes_same_day_of_previous_week(run):
    rows = run(usage.rolling_weekly_ridership, where="station_complex = 'A'")
    assert rows == [
        ("A", MONDAY, 16, 1, 16, None, None),
        ("A", NEXT_MONDAY, 4, 1, 4, 16, 0.25),
    ]


def test_anomalies_must_exceed_six_median_absolute_deviations(spark, inputs_from):
    monday_ridership = zip((1, 8, 15, 22, 29), (98, 100, 102, 88, 113))
    data_dir = inputs_from(
        stored_ridership=[
            ridership_row("A", day, 8, ridership) for day, ridership in monday_ridership
        ]
    )
    assert collect_rows(usage.daily_ridership_anomalies(spark, data_dir)) == [
        ("A", date(2024, 1, 29), 113, 100, 2, 6.5)
    ]


def test_ridership_is_grouped_by_coverage_for_each_carrier(run):
    assert run(
        coverage.daily_ridership_by_carrier,
        where="carrier IN ('att', 'sprint') AND day(transit_date) < 8",
    ) == [
        (MONDAY, "att", True, 1, 16),
        (MONDAY, "sprint", None, 1, 16),
        (SATURDAY, "att", False, 1, 4),
        (SATURDAY, "sprint", False, 1, 4),
    ]


def test_weekly_total_includes_unmatched_ridership(run):
    assert run(coverage.weekly_coverage_share) == [
        (MONDAY, None, 5, 0, 0, 1),
        (MONDAY, "North", 20, 0.8, 0.8, 0),
        (NEXT_MONDAY, "North", 4, 1, 1, 0),
    ]


def test_complex_ridership_is_allocated_evenly_across_lines(run):
    rows = run(network.ridership_by_line, where="line_name = '2'")
    assert rows == [
        ("2", MONDAY, 1, 16, 8),
        ("2", SATURDAY, 1, 4, 2),
        ("2", NEXT_MONDAY, 1, 4, 2),
    ]


def test_hop_counts_start_from_busiest_complex(run):
    assert run(network.rides_from_busiest_complex) == [
        ("A", 0, 20),
        ("B", 1, 4),
        ("C", 2, 0),
        ("D", None, 0),
    ]


def test_nearest_covered_station_must_be_within_walking_distance(run):
    assert run(
        spatial.nearest_covered_station,
        "station_complex",
        "nearest_complex",
        "distance_m",
    ) == [
        ("B", "A", pytest.approx(333.6, abs=0.1)),
        ("C", "A", pytest.approx(667.2, abs=0.1)),
        ("D", None, None),
    ]


def test_ridership_counts_toward_every_station_within_radius(run):
    rows = run(
        spatial.ridership_near_stations,
        "station_complex",
        "row_count",
        "complex_count",
        "ridership",
    )
    assert rows == [("A", 6, 2, 24), ("B", 6, 2, 24), ("C", 1, 1, 4), ("D", 0, 0, 0)]


def test_grid_totals_match_across_zoom_levels(run):
    rows = run(spatial.ridership_grid, where="day(week_start) = 1")
    assert rows == [
        (8, 80, 0, MONDAY, 20, 4),
        (32, 320, 0, MONDAY, 20, 4),
        (128, 1280, 0, MONDAY, 20, 4),
    ]


def test_walkable_complexes_are_clustered_transitively(run):
    rows = run(spatial.walkable_complex_clusters)
    assert rows == [
        ("A", "A", 3, True),
        ("B", "A", 3, True),
        ("C", "A", 3, True),
        ("D", "D", 1, False),
    ]


def test_station_directory_uses_latest_name_per_complex_id(run):
    assert run(identity.station_directory) == [
        (
            "007",
            "A",
            "North",
            None,
            datetime(2024, 1, 1, 8),
            datetime(2024, 1, 8, 9),
            1,
            20,
        ),
        (
            "7",
            "B",
            "North",
            None,
            datetime(2024, 1, 1, 7),
            datetime(2024, 1, 6, 12),
            2,
            9,
        ),
    ]


def test_names_sharing_complex_id_are_grouped_across_tables(run):
    rows = run(identity.station_identity_groups)
    assert rows == [
        ("A", "A", 1, 1),
        ("B", "B", 3, 1),
        ("E", "E", 1, 0),
        ("New B", "B", 3, 1),
        ("Old B", "B", 3, 1),
    ]


def test_unmatched_complexes_are_reported_from_both_tables(run):
    seen_at = datetime(2024, 1, 1, 7)
    assert run(table_quality.unmatched_complexes) == [
        ("C", "wifi", 1, None, None, None),
        ("D", "wifi", 1, None, None, None),
        ("Old B", "ridership", 1, 5, seen_at, seen_at),
    ]


def test_reporting_gaps_extend_to_latest_date_in_table(run):
    assert run(table_quality.reporting_gaps) == [
        ("A", date(2024, 1, 2), date(2024, 1, 7), 6, False),
        ("B", date(2024, 1, 7), NEXT_MONDAY, 2, True),
        ("Old B", date(2024, 1, 2), NEXT_MONDAY, 7, True),
    ]


def test_georeferences_are_classified_as_matching_swapped_or_missing(run):
    rows = run(table_quality.georeference_mismatches)
    assert rows == [("A", "agrees", 5), ("B", "swapped", 1), ("Old B", "no_point", 1)]
