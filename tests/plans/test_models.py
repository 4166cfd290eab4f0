import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pytest

from faregate.datasets import CARRIERS, RIDERSHIP
from faregate.plans.forecasts import forecast_daily_ridership, impute_missing_ridership
from faregate.plans.patterns import (
    complex_usage_clusters,
    coverage_ridership_regression,
)
from tests.compare import collect_groups, collect_rows
from tests.made_up import read_input, station, stored_row

FIRST_DAY = date(2024, 1, 8)


def rows_with_ridership(data_dir):
    return [
        row
        for row in read_input(data_dir, "stored_ridership")
        if row["ridership"] is not None
    ]


def daily_sums(data_dir):
    totals = defaultdict(Counter)
    for row in rows_with_ridership(data_dir):
        totals[row["station_complex"]][row["transit_timestamp"].date()] += row[
            "ridership"
        ]
    return totals


def total_error(rows, column):
    return sum(abs(row[column] - row.actual) for row in rows if row.actual is not None)


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, any_data):
    expected = {}
    for name, totals in daily_sums(any_data).items():
        history = {
            day: ridership for day, ridership in totals.items() if day < FIRST_DAY
        }
        for day in (
            FIRST_DAY + timedelta(day_offset)
            for day_offset in range(7)
            if len(history) >= 14
        ):
            same_weekday_totals = [
                ridership
                for past_day, ridership in history.items()
                if past_day.weekday() == day.weekday()
            ]
            expected[name, day] = pytest.approx(
                (totals.get(day), mean(same_weekday_totals or history.values()))
            )

    rows = forecast_daily_ridership(spark, any_data).collect()
    assert {row[:2]: (row.actual, row.baseline) for row in rows} == expected
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert total_error(rows, "forecast") <= 1.2 * total_error(rows, "baseline")


def test_imputation_error_is_within_tolerance_of_series_mean_baseline(spark, any_data):
    def get_series_key(row):
        return (
            row["station_complex"],
            row["transit_timestamp"].hour,
            row["payment_method"],
            row["fare_class_category"],
        )

    training_by_series = defaultdict(list)
    rows_to_impute = []
    for row in read_input(any_data, "stored_ridership"):
        if row["ridership"] is None or row["transit_timestamp"].day == 10:
            rows_to_impute.append(row)
        else:
            training_by_series[get_series_key(row)].append(row["ridership"])
    all_training_values = [
        value for values in training_by_series.values() for value in values
    ]

    rows = impute_missing_ridership(spark, any_data).collect()
    assert {row[:4]: (row.actual, row.baseline) for row in rows} == {
        tuple(row[name] for name in RIDERSHIP.key): pytest.approx(
            (
                row["ridership"],
                np.mean(
                    training_by_series.get(get_series_key(row), all_training_values)
                ),
            )
        )
        for row in rows_to_impute
    }
    assert all(0 <= row.estimate < math.inf for row in rows)
    assert total_error(rows, "estimate") <= 1.2 * total_error(rows, "baseline")


@pytest.mark.parametrize(
    "job, column, is_held_out",
    [
        (forecast_daily_ridership, "forecast", lambda ts: ts.date() >= FIRST_DAY),
        (impute_missing_ridership, "estimate", lambda ts: ts.day == 10),
    ],
)
def test_held_out_values_do_not_leak_into_estimates(
    spark, tiny_data, inputs_from, job, column, is_held_out
):
    stored_rows = read_input(tiny_data, "stored_ridership")
    perturbed_rows = [
        row | {"ridership": 9e5} if is_held_out(row["transit_timestamp"]) else row
        for row in stored_rows
    ]
    before, after = (
        collect_rows(job(spark, data_dir), column)
        for data_dir in (tiny_data, inputs_from(stored_ridership=perturbed_rows))
    )
    assert np.array(before) == pytest.approx(np.array(after))


def test_clusters_converge_and_explain_profile_variance(spark, any_data):
    hourly_totals = defaultdict(lambda: np.zeros(24))
    active_days = defaultdict(set)
    for row in rows_with_ridership(any_data):
        if row["ridership"] > 0:
            hourly_totals[row["station_complex"]][row["transit_timestamp"].hour] += row[
                "ridership"
            ]
            active_days[row["station_complex"]].add(row["transit_timestamp"].date())
    profiles = {
        name: totals / totals.sum()
        for name, totals in hourly_totals.items()
        if len(active_days[name]) >= 14
    }

    rows = complex_usage_clusters(spark, any_data).collect()
    cluster_ids = {row.cluster_id for row in rows}
    centroids = {
        i: np.mean([profiles[row[0]] for row in rows if row.cluster_id == i], axis=0)
        for i in cluster_ids
    }
    assert sorted(row.station_complex for row in rows) == sorted(profiles)
    assert cluster_ids == set(range(min(4, len(profiles))))
    for name, peak_hour, cluster_id, distance in rows:
        distances = {
            i: np.linalg.norm(profiles[name] - centroid)
            for i, centroid in centroids.items()
        }
        assert peak_hour == profiles[name].argmax()
        assert (
            distance == pytest.approx(distances[cluster_id]) == min(distances.values())
        )
    if profiles:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(
            profiles
        )
        assert sum(row.distance**2 for row in rows) <= 0.7 * total_sum_of_squares


@pytest.mark.parametrize("rare_hours", [[9], [9, 10, 11], [9, 10, 11, 12]])
def test_duplicate_profiles_do_not_produce_empty_clusters(
    spark, inputs_from, rare_hours
):
    peak_hours = {f"S{i}": hour for i, hour in enumerate([8] * 200 + rare_hours)}
    rows = [
        stored_row(station_complex=name, transit_timestamp=datetime(2024, 1, day, hour))
        for name, hour in peak_hours.items()
        for day in range(1, 15)
    ]
    clusters_df = complex_usage_clusters(spark, inputs_from(stored_ridership=rows))
    assert len(collect_groups(clusters_df, "cluster_id", "station_complex")) == min(
        4, len(rare_hours) + 1
    )


def test_regression_matches_least_squares_fit_on_all_observations(spark, any_data):
    flags = defaultdict(lambda: np.zeros(2, dtype=bool))
    for row in read_input(any_data, "stored_wifi"):
        flags[row["station_complex"]] |= [
            bool(row["historical"]),
            any(row[carrier] for carrier in CARRIERS),
        ]
    observations = np.array(
        [
            [1, *flags[name], day.weekday() >= 5, math.log(ridership)]
            for name, totals in daily_sums(any_data).items()
            for day, ridership in totals.items()
            if name in flags and ridership > 0
        ]
    ).reshape(-1, 5)
    coefficients, residual, rank, _ = np.linalg.lstsq(
        observations[:, :4], observations[:, 4]
    )
    if rank == 4:
        r_squared = 1 - residual[0] / len(observations) / observations[:, 4].var()
    else:
        coefficients, r_squared = [None] * 4, None

    terms = ["intercept", "historical", "provider_available", "weekend"]
    assert {
        row.term: row[1:]
        for row in coverage_ridership_regression(spark, any_data).collect()
    } == {
        term: pytest.approx((coefficient, len(observations), r_squared))
        for term, coefficient in zip(terms, coefficients)
    }


def test_regression_on_constant_target_returns_coefficients_and_null_r_squared(
    spark, inputs_from
):
    stations = [station("A"), station("B", historical=True), station("C", att=True)]
    rows = [
        stored_row(
            station_complex=name,
            transit_timestamp=datetime(2024, 1, day),
            ridership=7.0,
        )
        for name in "ABC"
        for day in (5, 6)
    ]
    fit = coverage_ridership_regression(
        spark, inputs_from(stored_ridership=rows, stored_wifi=stations)
    ).collect()
    assert [row.coefficient for row in fit] == pytest.approx([math.log(7), 0, 0, 0])
    assert {row.r_squared for row in fit} == {None}


def test_clustering_raises_on_empty_clusters(spark, sample_data, monkeypatch):
    monkeypatch.setattr(
        "pyspark.ml.clustering.KMeansSummary.clusterSizes", [5, 5, 5, 0]
    )
    monkeypatch.setattr("faregate.plans.patterns._KMEANS_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="clusters empty"):
        complex_usage_clusters(spark, sample_data)
