import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from faregate.datasets import RIDERSHIP
from faregate.plans import estimates
from faregate.sources.inputs import Inputs
from tests.made_up import feed_row, read_input


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    hourly_totals = defaultdict(Counter)
    for row in read_input(any_data, "stored_ridership"):
        timestamp = row["transit_timestamp"]
        if row["ridership"] is not None:
            hourly_totals[row["borough"], timestamp.hour][
                row["station_complex"], timestamp.date()
            ] += row["ridership"]

    actual = estimates.approx_ridership_quantiles(spark, any_data).collect()
    assert {row[:2]: row.load_count for row in actual} == {
        group: len(values) for group, values in hourly_totals.items()
    }
    for row in actual:
        values = sorted(hourly_totals[row[:2]].values())
        rank_tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            first_rank = bisect_left(values, estimate) + 1
            last_rank = bisect_right(values, estimate)
            assert (
                first_rank - rank_tolerance
                <= quantile * len(values)
                <= last_rank + rank_tolerance
            )


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, any_data):
    keys_by_period = defaultdict(list)
    for row in (
        Inputs(spark, any_data)
        .ridership_feed()
        .accepted()
        .select("created_at", *RIDERSHIP.key)
        .collect()
    ):
        day = row.created_at.date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            keys_by_period[period].append(row[1:])

    def approx_count(values):
        return pytest.approx(len(values), rel=0.05, abs=2)

    assert {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_keys(spark, any_data).collect()
    } == {
        period: (
            len(keys),
            approx_count(set(keys)),
            approx_count({key[1] for key in keys}),
        )
        for period, keys in keys_by_period.items()
    }


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, inputs_from, set_conf
):
    set_conf("spark.sql.adaptive.enabled", False)
    names = [
        "common" if n % 200 == 0 else "rare" if n % 251 == 0 else f"S{n}"
        for n in range(100_000)
    ]
    feed = [
        feed_row(n, station_complex=name, fare_class_category=None)
        for n, name in enumerate(names)
    ]
    actual = estimates.approx_frequent_key_values(
        spark, inputs_from(ridership_feed=feed)
    ).collect()
    assert actual == [("station_complex", "common", pytest.approx(500, abs=100))]


def test_finds_all_frequent_values_and_excludes_rare_values(spark, any_data):
    feed = read_input(any_data, "ridership_feed")
    columns = ("station_complex", "fare_class_category")
    exact_counts = Counter(
        (name, row[name]) for row in feed for name in columns if row[name] is not None
    )
    estimated_counts = {
        row[:2]: row.row_estimate
        for row in estimates.approx_frequent_key_values(spark, any_data).collect()
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.005 * len(feed)
    } <= set(estimated_counts)
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= 0.004 * len(feed)
        assert abs(estimate - exact_counts[value]) <= len(feed) / 1_000


def test_stratified_sample_contains_stored_rows_from_every_complex(spark, any_data):
    stored_rows = read_input(any_data, "stored_ridership")
    sample_df = estimates.stratified_ridership_sample(spark, any_data)
    sampled_rows = sample_df.collect()
    stratum_sizes = Counter(row["station_complex"] for row in stored_rows)
    assert {row[:-1] for row in sampled_rows} <= {
        tuple(row[name] for name in sample_df.columns[:-1]) for row in stored_rows
    }
    assert Counter(row.station_complex for row in set(sampled_rows)) == {
        name: math.ceil(n / 100) for name, n in stratum_sizes.items()
    }
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(stored_rows))
