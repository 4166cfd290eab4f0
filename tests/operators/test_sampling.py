import math
from collections import Counter

import pytest

from faregate.operators.sampling import stratified_sample
from tests.compare import collect_rows
from tests.made_up import frame

STRATUM_SIZES = {"one": 1, "few": 3, "": 100, "just over": 101, "hub": 20_000}


@pytest.fixture
def rows(spark):
    return frame(
        spark,
        "stratum string, n int",
        [(stratum, n) for stratum, size in STRATUM_SIZES.items() for n in range(size)],
    )


def collect_sample(df, rate, seed=0):
    return collect_rows(stratified_sample(df, "stratum", ["stratum", "n"], rate, seed))


@pytest.mark.parametrize("percent", [1, 7, 100])
def test_sample_size_is_exact_per_stratum(rows, percent):
    sample = collect_sample(rows, percent / 100)
    assert Counter(row[0] for row in set(sample)) == {
        stratum: math.ceil(n * percent / 100) for stratum, n in STRATUM_SIZES.items()
    }
    assert sum(row[2] for row in sample) == pytest.approx(sum(STRATUM_SIZES.values()))


def test_sample_is_deterministic_per_seed_and_uniform(rows):
    sample = collect_sample(rows, 0.05)
    assert (
        sample
        == collect_sample(rows.repartition(5), 0.05)
        != collect_sample(rows, 0.05, seed=1)
    )
    bucket_counts = Counter(n // 4_000 for stratum, n, _ in sample if stratum == "hub")
    assert all(abs(bucket_counts[bucket] - 200) < 60 for bucket in range(5))


@pytest.mark.parametrize("rate", [0, 1.5])
def test_out_of_range_rate_raises(rows, rate):
    with pytest.raises(ValueError):
        collect_sample(rows, rate)
