"""Stratified sampling with an exact number of rows from every stratum."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from faregate.operators.running import RunningAggregate, with_running_aggregates
from faregate.operators.skew import salted_join
from faregate.session import stage

# Rows whose random draw exceeds this multiple of the rate are ranked only in strata with too few candidates.
_MARGIN = 3
_BLOCKS = 1024


def stratified_sample(
    df: DataFrame, stratum: str, key: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Sample ceil(n * rate) of each stratum's n rows and add a ``weight`` of n / sample size.

    Each row's random draw is a hash of its unique ``key`` and the seed. The lowest draws are selected, so
    the sample is independent of row order and task retries. The stratum must not be null.
    """
    if not 0 < rate <= 1:
        raise ValueError(f"The sampling rate must be above 0 and at most 1, not {rate}")
    fraction = Fraction(str(rate))
    quota = ceil(
        col("count").cast("decimal(19,0)") * fraction.numerator / fraction.denominator
    ).cast("bigint")
    hashed = df.withColumn(
        "_draw", shiftrightunsigned(xxhash64(lit(seed), *key), 11) / 2**53
    )
    is_below_cutoff = col("_draw") < _MARGIN * rate

    stratum_sizes = hashed.groupBy(stratum).agg(
        count("*").alias("count"), count_if(is_below_cutoff).alias("_likely")
    )
    stratum_sizes = stage(stratum_sizes.withColumn("_quota", quota), "strata")
    with_sizes = salted_join(
        hashed, stratum_sizes, [stratum], key, key_sizes=stratum_sizes
    )
    candidates = stage(
        with_sizes.where(is_below_cutoff | (col("_likely") < col("_quota"))),
        "contenders",
    )

    block = floor(col("_draw") / rate * _BLOCKS)
    ranked = with_running_aggregates(
        candidates,
        [stratum],
        ["_draw", *key],
        block,
        _ahead=RunningAggregate("sum", lit(1)),
    )
    weight = col("count") / col("_quota")
    return ranked.where(col("_ahead") < col("_quota")).select(
        *df.columns, weight.alias("weight")
    )
