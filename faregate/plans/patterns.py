"""Ridership modelling jobs: k-means clustering of complexes and regression of daily ridership."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    var_pop,
    zip_with,
)

from faregate.datasets import BIGINT, DOUBLE, TEXT, build_schema
from faregate.functions.measures import is_true, sum_where
from faregate.functions.wallclock import is_weekend
from faregate.jobs import job
from faregate.operators.rollups import (
    complex_days,
    complex_flags,
    hourly_ridership_by_complex,
)
from faregate.session import create_inline_frame, stage
from faregate.sources.inputs import Inputs

_HOURS = range(24)
_KMEANS_ATTEMPTS = 5
_TERMS = ("intercept", "historical", "provider_available", "weekend")


@job
def complex_usage_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 4,
    min_days: int = 14,
    seed: int = 0,
) -> DataFrame:
    """Cluster complexes by hourly ridership profile, e.g. into residential and business areas.

    A profile is the share of a complex's ridership in each hour. ``distance`` is the Euclidean distance
    from the profile to its k-means centroid. The job fails rather than return an empty cluster.
    """
    hourly_ridership = hourly_ridership_by_complex(
        Inputs(spark, data_dir).stored_ridership().where(col("ridership") > 0)
    )
    daily_ridership = hourly_ridership.groupBy("station_complex", "transit_date").agg(
        *(
            sum_where(col("hour_of_day") == hour, "ridership").alias(f"hour_{hour}")
            for hour in _HOURS
        ),
        F.sum("ridership").alias("ridership"),
    )
    shares = array(*(F.sum(f"hour_{hour}") / F.sum("ridership") for hour in _HOURS))
    profiles = daily_ridership.groupBy("station_complex").agg(
        count("*").alias("days"), shares.alias("profile")
    )
    assignments = _assign_clusters(
        stage(profiles.where(col("days") >= min_days), "profiles"), clusters, seed
    )

    profile = col("profile")
    centroids = assignments.groupBy("cluster_id").agg(
        array(*(avg(profile[hour]) for hour in _HOURS)).alias("centre")
    )
    squared_diffs = zip_with(profile, "centre", lambda share, mean: (share - mean) ** 2)
    # The centroids are small enough to broadcast: one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "station_complex",
        (array_position(profile, array_max(profile)) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_id``. With at most ``num_clusters`` distinct profiles, each gets its own cluster."""
    distinct_profiles = sorted(
        row.profile
        for row in profiles.select("profile")
        .distinct()
        .limit(num_clusters + 1)
        .collect()
    )
    if len(distinct_profiles) <= num_clusters:
        centroids = lit(distinct_profiles).cast("array<array<double>>")
        return profiles.withColumn(
            "cluster_id", (array_position(centroids, col("profile")) - 1).cast("int")
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(_KMEANS_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=200,
            tol=1e-9,
        ).fit(features)
        # A poor initialisation can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return (
                model.transform(features)
                .withColumnRenamed("prediction", "cluster_id")
                .drop("features")
            )
    raise RuntimeError(
        f"All {_KMEANS_ATTEMPTS} starts left one of {num_clusters} clusters empty; try another seed"
    )


@job
def coverage_ridership_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log daily ridership per complex on the complex's flags and a weekend indicator.

    All terms are binary, so the observations form at most eight groups. Spark aggregates each group
    to its count, mean and variance, which are sufficient statistics for an exact least-squares fit.
    """
    inputs = Inputs(spark, data_dir)
    log_ridership = log("ridership")
    group_stats = (
        complex_days(inputs.stored_ridership())
        .where(col("ridership") > 0)
        .join(complex_flags(inputs.stored_stations()), "station_complex")
        .groupBy(
            lit(True).alias("intercept"),
            is_true("historical").alias("historical"),
            is_true("provider_available").alias("provider_available"),
            is_weekend("transit_date").alias("weekend"),
        )
        .agg(
            count("*").alias("size"),
            avg(log_ridership).alias("mean"),
            var_pop(log_ridership).alias("variance"),
            F.min("ridership").alias("lowest"),
            F.max("ridership").alias("highest"),
        )
        .collect()
    )
    coefficients, r_squared = _fit_least_squares(sorted(group_stats))
    observation_count = sum(group.size for group in group_stats)
    return create_inline_frame(
        spark,
        [
            (term, coefficient, observation_count, r_squared)
            for term, coefficient in zip(_TERMS, coefficients)
        ],
        build_schema(
            term=TEXT, coefficient=DOUBLE, observation_count=BIGINT, r_squared=DOUBLE
        ),
    )


def _fit_least_squares(
    group_stats: list[Row],
) -> tuple[list[float | None], float | None]:
    """Return the coefficients and R-squared, with None for values that the data does not determine."""
    design_matrix = np.array(
        [[group[term] for term in _TERMS] for group in group_stats], dtype=float
    )
    if len(group_stats) < len(_TERMS) or np.linalg.matrix_rank(design_matrix) < len(
        _TERMS
    ):
        return [None] * len(_TERMS), None
    sizes, means, variances = np.array(
        [(group.size, group.mean, group.variance) for group in group_stats]
    ).T
    weights = np.sqrt(sizes)
    coefficients = np.linalg.lstsq(design_matrix * weights[:, None], means * weights)[0]
    if min(group.lowest for group in group_stats) == max(
        group.highest for group in group_stats
    ):
        return coefficients.tolist(), None
    ss_residual = sizes @ (variances + (means - design_matrix @ coefficients) ** 2)
    ss_total = sizes @ (variances + (means - np.average(means, weights=sizes)) ** 2)
    return coefficients.tolist(), float(1 - ss_residual / ss_total)
