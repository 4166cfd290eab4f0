"""Reports on how revisions to station service flags change coverage over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from faregate.datasets import SERVICE_FLAGS, STATION_TABLE, TIMESTAMP
from faregate.functions.measures import is_true, null_to_zero, sum_where
from faregate.functions.wallclock import (
    MICROS_PER_HOUR,
    to_date,
    epoch_micros,
    day_start,
)
from faregate.jobs import job
from faregate.operators.conform import RawBatch
from faregate.operators.keys import last_per_key, merge_by_key
from faregate.operators.rollups import has_any_carrier, complex_days, complex_flags
from faregate.operators.running import RunningAggregate, with_running_aggregates
from faregate.session import run_concurrently, stage
from faregate.sinks import keyed
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import Inputs

_STATION_KEY = STATION_TABLE.key

# Sentinel timestamp that sorts stored rows before any revision.
_MIN_TIMESTAMP_MICROS = -(2**62)


@job
def coverage_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical ridership per daily aggregate group before and after the station revisions."""
    inputs = Inputs(spark, data_dir)
    stations = inputs.stored_stations()
    revisions = inputs.station_revisions()
    revised = merge_by_key(
        stations,
        last_per_key(revisions.accepted(), _STATION_KEY, revisions.arrival),
        _STATION_KEY,
    )
    flags_before = complex_flags(stations, lit(False).alias("is_after"))
    flags_after = complex_flags(revised, lit(True).alias("is_after"))
    return (
        complex_days(inputs.stored_ridership())
        .join(flags_before.unionByName(flags_after), "station_complex")
        .groupBy(
            day_start("transit_date").alias("transit_date"),
            "historical",
            "provider_available",
        )
        .agg(
            sum_where(~col("is_after"), "ridership").alias("ridership_before"),
            sum_where(col("is_after"), "ridership").alias("ridership_after"),
        )
    )


def station_changes(
    stations: DataFrame, revisions: RawBatch, *state_columns: Column | str
) -> DataFrame:
    """Return one row for each station's initial state and for every later state change.

    Each row has the station key, ``valid_from`` (null for a stored row), ``moment`` (that time in
    epoch microseconds), and the ``state`` and ``previous`` state as structs of ``state_columns``.
    Revisions with the same issue time are deduplicated, keeping the last to arrive.
    """
    state_struct = struct(*state_columns).alias("state")
    updates = revisions.accepted().select(
        *_STATION_KEY,
        *revisions.arrival,
        col("issued_at").alias("valid_from"),
        state_struct,
    )
    states = (
        last_per_key(updates, [*_STATION_KEY, "valid_from"], revisions.arrival)
        .drop(*revisions.arrival)
        .unionByName(
            stations.select(
                *_STATION_KEY,
                lit(None).cast(TIMESTAMP).alias("valid_from"),
                state_struct,
            )
        )
        .withColumn(
            "moment", coalesce(epoch_micros("valid_from"), lit(_MIN_TIMESTAMP_MICROS))
        )
    )
    states = stage(states, "station-states")
    previous_state = RunningAggregate("max", struct("moment", "state"))
    changes = (
        with_running_aggregates(
            states, _STATION_KEY, ["moment"], _hours_block(1), previous=previous_state
        )
        .withColumn("previous", col("previous.state"))
        .where(~col("state").eqNullSafe(col("previous")))
    )
    return stage(changes, "station-changes")


def _hours_block(hours: int) -> Column:
    return floor(col("moment") / (hours * MICROS_PER_HOUR))


@job
def wifi_coverage_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each station's Wi-Fi and carrier flags, since upserts overwrite them."""
    inputs = Inputs(spark, data_dir)
    sink = Warehouse(spark, warehouse)
    revisions = inputs.station_revisions()
    changes, _ = run_concurrently(
        spark,
        lambda: station_changes(inputs.stored_stations(), revisions, *SERVICE_FLAGS),
        lambda: keyed.quarantine(sink, revisions),
    )
    versions = with_running_aggregates(
        changes,
        _STATION_KEY,
        ["moment"],
        _hours_block(1),
        earlier=RunningAggregate("sum", lit(1)),
        valid_to=RunningAggregate("min", col("valid_from"), later=True),
    )
    version = (col("earlier") + 1).cast("int").alias("version")
    history = versions.select(
        *_STATION_KEY, version, "state.*", "valid_from", "valid_to"
    )
    return sink.store("derived_aggs.wifi_coverage_history", history)


@job
def daily_ridership_as_of_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily ridership by the cellular service that each complex had at the time of travel.

    Each station change becomes a delta to its complex's served, unserved and unknown station
    counts. Deltas and ridership are unioned into one timeline, where running sums give the
    point-in-time counts. This avoids a range join.
    """
    inputs = Inputs(spark, data_dir)
    changes = station_changes(
        inputs.stored_stations(),
        inputs.station_revisions(),
        has_any_carrier().alias("flag"),
    )
    statuses = {"served": True, "unserved": False, "unknown": None}

    def flag_indicator(state_column: str, flag: bool | None) -> Column:
        return is_true(
            col(state_column).isNotNull() & col(state_column)["flag"].eqNullSafe(flag)
        ).cast("int")

    deltas = changes.select(
        "station_complex",
        col("valid_from").alias("time"),
        *(
            (flag_indicator("state", flag) - flag_indicator("previous", flag)).alias(
                name
            )
            for name, flag in statuses.items()
        ),
    )
    ridership = inputs.stored_ridership().select(
        "station_complex",
        col("transit_timestamp").alias("time"),
        lit(1).alias("row_count"),
        "ridership",
    )
    timeline = (
        ridership.unionByName(deltas, allowMissingColumns=True)
        .groupBy("station_complex", "time")
        .agg(
            *(F.sum(name).alias(name) for name in ("row_count", "ridership", *statuses))
        )
        .withColumn(
            "moment", coalesce(epoch_micros("time"), lit(_MIN_TIMESTAMP_MICROS))
        )
    )
    running_counts = with_running_aggregates(
        stage(timeline, "timeline"),
        ["station_complex"],
        ["moment"],
        _hours_block(24),
        **{f"{name}_before": RunningAggregate("sum", col(name)) for name in statuses},
    )

    def has_any(status: str) -> Column:
        return col(f"{status}_before") + null_to_zero(status) > 0

    provider_available = when(has_any("served"), True).when(has_any("unserved"), False)
    return (
        running_counts.where(
            col("row_count").isNotNull()
            & (has_any("served") | has_any("unserved") | has_any("unknown"))
        )
        .groupBy(
            to_date("time").alias("transit_date"),
            provider_available.alias("provider_available"),
        )
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("ridership").alias("ridership")
        )
    )
