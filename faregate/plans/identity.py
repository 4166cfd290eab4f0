"""Entity resolution jobs that identify which IDs and names refer to the same complex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, struct, when

from faregate.functions.measures import null_to_zero
from faregate.functions.names import normalise_name
from faregate.functions.wallclock import epoch_micros
from faregate.jobs import job
from faregate.operators.graph import connected_components
from faregate.operators.similarity import pairs_within_two_edits
from faregate.operators.skew import salted_join
from faregate.session import run_concurrently, stage
from faregate.sinks.warehouse import Warehouse
from faregate.sources.inputs import Inputs


@job
def station_directory(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store one row per complex ID with its latest non-null name, borough and mode."""
    attribute_columns = ("station_complex", "borough", "transit_mode")
    attribute_history = (
        Inputs(spark, data_dir)
        .stored_ridership()
        .where(col("station_complex_id").isNotNull())
        .groupBy("station_complex_id", *attribute_columns)
        .agg(
            F.min("transit_timestamp").alias("first_seen"),
            F.max("transit_timestamp").alias("last_seen"),
            F.sum("ridership").alias("ridership"),
        )
    )

    def get_latest_non_null(name: str) -> Column:
        sort_key = struct(-epoch_micros("last_seen"), col(name))
        return min_by(name, when(col(name).isNotNull(), sort_key)).alias(name)

    directory = attribute_history.groupBy("station_complex_id").agg(
        *map(get_latest_non_null, attribute_columns),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count_distinct("station_complex").alias("name_count"),
        F.sum("ridership").alias("ridership"),
    )
    return Warehouse(spark, warehouse).store(
        "derived_aggs.station_directory", directory
    )


@job
def complex_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest station name by edit distance for each unmatched ridership complex name.

    Names are normalised before comparison, and every name within two edits is a candidate.
    """
    inputs = Inputs(spark, data_dir)
    station_names = inputs.stored_stations().select("station_complex").distinct()
    ridership_names = inputs.stored_ridership().select("station_complex").distinct()
    normalised_name = normalise_name("station_complex")
    # Many names can share a normalised form, so deduplicate the forms before matching.
    station_forms = station_names.groupBy(normalised_name.alias("listed_form")).agg(
        F.min("station_complex").alias("suggested_complex"), count("*").alias("names")
    )
    ridership_names, station_forms = run_concurrently(
        spark,
        lambda: stage(ridership_names.withColumn("form", normalised_name), "names"),
        lambda: stage(station_forms, "forms"),
    )
    unmatched = ridership_names.join(station_names, "station_complex", "left_anti")

    fuzzy_matches = pairs_within_two_edits(
        unmatched.where(col("form") != "").select("form").distinct(),
        "form",
        station_forms.where(col("listed_form") != ""),
        "listed_form",
    )
    best_matches = (
        fuzzy_matches.join(station_forms, "listed_form")
        .groupBy("form")
        .agg(
            F.min(struct("distance", "suggested_complex")).alias("best"),
            F.sum("names").alias("candidates"),
        )
    )
    return salted_join(
        unmatched, best_matches, ["form"], ["station_complex"], "left"
    ).select(
        "station_complex",
        "best.suggested_complex",
        "best.distance",
        null_to_zero("candidates").alias("candidate_count"),
    )


@job
def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names into connected components by shared complex ID, to track renames and ID changes."""
    inputs = Inputs(spark, data_dir)
    name_col = "station_complex"
    id_col = "station_complex_id"
    raw_pairs = (
        inputs.stored_ridership()
        .select(name_col, id_col)
        .union(inputs.table("ridership_feed").select(name_col, id_col))
    )
    pairs = stage(
        raw_pairs.where(col(name_col).isNotNull()).distinct(), "names-and-codes"
    )

    # Linking each name to its ID's minimum name (the anchor) gives the same components as linking all pairs.
    pairs_with_id = pairs.where(col(id_col).isNotNull())
    anchors = pairs_with_id.groupBy(id_col).agg(F.min(name_col).alias("anchor"))
    edges = (
        salted_join(pairs_with_id, anchors, [id_col], [name_col])
        .select(name_col, "anchor")
        .toDF("a", "b")
    )
    # Count each ID only at its anchor to avoid double counting within a group.
    vertices = (
        pairs.select(name_col, lit(0).alias("codes"))
        .union(anchors.select("anchor", lit(1)))
        .groupBy(name_col)
        .agg(F.sum("codes").alias("codes"))
    )
    members = stage(connected_components(vertices, name_col, edges), "identities")
    groups = members.groupBy("component").agg(
        F.min(name_col).alias("group_name"),
        count("*").alias("name_count"),
        F.sum("codes").alias("code_count"),
    )
    return salted_join(members, groups, ["component"], [name_col]).select(
        name_col, "group_name", "name_count", "code_count"
    )
