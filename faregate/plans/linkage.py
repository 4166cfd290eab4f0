"""Probabilistic record linkage between ridership complexes and the station table, where names may differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    levenshtein,
    lit,
    size,
    struct,
    when,
)

from faregate.functions.geo import haversine_distance_m
from faregate.functions.names import extract_line_names, normalise_name
from faregate.jobs import job
from faregate.operators.keys import last_per_key
from faregate.operators.match_model import fit_match_model
from faregate.operators.proximity import join_within_distance, with_position
from faregate.operators.rollups import complex_lines
from faregate.operators.similarity import MAX_EDITS, pairs_within_two_edits
from faregate.operators.skew import salted_join
from faregate.session import run_concurrently, stage
from faregate.sources.inputs import Inputs

# Upper bounds of the distance levels. The last is also the candidate search radius.
_DISTANCE_LEVELS_M = (75.0, 200.0, 500.0)
_LEVELS = {
    "name_level": 4,
    "distance_level": len(_DISTANCE_LEVELS_M) + 1,
    "lines_level": 3,
}


@job
def learned_complex_linkage(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Link each ridership complex to its most probable match in the station table.

    Candidates are exact name matches, fuzzy name matches and all nearby complexes. The weights for
    name, distance and shared lines are learned from the data, with exact name matches as the only
    labels. ``linked_complex`` is null where no candidate is likely enough, and ``recovered`` marks
    the links, and therefore the ridership, that an exact join would miss.
    """
    inputs = Inputs(spark, data_dir)
    stations = inputs.stored_stations()
    ridership_complexes, station_complexes = run_concurrently(
        spark,
        lambda: _summarise_complexes(inputs.stored_ridership()),
        lambda: _summarise_complexes(stations.withColumn("ridership", lit(0.0))),
    )
    lines = complex_lines(stations)
    pairs = stage(
        _nearest_per_pattern(
            _compute_agreement_levels(
                _build_candidate_pairs(ridership_complexes, station_complexes, lines)
            )
        ),
        "comparisons",
    )
    model = fit_match_model(
        pairs,
        _LEVELS,
        known_match="same_name",
        all_pairs=ridership_complexes.count() * station_complexes.count(),
        sought_by=("name_level", "distance_level"),
    )

    scored = pairs.withColumns(
        {"match_probability": model.probability(), "nearness": -col("distance_m")}
    )
    best_matches = last_per_key(
        scored, ["name"], ["same_name", "match_probability", "nearness", "other_name"]
    )
    accepted = best_matches.where(
        col("same_name") | (col("match_probability") >= min_probability)
    )
    return ridership_complexes.join(accepted, "name", "left").select(
        col("name").alias("station_complex"),
        col("other_name").alias("linked_complex"),
        "match_probability",
        "distance_m",
        col("same_name").eqNullSafe(False).alias("recovered"),
        "ridership",
    )


def _summarise_complexes(df: DataFrame) -> DataFrame:
    """Return each complex's ``name``, normalised name (``form``), total ridership and most frequent position."""
    position_counts = (
        with_position(df)
        .groupBy(col("station_complex").alias("name"), "lon", "lat")
        .agg(count("lon").alias("rows"), F.sum("ridership").alias("ridership"))
    )
    complexes = position_counts.groupBy("name").agg(
        F.max(struct("rows", "lon", "lat")).alias("usual"),
        F.sum("ridership").alias("ridership"),
    )
    summaries = complexes.select(
        "name",
        normalise_name("name").alias("form"),
        "usual.lon",
        "usual.lat",
        "ridership",
    )
    return stage(summaries, "complexes")


def _with_other_prefix(complexes: DataFrame) -> DataFrame:
    return complexes.select(
        *(col(column).alias(f"other_{column}") for column in complexes.columns)
    )


def _build_candidate_pairs(
    ridership_complexes: DataFrame, station_complexes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return distinct candidate pairs with the name, normalised name, position and lines of both complexes."""
    forms, other_forms = (
        df.select("form").where(col("form") != "").distinct()
        for df in (ridership_complexes, station_complexes)
    )
    similar_forms = stage(
        pairs_within_two_edits(
            forms, "form", other_forms.toDF("other_form"), "other_form"
        ),
        "close-forms",
    )
    fuzzy_matches = stage(
        salted_join(ridership_complexes, similar_forms, ["form"], ["name"]),
        "spelt-alike",
    )

    exact_matches = ridership_complexes.join(
        station_complexes, "name", "left_semi"
    ).select("name", col("name").alias("other_name"))
    name_pairs = stage(
        exact_matches.union(
            _find_name_candidates(fuzzy_matches, station_complexes, lines)
        ).distinct(),
        "candidates",
    )

    lines_by_complex = (
        lines.toDF("name", "line_name")
        .groupBy("name")
        .agg(collect_set("line_name").alias("lines"))
    )
    left = ridership_complexes.drop("ridership").withColumn(
        "lines", extract_line_names("name")
    )
    right = stage(
        _with_other_prefix(
            station_complexes.drop("ridership").join(lines_by_complex, "name", "left")
        ),
        "listed",
    )
    enriched_pairs = salted_join(name_pairs, right, ["other_name"], ["name"]).join(
        left, "name"
    )
    distance = haversine_distance_m(
        col("lon"), col("lat"), col("other_lon"), col("other_lat")
    )
    name_only_pairs = enriched_pairs.withColumn("distance_m", distance).where(
        distance.isNull() | (distance > max(_DISTANCE_LEVELS_M))
    )
    return _find_nearby_candidates(left, right).unionByName(name_only_pairs)


def _find_name_candidates(
    fuzzy_matches: DataFrame, station_complexes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return fuzzy name matches at any distance: all that share a line, plus representatives of the rest.

    Distant complexes with the same normalised name and no shared line all score the same, so one with
    a position and one without represent them. Nearby ones are found by the spatial join.
    """
    targets = _with_other_prefix(station_complexes)
    match_lines = fuzzy_matches.withColumn(
        "line_name", explode(extract_line_names("name"))
    )
    target_lines = targets.join(lines.toDF("other_name", "line_name"), "other_name")
    representatives = targets.groupBy("other_form", isnull("other_lon")).agg(
        F.min("other_name").alias("other_name")
    )
    shared_line_pairs = salted_join(
        match_lines, target_lines, ["other_form", "line_name"], ["name"]
    )
    representative_pairs = salted_join(
        fuzzy_matches, representatives, ["other_form"], ["name"]
    )
    return shared_line_pairs.select("name", "other_name").union(
        representative_pairs.select("name", "other_name")
    )


def _find_nearby_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs within the search radius, since the nearest neighbour may not be the best match."""
    queries = left.withColumnRenamed("name", "label")
    targets = right.withColumnsRenamed(
        {"other_name": "label", "other_lon": "lon", "other_lat": "lat"}
    )
    return join_within_distance(
        queries, targets, max(_DISTANCE_LEVELS_M)
    ).withColumnsRenamed(
        {
            "label": "name",
            "target_label": "other_name",
            "target_lon": "other_lon",
            "target_lat": "other_lat",
        }
    )


def _compute_agreement_levels(candidates: DataFrame) -> DataFrame:
    """Compute each candidate pair's agreement levels for name, position and lines; null where data is missing."""
    form = col("form")
    other_form = col("other_form")
    distance = col("distance_m")
    line_count = size("lines")
    shared_count = size(array_intersect("lines", coalesce("other_lines", array())))
    name_level = _first_true_index(
        form == other_form,
        levenshtein(form, other_form, MAX_EDITS) >= 0,
        form.contains(other_form) | other_form.contains(form),
    )
    distance_level = _first_true_index(
        *(distance <= metres for metres in _DISTANCE_LEVELS_M)
    )
    return candidates.select(
        "name",
        "other_name",
        (col("name") == col("other_name")).alias("same_name"),
        "distance_m",
        when((form != "") & (other_form != ""), name_level).alias("name_level"),
        when(distance.isNotNull(), distance_level).alias("distance_level"),
        when(
            line_count > 0,
            _first_true_index(shared_count == line_count, shared_count > 0),
        ).alias("lines_level"),
    )


def _nearest_per_pattern(comparisons: DataFrame) -> DataFrame:
    """Return the candidate ``count`` and the nearest candidate for each name and agreement pattern.

    Candidates with the same pattern have the same match probability, so distance breaks the tie.
    Pairs are aggregated map-side, so the many pairs in a dense area are never staged or shuffled.
    """
    nearest = F.max(
        struct((-col("distance_m")).alias("nearness"), "other_name", "distance_m")
    )
    pattern_key = ["name", "same_name", *_LEVELS]
    grouped = comparisons.groupBy(*pattern_key).agg(
        count("*").alias("count"), nearest.alias("nearest")
    )
    return grouped.select(
        *pattern_key, "count", "nearest.other_name", "nearest.distance_m"
    )


def _first_true_index(*conditions: Column) -> Column:
    """Return the index of the first true condition, or ``len(conditions)`` if none is true."""
    return coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions)),
        lit(len(conditions)),
    )
