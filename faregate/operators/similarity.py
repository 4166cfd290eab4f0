"""Similarity join that finds all string pairs within edit distance 2 without a cross join.

Each string gets a bounded set of signatures, chosen so that two strings within two edits always share
one. An equi-join on the signatures generates candidates, which are then verified by edit distance.

A long string's signatures each omit a quarter of it, so strings that differ only there, such as those
with a long common prefix, produce a hot signature. Their edits lie in the omitted remainder, so
signatures are generated recursively from that remainder until no hot signatures are left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from faregate.operators.skew import repartition_for_explode
from faregate.session import stage

MAX_EDITS = 2

# Remainders up to this length use character-deletion signatures; longer ones use chunk-deletion signatures.
_SHORT_TEXT_LENGTH = 32
_CHUNKS = 8

# A chunk signature is hot if more than this many reference strings share it.
TEXTS_PER_BUCKET = 16


def pairs_within_two_edits(
    probes: DataFrame, probe_column: str, refs: DataFrame, ref_column: str
) -> DataFrame:
    """Return the pairs of probe and reference strings within two edits, with their Levenshtein ``distance``.

    Both columns should hold distinct values.
    """
    probes = _init_signatures(probes, probe_column)
    refs = _init_signatures(refs, ref_column)
    length, candidates = F.length("_rest"), []
    while True:
        probes = repartition_for_explode(probes)
        refs = repartition_for_explode(refs)
        long_probes = _probe_chunk_signatures(probes, probe_column)
        long_refs = _chunk_deletion_signatures(
            refs.where(length > _SHORT_TEXT_LENGTH), ref_column, length, lit(0)
        )
        bucket_sizes = long_refs.groupBy("_signature").count()
        hot_signatures = stage(
            bucket_sizes.where(col("count") > TEXTS_PER_BUCKET).select("_signature"),
            "crowded-signatures",
        )

        short_probes = _character_deletion_signatures(
            probes.where(length <= _SHORT_TEXT_LENGTH + MAX_EDITS), probe_column
        )
        short_refs = _character_deletion_signatures(
            refs.where(length <= _SHORT_TEXT_LENGTH), ref_column
        )
        joinable_refs = short_refs.unionByName(
            long_refs.drop("_rest").join(hot_signatures, "_signature", "left_anti")
        )
        # Prevent a broadcast: Spark estimates each side's size from its input, not from the exploded output.
        pairs = short_probes.unionByName(long_probes.drop("_rest")).join(
            joinable_refs.hint("merge"), "_signature"
        )
        candidates.append(pairs.select(probe_column, ref_column))
        if hot_signatures.isEmpty():
            break
        probes, refs = (
            stage(
                df.join(hot_signatures, "_signature", "left_semi").distinct(),
                "crowded-texts",
            )
            for df in (long_probes, long_refs)
        )
    scored = reduce(DataFrame.union, candidates).withColumn(
        "distance", levenshtein(probe_column, ref_column, MAX_EDITS)
    )
    return scored.where(col("distance") >= 0).distinct()


def _init_signatures(df: DataFrame, column: str) -> DataFrame:
    """Return each string with an initial ``_signature`` and ``_rest``, the remainder it does not yet cover."""
    return df.select(
        column, lit(0).cast("bigint").alias("_signature"), col(column).alias("_rest")
    )


def _character_deletion_signatures(df: DataFrame, column: str) -> DataFrame:
    """Generate signatures for each string by deleting zero, one or two characters from its remainder."""
    remainder = col("_rest")
    first = col("_first")
    second = col("_second")

    def delete_char(text: Column, position: Column) -> Column:
        # A position past the end deletes nothing.
        return overlay(text, lit(""), position, 1)

    def is_run_start(text: Column, position: Column) -> Column:
        # Deleting any character in a run of identical characters gives the same string.
        return substring(text, position, 1) != substring(text, position - 1, 1)

    shortened = col("_shortened")
    return (
        df.withColumn("_first", explode(sequence(lit(1), F.length(remainder) + 1)))
        .where((first == 1) | is_run_start(remainder, first))
        .withColumn("_shortened", delete_char(remainder, first))
        .withColumn(
            "_second", explode(sequence(first, greatest(first, F.length(remainder))))
        )
        .where((second == first) | is_run_start(shortened, second))
        .select(
            column,
            xxhash64("_signature", delete_char(shortened, second)).alias("_signature"),
        )
    )


def _probe_chunk_signatures(probes: DataFrame, column: str) -> DataFrame:
    """For each probe, generate every chunk signature that a reference string within two edits could have."""
    length = F.length("_rest")
    ref_length = col("_length")
    shift = col("_shift")
    alignments = (
        probes.withColumn(
            "_length", explode(sequence(length - MAX_EDITS, length + MAX_EDITS))
        )
        .where(ref_length > _SHORT_TEXT_LENGTH)
        .withColumn("_shift", explode(lit([-1, 0, 1])))
        # The first edit causes the shift, and the second must account for the remaining length difference.
        .where(F.abs(length - ref_length - shift) <= 1)
    )
    return _chunk_deletion_signatures(alignments, column, ref_length, shift)


def _chunk_deletion_signatures(
    df: DataFrame, column: str, ref_length: Column, shift: Column
) -> DataFrame:
    """Generate signatures by deleting two chunks from each remainder. The deleted chunks become the new remainder.

    Chunk boundaries are based on ``ref_length``. Two edits affect at most two chunks. The prefix before them
    stays aligned with the start of the string, the suffix after them with its end, and the segment between
    them is offset by a ``shift`` of at most one character.
    """
    remainder = col("_rest")
    first = col("_first")
    second = col("_second")

    def chunk_start(index: Column) -> Column:
        return (ref_length.cast("bigint") * index / _CHUNKS).cast("int")

    end = F.length(remainder)
    inner_offsets = [
        chunk_start(first),
        chunk_start(first + 1) + shift,
        chunk_start(second) + shift,
    ]
    offsets = [lit(0), *inner_offsets, end - ref_length + chunk_start(second + 1), end]
    prefix, first_chunk, middle, second_chunk, suffix = (
        remainder.substr(low + 1, high - low) for low, high in zip(offsets, offsets[1:])
    )
    signature = xxhash64(
        "_signature", ref_length, first, second, prefix, middle, suffix
    )
    return (
        df.withColumn("_first", explode(sequence(lit(0), lit(_CHUNKS - 2))))
        .withColumn("_second", explode(sequence(first + 1, lit(_CHUNKS - 1))))
        .select(
            column,
            signature.alias("_signature"),
            concat(first_chunk, second_chunk).alias("_rest"),
        )
    )
