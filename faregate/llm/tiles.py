"""Compare each group's probes with its targets in tiles of bounded size.

Pairs are never materialised as rows. When a group is too large for one task, each side is split
into blocks, and every combination of a probe block and a target block forms a separate tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from faregate.llm.tasks import BatchFunction, map_groups, materialise
from faregate.operators.skew import salted_join


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    key: str,
    compare_fn: BatchFunction,
    schema: str,
    *,
    block_weight: int,
) -> DataFrame:
    """Apply ``compare_fn`` to each task's tiles, passed as batches of ``is_probe`` and the ``payloads`` columns.

    ``members`` has ``group``, ``is_probe``, ``weight`` and ``key``, the join key for ``payloads``. The
    total weight of each side of a tile is limited to roughly ``block_weight``. Groups missing either
    side are dropped before the payload join.
    """
    members = materialise(members, "members")
    is_probe = col("is_probe")

    def count_blocks(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, col("weight"))) / block_weight)

    block_counts = count_blocks(is_probe).alias("probes"), count_blocks(
        ~is_probe
    ).alias("targets")
    group_sizes = materialise(
        members.groupBy("group").agg(*block_counts, count("*").alias("count")).dropna(),
        "group-sizes",
    )
    num_own_blocks, num_other_blocks = (
        when(is_probe, col(probe_col)).otherwise(col(target_col))
        for probe_col, target_col in (("probes", "targets"), ("targets", "probes"))
    )
    own_block = col("own_block")
    other_block = col("other_block")
    tiled_df = (
        salted_join(
            members, group_sizes.drop("count"), ["group"], [key], key_sizes=group_sizes
        )
        .withColumns(
            {
                "own_block": pmod(xxhash64(key), num_own_blocks),
                "meets": num_other_blocks,
            }
        )
        .join(payloads, key)
        .withColumn("other_block", explode(sequence(lit(0), col("meets") - 1)))
        .select(
            "group",
            when(is_probe, own_block).otherwise(other_block).alias("probe_block"),
            when(is_probe, other_block).otherwise(own_block).alias("target_block"),
            "is_probe",
            *payloads.columns,
        )
    )
    return map_groups(
        tiled_df, ["group", "probe_block", "target_block"], compare_fn, schema
    )
