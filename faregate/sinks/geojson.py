"""Read and write newline-delimited GeoJSON, the format that mapping tools use for large collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from faregate.datasets import POINT, TEXT, build_schema


def write_features(
    df: DataFrame, folder: str, geometry_col: str, property_cols: Sequence[str]
) -> None:
    """Write one Feature per row to a new folder. Nulls are written explicitly, as GeoJSON requires."""
    feature = struct(
        lit("Feature").alias("type"),
        col(geometry_col).alias("geometry"),
        struct(*property_cols).alias("properties"),
    )
    df.select(to_json(feature, {"ignoreNullFields": "false"})).write.text(folder)


def read_features(
    spark: SparkSession, folder: str, properties_schema: StructType
) -> DataFrame:
    """Parse each line into property columns and ``geometry``, keeping the raw line as ``feature``."""
    schema = build_schema(type=TEXT, geometry=POINT, properties=properties_schema)
    lines = spark.read.text(folder).toDF("feature")
    parsed = lines.withColumn(
        "parsed", from_json("feature", schema, {"mode": "FAILFAST"})
    )
    return parsed.select("parsed.properties.*", "parsed.geometry", "feature")
