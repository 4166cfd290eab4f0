"""Parse and normalise station and line names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
)


def split_line_names(lines: Column | str) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty names."""
    line_names = transform(split(lines, ","), lambda name: trim(name))
    return array_distinct(array_remove(line_names, ""))


def extract_line_names(name: Column | str) -> Column:
    """Extract the line names in parentheses from a display name such as ``Alder Sq (A,C)``."""
    return split_line_names(regexp_extract(name, r"\(([^()]*)\)[^()]*\z", 1))


def normalise_name(name: Column | str) -> Column:
    """Lowercase a display name and strip its parenthesised suffix, accents, whitespace and punctuation.

    Spark has no Unicode normalisation, so that step runs in Python as a pandas UDF. Apply
    this to distinct names, not to fact rows.
    """
    normalise_udf = pandas_udf(
        lambda names: names.str.normalize("NFKD").str.lower(), "string"
    )
    return regexp_replace(
        normalise_udf(substring_index(name, "(", 1)), "[^a-z0-9]+", ""
    )
