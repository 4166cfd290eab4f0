"""Boolean helpers and aggregate expressions shared by the reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR: true if any is true, false if all are false, else null."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued AND: false if any is false, true if all are true, else null."""
    return reduce(operator.and_, conditions, lit(True))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(value))


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition."""
    return total(when(condition, col(column)))


def checksum_agg(*columns: str) -> Column:
    """Aggregate the columns' values into a string checksum that is independent of row order."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return F.sum(row_hash.cast("decimal(20, 0)")).cast("string")
