"""Clean, validate and cast raw string rows according to a dataset spec."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    md5,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from faregate.datasets import (
    BOOLEAN,
    DOUBLE,
    POINT,
    TEXT,
    TIMESTAMP,
    DatasetSpec,
    build_schema,
)
from faregate.functions import parsing
from faregate.functions.measures import any_of
from faregate.functions.wallclock import TimestampLike

TEXT_FORMATS = {
    TIMESTAMP: parsing.TIMESTAMP_FORMAT,
    DOUBLE: parsing.NUMBER_FORMAT,
    BOOLEAN: parsing.BOOLEAN_FORMAT,
    POINT: parsing.POINT_FORMAT,
}

VALIDATION_ERRORS_TYPE = ArrayType(
    build_schema(field_name=TEXT, raw_value=TEXT, reason=TEXT)
)

# Optional column on raw rows: an array of (key, value) for fields not in the dataset spec.
UNKNOWN_FIELDS = "unknown_fields"

# Optional column on typed rows: the JSON of quarantined rows, which must not be written to the target table.
QUARANTINED = "set_aside"


def build_validation_error(
    field_name: Column, raw_value: Column, reason: Column
) -> Column:
    return struct(
        field_name.alias("field_name"),
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name, filling missing ones with null. Raise on extra or mistyped columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} {dtype}"
        for name, dtype in actual_types.items()
        if expected_types.get(name) != dtype
    ]
    if mismatches:
        raise ValueError(f"The table has no such columns: {', '.join(mismatches)}")
    return df.select(
        *(
            name if name in actual_types else lit(None).cast(dtype).alias(name)
            for name, dtype in expected_types.items()
        )
    )


@dataclass(frozen=True)
class _ValidationRule:
    field_name: str
    reason: str
    broken: Column


@dataclass(frozen=True)
class RawBatch:
    """A batch of raw string rows to validate and load into a typed table.

    ``arrival`` names the columns that define the source's delivery order, and ``carry`` any other
    passthrough columns. Fields missing from ``rows`` are treated as null, and unexpected columns
    raise an error. ``unreadable`` holds inputs that could not be parsed into any rows, with their
    ``problems``. A row is valid if it has a complete key, no malformed values and no unknown
    fields.
    """

    rows: DataFrame
    dataset: DatasetSpec
    arrival: tuple[str, ...]
    carry: tuple[str, ...] = ()
    unreadable: DataFrame | None = None
    since: TimestampLike | None = None
    until: TimestampLike | None = None

    def __post_init__(self) -> None:
        expected_cols = {
            *self.dataset.fields,
            *self.arrival,
            *self.carry,
            UNKNOWN_FIELDS,
        }
        unknown_cols = [name for name in self.rows.columns if name not in expected_cols]
        if unknown_cols:
            raise ValueError(
                f"{self.dataset.table.name} has no such columns: {', '.join(unknown_cols)}"
            )

    def between(
        self, since: TimestampLike | None, until: TimestampLike | None = None
    ) -> RawBatch:
        """Return a batch that accepts only rows with a timestamp in ``[since, until)``."""
        return replace(self, since=since, until=until)

    def only_between(self, since: TimestampLike, until: TimestampLike) -> RawBatch:
        """Like :meth:`between`, but filter before validation so the scan can skip out-of-range rows.

        A row with a malformed timestamp is kept for rejection if the timestamp's date prefix is in range.
        """
        return self.where(parsing.time_in_range(self._time_text, since, until))

    def where(self, condition: Column) -> RawBatch:
        """Return a batch with the raw rows filtered by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def carrying(self, name: str, value: Column) -> RawBatch:
        """Return a batch with an additional passthrough column."""
        return replace(
            self, rows=self.rows.withColumn(name, value), carry=(*self.carry, name)
        )

    def cleaned(self, column: str) -> Column:
        """Return a column's string value after the dataset's cleaning rules, before casting."""
        return self._reading.cleaned[column]

    def parsed(self, column: str) -> Column:
        """Return a column's typed value for any raw row, or null if the string is malformed."""
        return self._reading.parsed(column)

    @property
    def is_valid(self) -> Column:
        return self._reading.is_valid

    def accepted(self) -> DataFrame:
        """Return valid rows within the time bounds: arrival and passthrough columns, then typed columns."""
        typed_cols = self._reading.converted.values()
        return self.rows.where(self._in_bounds & self.is_valid).select(
            *self.arrival, *self.carry, *typed_cols
        )

    def rejected(self, checked_df: DataFrame | None = None) -> DataFrame:
        """Return invalid rows in raw form with their ``problems``, ignoring the time bounds.

        If ``checked_df`` (derived from :meth:`checked`) is given, extract them from it instead of rescanning the batch.
        """
        if checked_df is None:
            invalid_df = self.rows.where(~self.is_valid)
        else:
            raw_row = from_json(QUARANTINED, self.rows.schema)
            invalid_df = checked_df.where(col(QUARANTINED).isNotNull()).select(
                inline(array(raw_row))
            )
        return invalid_df.withColumn("problems", self._reading.problems).drop(
            UNKNOWN_FIELDS
        )

    def checked(self, columns: Collection[str]) -> DataFrame:
        """Return ``columns`` for both accepted and invalid rows, validating each row once in a single pass.

        An invalid row has its raw JSON in ``set_aside`` and a unique surrogate key. It therefore
        survives keyed operations, and :meth:`rejected` can recover it afterwards.
        """
        # A generator evaluates the validity flag once; a plain column would be re-evaluated in the filter.
        flagged_row = struct(*self.rows.columns, self.is_valid.alias("_is_valid"))
        flagged_df = self.rows.select(inline(array(flagged_row)))
        is_valid = col("_is_valid")
        raw_json = when(~is_valid, to_json(struct(*self.rows.columns)))
        exprs = {
            name: name for name in (*self.arrival, *self.carry)
        } | self._reading.converted
        first_key_col, *_, last_key_col = self.dataset.key
        exprs[first_key_col] = when(is_valid, exprs[first_key_col]).alias(first_key_col)
        exprs[last_key_col] = coalesce(md5(QUARANTINED), exprs[last_key_col]).alias(
            last_key_col
        )
        filtered_df = flagged_df.where(~is_valid | self._in_bounds).withColumn(
            QUARANTINED, raw_json
        )
        typed_row = struct(
            *(expr for name, expr in exprs.items() if name in columns), QUARANTINED
        )
        # A second generator separates casting from validation; their combined code is too large for the JVM to compile.
        return filtered_df.select(inline(array(typed_row)))

    def keys(self, *, with_undated: bool = False) -> DataFrame:
        """Return the key of each row within the time bounds, null where malformed. Other columns are not read.

        ``with_undated`` includes all rows without a valid timestamp, which a load quarantines regardless of its bounds.
        """
        condition = self._in_bounds
        if with_undated:
            condition |= self.parsed(self.dataset.table.time_column).isNull()
        return self.rows.where(condition).select(
            *(self.parsed(c).alias(c) for c in self.dataset.key)
        )

    @property
    def _time_text(self) -> Column:
        return self.cleaned(self.dataset.table.time_column)

    @cached_property
    def _in_bounds(self) -> Column:
        if self.since is None and self.until is None:
            return lit(True)
        return parsing.time_in_range(self._time_text, self.since, self.until)

    @property
    def _reading(self) -> _ConformExpressions:
        return _get_conform_expressions(
            self.dataset,
            frozenset(self.rows.columns) & {*self.dataset.fields, UNKNOWN_FIELDS},
        )


class _ConformExpressions:
    """Column expressions that clean, validate and cast a dataset's raw rows, given the input ``columns``."""

    def __init__(self, dataset: DatasetSpec, columns: frozenset[str]):
        self._dataset = dataset
        self._columns = columns
        self._formats = {
            column: TEXT_FORMATS.get(dataset.table.schema[column].dataType)
            for column in dataset.columns
        }
        self.cleaned = dict(zip(dataset.columns, map(self._cleaned, dataset.fields)))

    def parsed(self, column: str) -> Column:
        text_format = self._formats[column]
        return (
            text_format.parse(self.cleaned[column])
            if text_format
            else self.cleaned[column]
        )

    @cached_property
    def converted(self) -> dict[str, Column]:
        """The cast expression for each column. Assumes the row is valid."""
        return {
            column: (text_format.convert(text) if text_format else text).alias(column)
            for (column, text), text_format in zip(
                self.cleaned.items(), self._formats.values()
            )
        }

    @cached_property
    def is_valid(self) -> Column:
        return ~any_of(rule.broken for rule in self._rules) & (
            size(self._unknown_fields) == 0
        )

    @cached_property
    def problems(self) -> Column:
        rule_errors = [
            when(
                rule.broken,
                build_validation_error(
                    lit(rule.field_name), self._raw(rule.field_name), lit(rule.reason)
                ),
            )
            for rule in self._rules
        ]
        unknown_field_errors = transform(
            self._unknown_fields,
            lambda entry: build_validation_error(
                entry["key"], entry["value"], lit("unknown_field")
            ),
        )
        return concat(unknown_field_errors, array_compact(array(*rule_errors)))

    def _raw(self, field_name: str) -> Column:
        return col(field_name) if field_name in self._columns else lit(None).cast(TEXT)

    def _cleaned(self, field_name: str) -> Column:
        dataset = self._dataset
        text = self._raw(field_name)
        if field_name in dataset.fallbacks:
            text = coalesce(text, self._raw(dataset.fallbacks[field_name]))
        if field_name in dataset.json_fields:
            text = parsing.null_if_json_null(text)
        if field_name in dataset.empty_points:
            text = parsing.fill_missing_point(text)
        return text

    @property
    def _unknown_fields(self) -> Column:
        if UNKNOWN_FIELDS in self._columns:
            return col(UNKNOWN_FIELDS)
        return array().cast("array<struct<key: string, value: string>>")

    @cached_property
    def _rules(self) -> list[_ValidationRule]:
        dataset, rules = self._dataset, []
        for column, field_name in zip(dataset.columns, dataset.fields):
            text = self.cleaned[column]
            text_format = self._formats[column]
            # A field with a fallback is null only if the fallback is too, so report the error on the fallback.
            if (
                column in dataset.key
                and dataset.fallbacks.get(field_name) not in dataset.key
            ):
                rules.append(_ValidationRule(field_name, "null_key", text.isNull()))
            if text_format:
                rules.append(
                    _ValidationRule(
                        field_name,
                        text_format.fault,
                        text.isNotNull() & ~text_format.accepts(text),
                    )
                )
        return rules


# Cached because building the expressions takes about a thousand JVM calls, which a stream would repeat per micro-batch.
_get_conform_expressions = lru_cache(_ConformExpressions)
