"""Strict parsers for the timestamps, numbers, booleans and points that sources send as strings.

Spark's casts are too lenient for validation: they accept ``12d`` as a number and ``2024`` as a
timestamp. Each format therefore has its own validator, separate from the conversion, so that a load
validates in its filter and converts in its projection without doing either twice. Nothing here raises
or depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from faregate.functions.measures import all_of
from faregate.functions.wallclock import TimestampLike, timestamp_lit, to_naive_datetime

_SPACE = r"[ \t\r\n]*+"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{_SPACE}(?:{pattern}){_SPACE}\z"


# A time zone suffix is allowed and ignored: all timestamps are wall-clock times.
_TIMESTAMP_PATTERN = _anchor_pattern(
    r"((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?"
)
# Fast path for the common timestamp format. Days 1-28 are valid in every month, so no cast is needed.
_FAST_TIMESTAMP_PATTERN = (
    r"\A2\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])T(?:[01]\d|2[0-3]):00:00\.000\z"
)
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = _anchor_pattern(DECIMAL_PATTERN)
# Fast path for the common number format. Matches are always finite, so no cast is needed.
_FAST_NUMBER_PATTERN = r"\A-?\d{1,300}+(?:\.\d++)?\z"

# Accepted SQL boolean strings, case-insensitive.
_TRUE_PATTERN = "(?i)" + _anchor_pattern("t|tr|tru|true|y|ye|yes|on|1")
_FALSE_PATTERN = "(?i)" + _anchor_pattern("f|fa|fal|fals|false|n|no|of|off|0")

# Fast path for the common point format. Only other formats need JSON parsing.
_DEGREES_PATTERN = r"-?(?:0|[1-9]\d{0,2})(?:\.\d++)?"
_FAST_POINT_PATTERN = rf'\A\{{"type": ?"Point", ?"coordinates": ?\[{_DEGREES_PATTERN}, ?{_DEGREES_PATTERN}\]\}}\z'
_NORMALISED_POINT_PATTERN = r'\A\[\{"type":"Point","coordinates":\[(?:[-+.\dE]+,[-+.\dE]+)?\]\},\{"type":"(-?\d+)"\}\]\z'

EMPTY_POINT_JSON = '{"type":"Point","coordinates":[]}'


@dataclass(frozen=True)
class TextFormat:
    """Validator and converter for a string format.

    ``accepts`` checks whether a non-null string is valid, ``convert`` parses a valid string, and
    ``fault`` is the rejection reason for an invalid one.
    """

    fault: str
    accepts: Callable[[Column], Column]
    convert: Callable[[Column], Column]

    def parse(self, text: Column) -> Column:
        """Return the parsed value, or null if the text is null or malformed."""
        return when(self.accepts(text), self.convert(text))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date and time as ``timestamp_ntz``, returning null for any other input."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def time_in_range(
    text: Column, since: TimestampLike | None, until: TimestampLike | None = None
) -> Column:
    """Check whether a timestamp string is in ``[since, until)``. Malformed strings may also pass.

    Valid strings without leading whitespace sort in date order. String comparisons, which can be pushed
    down to Parquet statistics, therefore decide most rows, and only the rest are parsed.
    """
    padded, predicates = text < "0", []
    if since is not None:
        day = to_naive_datetime(since).date().isoformat()
        predicates += [
            (text >= day) | padded,
            (text > f"{day}~") | (parse_timestamp(text) >= timestamp_lit(since)),
        ]
    if until is not None:
        day = to_naive_datetime(until).date().isoformat()
        predicates += [
            text < f"{day}~",
            ((text < day) & ~padded) | (parse_timestamp(text) < timestamp_lit(until)),
        ]
    return all_of(predicates)


def is_time_since(text: Column, since: TimestampLike) -> Column:
    """Check whether the text is a valid timestamp at or after ``since``."""
    return time_in_range(text, since) & parse_timestamp(text).isNotNull()


def null_if_json_null(text: Column) -> Column:
    """Convert the serialised JSON value ``null`` to a SQL null."""
    return when(text != "null", text)


def fill_missing_point(text: Column) -> Column:
    """Replace null GeoJSON text with the empty point."""
    return coalesce(text, lit(EMPTY_POINT_JSON))


def json_sentinel(text: Column) -> Column:
    """Return a sentinel to append to JSON to verify it was fully parsed: the text's hash, which it cannot contain."""
    return xxhash64(text).cast("string")


def _is_timestamp(text: Column) -> Column:
    return text.rlike(_FAST_TIMESTAMP_PATTERN) | parse_timestamp(text).isNotNull()


def _to_timestamp(text: Column) -> Column:
    # The cast handles every well-formed timestamp except those with an out-of-range UTC offset.
    return coalesce(text.try_cast("timestamp_ntz"), parse_timestamp(text))


def _to_number(text: Column) -> Column:
    return text.try_cast("double")


def _is_number(text: Column) -> Column:
    return text.rlike(_FAST_NUMBER_PATTERN) | (
        text.rlike(_NUMBER_PATTERN) & (F.abs(_to_number(text)) < float("inf"))
    )


def _is_boolean(text: Column) -> Column:
    return text.rlike(_TRUE_PATTERN) | text.rlike(_FALSE_PATTERN)


def _normalise_point_json(text: Column) -> Column:
    """Re-serialise JSON with only ``type`` and ``coordinates``, in that order and without whitespace.

    The parser stops after one value, so the text is wrapped in an array and followed by its :func:`json_sentinel`.
    """
    document = try_parse_json(
        concat(lit("["), text, lit(',{"type":"'), json_sentinel(text), lit('"}]'))
    )
    return to_json(
        try_variant_get(
            document, "$", "array<struct<type: string, coordinates: variant>>"
        )
    )


def _is_point(text: Column) -> Column:
    parsed_sentinel = regexp_extract(
        _normalise_point_json(text), _NORMALISED_POINT_PATTERN, 1
    )
    return text.rlike(_FAST_POINT_PATTERN) | parsed_sentinel.eqNullSafe(
        json_sentinel(text)
    )


def _to_point(text: Column) -> Column:
    coords_text = substring_index(substring_index(text, "[", -1), "]", 1)
    fast_coords = array(
        *(_to_number(substring_index(coords_text, ",", side)) for side in (1, -1))
    )
    json_coords = try_variant_get(
        try_parse_json(text), "$.coordinates", "array<double>"
    )
    # If a valid point contains only one array, that array must be its coordinates.
    has_one_pair = (substring_index(text, "[", 2) == text) & coords_text.contains(",")
    coordinates = when(has_one_pair, fast_coords).otherwise(json_coords)
    return when(
        text.isNotNull(),
        struct(lit("Point").alias("type"), coordinates.alias("coordinates")),
    )


TIMESTAMP_FORMAT = TextFormat("bad_time", _is_timestamp, _to_timestamp)
NUMBER_FORMAT = TextFormat("bad_number", _is_number, _to_number)
BOOLEAN_FORMAT = TextFormat(
    "bad_flag", _is_boolean, lambda text: text.rlike(_TRUE_PATTERN)
)
POINT_FORMAT = TextFormat("bad_point", _is_point, _to_point)
