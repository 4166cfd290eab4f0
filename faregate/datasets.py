"""Source field mappings and table schemas for the two transit datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
TIMESTAMP = TimestampNTZType()
# A GeoJSON point in WGS 84: longitude then latitude, or no coordinates for the empty point.
POINT = build_schema(type=TEXT, coordinates=ArrayType(DOUBLE))

# Cellular carrier columns in the station table.
CARRIERS = ("att", "sprint", "t_mobile", "verizon")
SERVICE_FLAGS = ("wifi_available", *CARRIERS)

# By default, jobs do not load ridership before this wall-clock time.
CUTOFF = "2024-01-01 00:00:00"


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and storage layout of a table.

    If ``time_column`` is set, the table is partitioned by day. ``bookkeeping`` lists internal
    metadata columns that the writing job uses and the table's catalog view excludes.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    bookkeeping: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def namespace(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    def with_columns(self, **columns: DataType) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(
            self, schema=StructType([*self.schema, *build_schema(**columns)])
        )

    def with_bookkeeping(self, **columns: DataType) -> TableSpec:
        """Return a copy of this spec with extra metadata columns, which are null in rows written without them."""
        return replace(
            self.with_columns(**columns), bookkeeping=(*self.bookkeeping, *columns)
        )

    def private_copy(self, name: str, *columns: str) -> TableSpec:
        """Return the spec of an internal table with only the key and the given columns, and no catalog view."""
        selected = (*self.key, *columns)
        return replace(
            self,
            name=name,
            schema=StructType([self.schema[col] for col in selected]),
            bookkeeping=selected,
        )


@dataclass(frozen=True, eq=False)
class DatasetSpec:
    """Mapping from a source's string fields to typed table columns.

    ``source_names`` maps column names to source field names where they differ. ``fallbacks`` gives
    the field to use when another is null. In ``json_fields``, the string ``null`` is treated as null.
    Nulls in ``empty_points`` columns are stored as the empty point.
    """

    table: TableSpec
    columns: tuple[str, ...]
    source_names: Mapping[str, str] = field(default_factory=dict)
    fallbacks: Mapping[str, str] = field(default_factory=dict)
    json_fields: tuple[str, ...] = ()
    empty_points: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return self.table.key

    @property
    def fields(self) -> tuple[str, ...]:
        """The source field names for ``columns``."""
        return tuple(self.source_names.get(col, col) for col in self.columns)

    def fields_of_type(self, data_type: DataType) -> list[str]:
        """Return the source fields that map to columns of the given type."""
        return [
            name
            for name, col in zip(self.fields, self.columns)
            if self.table.schema[col].dataType == data_type
        ]

    def raw_schema(self, **provenance: DataType) -> StructType:
        """Build the raw schema: the given provenance columns, then every source field as a string."""
        return build_schema(**provenance, **dict.fromkeys(self.fields, TEXT))

    def revising(self, *columns: str) -> DatasetSpec:
        """Return the spec for revision records, which contain only the key and the given columns."""
        return replace(self, columns=(*self.key, *columns))


RIDERSHIP_TABLE = TableSpec(
    name="open_data.subway_ridership",
    schema=build_schema(
        transit_timestamp=TIMESTAMP,
        transit_mode=TEXT,
        station_complex_id=TEXT,
        station_complex=TEXT,
        borough=TEXT,
        payment_method=TEXT,
        fare_class_category=TEXT,
        ridership=DOUBLE,
        transfers=DOUBLE,
        latitude=DOUBLE,
        longitude=DOUBLE,
        georeference=POINT,
    ),
    key=(
        "transit_timestamp",
        "station_complex",
        "payment_method",
        "fare_class_category",
    ),
    time_column="transit_timestamp",
)

STATION_TABLE = TableSpec(
    name="open_data.wifi_locations",
    schema=build_schema(
        station_complex=TEXT,
        station_name=TEXT,
        lines=TEXT,
        historical=BOOLEAN,
        borough=TEXT,
        county=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        wifi_available=BOOLEAN,
        att=BOOLEAN,
        sprint=BOOLEAN,
        t_mobile=BOOLEAN,
        verizon=BOOLEAN,
        location=TEXT,
        georeference=POINT,
    ),
    key=("station_complex", "station_name", "lines"),
)

# Corrected rows store their revision id so that a late-arriving older revision cannot overwrite them.
REVISED_RIDERSHIP_TABLE = RIDERSHIP_TABLE.with_bookkeeping(
    revision_id=BIGINT, inserted=BOOLEAN
)
REVISED_STATION_TABLE = STATION_TABLE.with_bookkeeping(revision_id=BIGINT)

DAILY_TABLE = TableSpec(
    name="derived_aggs.daily_ridership_historical_provider",
    schema=build_schema(
        transit_date=TIMESTAMP,
        historical=BOOLEAN,
        provider_available=BOOLEAN,
        ridership=DOUBLE,
    ),
    key=("transit_date", "historical", "provider_available"),
)
# The same table partitioned by day, for jobs that overwrite individual days.
PARTITIONED_DAILY_TABLE = replace(DAILY_TABLE, time_column="transit_date")

RIDERSHIP = DatasetSpec(
    table=RIDERSHIP_TABLE,
    columns=tuple(RIDERSHIP_TABLE.schema.names),
    json_fields=("georeference",),
)

STATIONS = DatasetSpec(
    table=STATION_TABLE,
    columns=tuple(STATION_TABLE.schema.names),
    source_names={"att": "at_t"},
    fallbacks={"station_name": "station_complex"},
    json_fields=("location", "georeference"),
    empty_points=("georeference",),
)

RIDERSHIP_REVISIONS = RIDERSHIP.revising("ridership", "transfers")
STATION_REVISIONS = STATIONS.revising(*SERVICE_FLAGS)
