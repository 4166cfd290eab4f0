"""Parse landed HTTP responses into records.

A *valid page* is a response with status 200 whose body is a JSON array of objects, one per record.
String fields are read as is, missing or JSON null fields as null, and all other fields as JSON text.
If a record has duplicate keys, the last value is used, as in most JSON decoders.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    posexplode_outer,
    struct,
    when,
)

from faregate.datasets import BIGINT, INT, TEXT, TIMESTAMP, DatasetSpec, build_schema
from faregate.functions.parsing import (
    json_sentinel,
    null_if_json_null,
    fill_missing_point,
)
from faregate.operators.conform import UNKNOWN_FIELDS, RawBatch, build_validation_error
from faregate.session import ship_code_with_tasks, stage

RESPONSE_SCHEMA = build_schema(
    fetch_id=BIGINT,
    pull_id=BIGINT,
    page_offset=BIGINT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
PAGE_IDS = ("fetch_id", "pull_id", "page_offset")

# Page files hold one response per line. A corrupt file fails the read instead of silently dropping pages.
PAGE_FILE_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

PageTransform = Callable[[DataFrame], DataFrame]
"""A user-supplied transform that runs between decoding and validation.

The input has one row per valid page: the ``PAGE_IDS`` and ``records``, an array of (``position``,
``fields``) with the raw fields in a map. Missing points already default to the empty point where the
dataset specifies it. The transform may rewrite ``records`` freely, and may rename a field to its
target column name. Any column that it adds is propagated to the page's records.
"""


def write_page_files(responses: DataFrame, path: str) -> None:
    """Append responses to a directory as JSON Lines."""
    responses.select(*RESPONSE_SCHEMA.names).write.mode("append").options(
        **PAGE_FILE_OPTIONS
    ).json(path)


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).options(**PAGE_FILE_OPTIONS).json(path)


def decode_pages(responses: DataFrame) -> DataFrame:
    """Add ``record_count`` and ``records``. Both are null unless the response is a valid page."""
    # from_json stops after one value, so append a sentinel to detect trailing content in the body.
    sentinel = json_sentinel(col("body"))
    wrapped_body = concat(lit("["), "body", lit(',[{"end":"'), sentinel, lit('"}]]'))
    success_body = when(col("http_status") == 200, wrapped_body)
    parsed = from_json(success_body, "array<array<map<string, string>>>", _STRICT_JSON)
    # Use explode so the body is parsed only once; a plain column would be re-parsed in every filter.
    decoded = responses.withColumn("_document", explode(array(parsed)))

    document = col("_document")
    objects = get(document, 0)
    is_valid = (get(get(document, 1), 0)["end"] == sentinel) & forall(
        objects, isnotnull
    )
    records = F.transform(
        objects,
        lambda fields, index: struct(
            index.alias("position"), _deduplicate_fields(fields).alias("fields")
        ),
    )
    new_columns = {
        "record_count": when(is_valid, array_size(objects)),
        "records": when(is_valid, records),
    }
    return decoded.withColumns(new_columns).drop("_document")


def _deduplicate_fields(fields: Column) -> Column:
    names, size = map_keys(fields), F.size(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, index: ~array_contains(
            F.slice(names, index + 2, size), entry["key"]
        ),
    )
    return when(F.size(array_distinct(names)) == size, fields).otherwise(
        map_from_entries(last_entries)
    )


def field_names_of_page() -> Column:
    """Return the distinct field names across a decoded page's records."""
    return array_distinct(
        flatten(F.transform("records", lambda record: map_keys(record["fields"])))
    )


class PageRecords:
    """Records parsed from responses and projected onto a dataset's declared fields.

    JSON decoding costs more than all downstream steps, so its result is staged as a table with
    one row per record and one for each response without records.
    """

    def __init__(
        self,
        responses: DataFrame,
        dataset: DatasetSpec,
        transform: PageTransform | None = None,
    ):
        is_valid = col("record_count").isNotNull()
        error_details = when(~is_valid, struct("http_status", "body")).alias("_fault")
        pages = decode_pages(responses).select(*PAGE_IDS, "records", error_details)
        self._dataset = dataset
        self.added_columns: list[str] = []
        if transform:
            valid_pages = transform(
                _fill_empty_points(
                    pages.where(col("_fault").isNull()).drop("_fault"), dataset
                )
            )
            self.added_columns = [
                name for name in valid_pages.columns if name not in pages.columns
            ]
            pages = valid_pages.unionByName(
                pages.where(col("_fault").isNotNull()), allowMissingColumns=True
            )

        page_columns = [*PAGE_IDS, *self.added_columns, "_fault"]
        exploded = pages.withColumn("record_count", array_size("records")).select(
            *page_columns,
            "record_count",
            posexplode_outer("records").alias("_index", "_record"),
        )
        fields = col("_record.fields")
        source_names = dataset.source_names if transform else {}
        values = {name: fields[name] for name in dataset.fields}
        values |= {
            name: coalesce(fields[column], fields[name])
            for column, name in source_names.items()
        }
        unknown_fields = map_entries(
            map_filter(
                fields, lambda name, _: ~name.isin(*dataset.fields, *source_names)
            )
        )
        flattened = exploded.select(
            *page_columns,
            "record_count",
            "_index",
            "_record.position",
            *(value.alias(name) for name, value in values.items()),
            unknown_fields.alias(UNKNOWN_FIELDS),
        )
        self._flat = stage(flattened, "records")

    def pages(self) -> DataFrame:
        """Return one row per response with its ids and ``record_count``, which is null for invalid pages."""
        return self._flat.where(coalesce("_index", lit(0)) == 0).select(
            *PAGE_IDS, "record_count"
        )

    def batch(self) -> RawBatch:
        """Return the records with their arrival order, reporting invalid responses as ``unreadable``."""
        status = col("_fault.http_status")
        reason = (
            when(status.isNull(), "no_response")
            .when(status != 200, "error_status")
            .otherwise("bad_body")
        )
        invalid_responses = self._flat.where(col("_fault").isNotNull()).select(
            *PAGE_IDS,
            status,
            array(
                build_validation_error(lit("body"), col("_fault.body"), reason)
            ).alias("problems"),
        )
        return RawBatch(
            self._flat.where(col("_index").isNotNull()).drop(
                "_fault", "_index", "record_count"
            ),
            self._dataset,
            arrival=("fetch_id", "position"),
            carry=("pull_id", "page_offset", *self.added_columns),
            unreadable=invalid_responses,
        )


def _fill_empty_points(pages: DataFrame, dataset: DatasetSpec) -> DataFrame:
    def fill_points(record: Column) -> Column:
        fields = record["fields"]
        other_fields = map_filter(
            fields, lambda name, _: ~name.isin(*dataset.empty_points)
        )
        points = [
            fill_missing_point(null_if_json_null(fields[name]))
            for name in dataset.empty_points
        ]
        point_fields = map_from_arrays(lit(list(dataset.empty_points)), array(*points))
        return record.withField("fields", map_concat(other_fields, point_fields))

    return (
        pages.withColumn("records", F.transform("records", fill_points))
        if dataset.empty_points
        else pages
    )


def to_raw_field(value: object) -> str | None:
    """Serialise a value as a raw field: dicts, lists and booleans as JSON, other non-null values with ``str``."""
    if isinstance(value, (dict, list, tuple, bool, np.ndarray, np.bool_)):
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=_to_json_value
        )
    return None if value is None else str(value)


def _to_json_value(value: object) -> object:
    return value.tolist() if isinstance(value, (np.ndarray, np.generic)) else str(value)


def pandas_page_transform(
    func: Callable[[pd.DataFrame], pd.DataFrame],
) -> PageTransform:
    """Build a page transform from a function that takes one page as a pandas DataFrame of strings.

    The DataFrame has a column for each field in the page and is indexed by position. The result
    may hold any values; see :func:`to_raw_field`. Empty pages are skipped. Pages are transformed
    within their input partition, without a shuffle.
    """

    def transform_records(records: list[dict]) -> list[dict]:
        pdf = pd.DataFrame(
            [dict(r["fields"]) for r in records],
            [r["position"] for r in records],
            dtype=object,
        )
        result = func(pdf)
        names = [str(name) for name in result.columns]
        return [
            {
                "position": position,
                "fields": [
                    (n, to_raw_field(v)) for n, v in zip(names, values) if v is not None
                ],
            }
            for position, values in zip(
                result.index, result.to_numpy(dtype=object, na_value=None).tolist()
            )
        ]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_index = batch.schema.get_field_index("records")
            for row_index in range(batch.num_rows):
                page = batch.slice(row_index, 1)
                records = page.column(column_index)[0].as_py()
                column = pa.array(
                    [records and transform_records(records)],
                    page.schema.field(column_index).type,
                )
                yield page.set_column(
                    column_index, page.schema.field(column_index), column
                )

    def transform(pages: DataFrame) -> DataFrame:
        ship_code_with_tasks()
        return pages.mapInArrow(transform_batches, pages.schema)

    return transform
