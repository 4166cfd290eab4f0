"""A Spark data source that reads a paginated API directly, without landing the responses.

register_paged_api(spark, Endpoint("https://data.example.org/resource"))
rows = read_paged_api(spark, "abcd-1234", RIDERSHIP, Paging(page_size=10_000))
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from faregate.datasets import BIGINT, TEXT, DatasetSpec, build_schema
from faregate.operators.conform import UNKNOWN_FIELDS
from faregate.operators.ordering import number_paged_rows
from faregate.session import ship_code_with_tasks
from faregate.sources.endpoint import Endpoint, ScanFailedError
from faregate.sources.pages import to_raw_field
from faregate.sources.paging import Paging, reject_paging_overrides

FORMAT = "paged_api"
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_ENTRIES = ArrayType(build_schema(key=TEXT, value=TEXT))

# Internal column holding each row's page number.
_PAGE_COLUMN = "_page"


def register_paged_api(
    spark: SparkSession, endpoint: Endpoint, name: str = FORMAT
) -> None:
    """Register an endpoint as the data source format ``name``, keeping its secrets out of options and query plans."""

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def reader(self, schema: StructType) -> DataSourceReader:
            reader_class = (
                FilteringPageReader
                if json.loads(self.options.get("filter_fields", "[]"))
                else PageReader
            )
            return reader_class(endpoint, schema, self.options)

    ship_code_with_tasks()
    spark.dataSource.register(PagedApi)


def read_paged_api(
    spark: SparkSession,
    resource_id: str,
    dataset: DatasetSpec,
    paging: Paging = Paging(),
    params: Mapping[str, str] | None = None,
    *,
    lanes: int = 8,
    name: str = FORMAT,
) -> DataFrame:
    """Read a dataset's fields as strings, preceded by ``seq``, the row's position in the server's results.

    Fields outside the dataset's schema are collected in ``unknown_fields`` for a load to quarantine.
    ``params`` such as ``$where`` and ``$order`` are sent to the server. Every action refetches the data.
    """
    return _load(
        spark, name, resource_id, dataset, paging, params, lanes, filter_fields=[]
    ).drop(_PAGE_COLUMN)


def fetch_matching(
    spark: SparkSession,
    resource_id: str,
    dataset: DatasetSpec,
    predicate: Column,
    paging: Paging = Paging(),
    params: Mapping[str, str] | None = None,
    *,
    lanes: int = 8,
    name: str = FORMAT,
) -> DataFrame:
    """Fetch the :func:`read_paged_api` rows matching ``predicate`` once and materialize them in the shared folder.

    If filter pushdown is enabled for Python data sources, simple predicates on string columns are pushed
    to the server. Spark retains pushed filters for all later uses of the same source, even unfiltered
    ones, so a lazy DataFrame with pushdown is never returned. ``seq`` numbers only the matching rows,
    so it is the same with or without pushdown.
    """
    # Only string fields compare the same way on the server as their raw values do in Spark.
    text_fields = [
        field
        for field in dataset.fields_of_type(TEXT)
        if field not in dataset.json_fields
    ]
    # Pushing a filter below a page limit or start offset would change which rows they select.
    can_push_down = spark.conf.get(
        PUSHDOWN_SETTING
    ).lower() == "true" and paging == Paging(paging.page_size)
    rows = _load(
        spark,
        name,
        resource_id,
        dataset,
        paging,
        params,
        lanes,
        text_fields if can_push_down else [],
    )
    return number_paged_rows(rows.where(predicate).drop("seq"), _PAGE_COLUMN).drop(
        _PAGE_COLUMN
    )


def _load(
    spark: SparkSession,
    name: str,
    resource_id: str,
    dataset: DatasetSpec,
    paging: Paging,
    params: Mapping[str, str] | None,
    num_partitions: int,
    filter_fields: list[str],
) -> DataFrame:
    reject_paging_overrides(params or {})
    options = {
        "paging": asdict(paging),
        "params": dict(params or {}),
        "lanes": num_partitions,
        "filter_fields": filter_fields,
    }
    reader = spark.read.format(name).options(
        **{option: json.dumps(value) for option, value in options.items()}
    )
    schema = (
        dataset.raw_schema(seq=BIGINT)
        .add(UNKNOWN_FIELDS, _ENTRIES)
        .add(_PAGE_COLUMN, BIGINT)
    )
    return reader.schema(schema).load(resource_id)


class PageReader(DataSourceReader):
    """Reads pages round-robin: partition ``i`` of ``n`` reads pages ``i``, ``i + n``, ... so no row count is needed."""

    def __init__(
        self, endpoint: Endpoint, schema: StructType, options: Mapping[str, str]
    ):
        self.endpoint = endpoint
        self.schema = to_arrow_schema(schema)
        self.fields = set(schema.names) - {"seq", UNKNOWN_FIELDS, _PAGE_COLUMN}
        self.resource_id = options["path"]
        self.paging = Paging(**json.loads(options.get("paging", "{}")))
        self.params = json.loads(options.get("params", "{}"))
        self.lanes = int(options.get("lanes", 8))
        self.filter_fields = json.loads(options.get("filter_fields", "[]"))

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(partition_id) for partition_id in range(self.lanes)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        offsets = self.paging.offsets(partition.value, self.lanes)
        for *_, page in self.endpoint.fetch_pages(
            self.resource_id, offsets, self.paging.page_size, self.params
        ):
            if page.records is None:
                raise ScanFailedError(
                    f"{self.resource_id} gave no page at offset {page.offset}: status {page.status}"
                )
            if page.records:
                page_number = page.offset // self.paging.page_size
                rows = [
                    self._row(page_number, seq, record)
                    for seq, record in enumerate(page.records, page.offset)
                ]
                yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _row(self, page_number: int, seq: int, record: dict) -> dict:
        raw_fields = {name: to_raw_field(value) for name, value in record.items()}
        unknown_fields = [
            item for item in raw_fields.items() if item[0] not in self.fields
        ]
        return raw_fields | {
            "seq": seq,
            UNKNOWN_FIELDS: unknown_fields,
            _PAGE_COLUMN: page_number,
        }


class FilteringPageReader(PageReader):
    """A page reader that pushes filters down to the server. Spark rejects it unless pushdown is enabled."""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        conditions = [self.params.get("$where"), *map(self._condition, filters)]
        if any(conditions):
            self.params["$where"] = " AND ".join(
                f"({condition})" for condition in conditions if condition
            )
        # Pushdown only reduces the rows fetched; Spark still evaluates every filter after the scan.
        return filters

    def _condition(self, spark_filter: Filter) -> str | None:
        match spark_filter:
            case IsNull((name,)) if name in self.filter_fields:
                return f"{name} IS NULL"
            case IsNotNull((name,)) if name in self.filter_fields:
                return f"{name} IS NOT NULL"
            case EqualTo((name,), str(value)) if name in self.filter_fields:
                return f"{name} = {_quote_literal(value)}"
            case In((name,), values) if (
                name in self.filter_fields and None not in values
            ):
                return f"{name} IN ({', '.join(map(_quote_literal, values))})"
        return None


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
