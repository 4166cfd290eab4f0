"""Test input builders. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faregate.datasets import RIDERSHIP, STATIONS
from faregate.session import create_inline_frame
from faregate.sources.inputs import INPUT_SCHEMAS

NOON = datetime(2024, 1, 5, 12)


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    return create_inline_frame(spark, rows, StructType.fromDDL(ddl))


def input_frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = INPUT_SCHEMAS[table]
    return create_inline_frame(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_input(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def point(*coordinates: float | None) -> dict:
    return {"type": "Point", "coordinates": list(coordinates)}


def record(**fields) -> dict:
    """Return a valid raw ridership record with the given field overrides applied."""
    defaults = {
        "transit_timestamp": "2024-01-05T08:00:00.000",
        "station_complex": "Alder Sq",
        "payment_method": "card",
        "fare_class_category": "full",
        "ridership": "1",
    }
    return defaults | fields


def feed_row(row_id: int, **fields) -> dict:
    return {"row_id": row_id, "created_at": NOON} | record(**fields)


def revision(revision_id: int, **fields) -> dict:
    return {"revision_id": revision_id, "issued_at": NOON} | record(**fields)


def stored_row(**columns) -> dict:
    return record(transit_timestamp=datetime(2024, 1, 5, 8), ridership=1.0) | columns


def station(name: str, **columns) -> dict:
    return {"station_complex": name, "station_name": name, "lines": "A"} | columns


def response(
    fetch_id: int, body: list | str | None, *, pull_id=1, page_offset=0, http_status=200
) -> dict:
    body_text = json.dumps(body) if isinstance(body, list) else body
    ids = {"fetch_id": fetch_id, "pull_id": pull_id, "page_offset": page_offset}
    return ids | {"fetched_at": NOON, "http_status": http_status, "body": body_text}


def pull(
    pull_id: int, page_size: int, start_offset=0, max_pages=None, resource="ridership"
) -> dict:
    pagination = {
        "page_size": page_size,
        "start_offset": start_offset,
        "max_pages": max_pages,
    }
    return {"pull_id": pull_id, "resource": resource, "started_at": NOON} | pagination


_COMPLEX_NAMES = ["Hub"] * 6 + [
    "hub",
    "Hub ",
    "",
    "null",
    "Café (A)",
    "Café (A)",
    'O\'Neil "Gate"\n',
    "\U0001f687",
    "￮",
]
_DAYS = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-07",
    "2024-01-08",
    "2024-02-29",
    "2024-03-10",
    "2024-11-03",
]
_TIMES_OF_DAY = ["00:00:00", "01:30:00", "02:00:00", "02:30:00.25", "23:59:59.999999"]
_BAD_TIMES = [
    "",
    "2024-01-01",
    "2024-02-30T00:00:00",
    "2024-01-01T24:00:00",
    "2024-01-01T00:00:60",
    "soon",
    None,
]
_NUMBERS = ["0", "-0", "7", "-7", " 1.5\t", "+2", "1e3", ".5", "5.", None]
_BAD_NUMBERS = ["", "1,204", "12d", "NaN", "Infinity", "1e999", "0x10", "١"]
_FLAGS = ["Yes", " tr\n", "ON", "No", "No", "no", "of", "0", "F", "fals", None, None]
_BAD_FLAGS = ["", "o", "maybe", "10"]
_POINTS = [
    '{"type":"Point","coordinates":[-48.75,31.25]}',
    ' {"coordinates": [1e1, 2], "crs": [3], "type": "Point"}\n',
    '{"type":"Point","coordinates":[ ]}',
    "null",
    None,
]
_BAD_POINTS = [
    "",
    " null",
    '{"type":"Point"}',
    '{"type":"point","coordinates":[1,2]}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[1,null]}',
    '{"type":"Point","coordinates":[1,2,3]}',
    '{"type":"Point","coordinates":[1,2]} x',
]
_BAD_BODIES = [
    None,
    "",
    "null",
    "[",
    '[{"a":"b"}',
    '{"error":true}',
    "[1]",
    "[null]",
    "[{},[]]",
    "[] x",
]
_LINES = ["A", "A,B", " B , C,B", "a", "C,D", "D,E", "Z", "", " , "]


class _EdgeCaseGenerator:
    """Generate rows from small pools of edge-case values so that duplicate keys and ties are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases: list, share: float = 0.03):
        return self.pick(edge_cases) if self.random.random() < share else default

    def time(self) -> datetime:
        return datetime.fromisoformat(f"{self.pick(_DAYS)} {self.pick(_TIMES_OF_DAY)}")

    def name(self, *extra_names: str) -> str:
        return self.pick([*_COMPLEX_NAMES, *extra_names])

    def number_text(self) -> str | None:
        return self.mostly(self.pick(_NUMBERS), _BAD_NUMBERS)

    def raw_place(self) -> dict:
        return {
            "borough": self.pick(["North", "north", "", None]),
            "latitude": self.number_text(),
            "longitude": self.number_text(),
            "georeference": self.mostly(self.pick(_POINTS), _BAD_POINTS),
        }

    def raw_ridership(self) -> dict:
        timestamp = (
            self.pick(["", " \t"])
            + self.time().isoformat(self.pick("T "))
            + self.pick(["", "Z", "+99:00", "\r\n"])
        )
        return self.raw_place() | {
            "transit_timestamp": self.mostly(timestamp, _BAD_TIMES),
            "transit_mode": self.pick(["subway", "subway", "tram", None]),
            "station_complex_id": self.mostly(
                None, ["007", "7", "0007", "", "8", "9"], share=0.01
            ),
            "station_complex": self.mostly(self.name("Feed only"), [None]),
            "payment_method": self.mostly(self.pick(["tap", "TAP"]), [None, ""]),
            "fare_class_category": self.mostly("full", [None, " full"]),
            "ridership": self.number_text(),
            "transfers": self.pick([None, self.number_text()]),
        }

    def raw_station(self) -> dict:
        flags = (
            "historical",
            "wifi_available",
            "at_t",
            "sprint",
            "t_mobile",
            "verizon",
        )
        return self.raw_place() | {
            "station_complex": self.mostly(
                self.name("Listed only", "Ridden only"), [None]
            ),
            "station_name": self.pick(["Hub", "", "null", None]),
            "lines": self.mostly(self.pick(["A", "A ", ""]), [None]),
            "county": self.pick(["Fen", "Moor", None]),
            "location": self.pick(
                ['{"b":[1,2],"a":"é \\" "}', "null", "x" * 40_000, None]
            ),
            **{
                flag: self.mostly(self.pick(["No", self.pick(_FLAGS)]), _BAD_FLAGS)
                for flag in flags
            },
        }

    def stored_place(self) -> dict:
        lon, lat = self.pick(
            [
                (-48.75, 31.25),
                (179.996, 0.0),
                (-180.0, 0.0),
                (self.random.uniform(-179, 179), 89.996),
            ]
        )
        lon = lon + self.pick([0, self.random.random() / 100])
        lat = lat + self.pick([0, self.random.random() / 100])
        edge_case_points = [
            None,
            point(),
            point(lat, lon),
            point(0.0, 0.0),
            point(-0.0, 0.0),
            point(lon),
            point(lon, None),
        ]
        return {
            "borough": self.pick(["North", "north", "", None]),
            "latitude": self.mostly(lat, [None, 999.0], share=0.1),
            "longitude": self.mostly(lon, [None], share=0.1),
            "georeference": self.mostly(point(lon, lat), edge_case_points, share=0.25),
        }

    def stored_ridership(self) -> dict:
        rush_hour = datetime(2023, 11, 20, self.pick([8, 17])) + timedelta(
            self.random.randrange(56)
        )
        timestamp = self.pick([self.time(), rush_hour])
        counts = [0.0, 0.0, 1.0, 2.0, -2.0, 2.5, 7.0, None]
        return self.stored_place() | {
            "transit_timestamp": timestamp,
            "transit_mode": self.pick(["subway", "tram", "", None]),
            "station_complex_id": self.mostly(
                None, ["007", "1", "2", "3", "4", "5"], share=0.01
            ),
            "station_complex": self.name("Ridden only"),
            "payment_method": self.pick(["tap", "TAP"]),
            "fare_class_category": self.mostly("full", ["", " full"], share=0.1),
            "ridership": self.mostly(self.pick(counts), [500.0]),
            "transfers": self.pick(counts),
        }

    def stored_station(self) -> dict:
        flags = ("historical", "wifi_available", "att", "sprint", "t_mobile", "verizon")
        return self.stored_place() | {
            "station_complex": self.name(*(f"Halt {i}" for i in range(25))),
            "station_name": self.pick(["Hub", "", "null"]),
            "lines": self.pick(_LINES),
            "location": self.pick(['{"a": "é\\n"}', "line\nbreak\r", "", None]),
            **{flag: self.pick([True, None] + [False] * 7) for flag in flags},
        }

    def feed(self, make_row, count: int) -> list[dict]:
        row_ids = self.random.sample(range(-(2**24), 2**25), count)
        return [
            make_row() | {"row_id": row_id, "created_at": self.time()}
            for row_id in row_ids
        ]

    def revisions(self, make_row, count: int) -> list[dict]:
        rows = [
            make_row() | {"revision_id": revision_id, "issued_at": self.time()}
            for revision_id in range(count)
        ]
        return self.random.sample(rows + rows[::10], count + len(rows[::10]))

    def pages(self, pulls: list[dict], make_row) -> list[dict]:
        def make_page_record() -> dict:
            fields = {
                name: value
                for name, value in make_row().items()
                if value is not None or self.pick([True, False])
            }
            nested_fields = (
                {"georeference": point(1.5, 2.5)} if self.pick([True, False]) else {}
            )
            return (
                fields
                | nested_fields
                | self.mostly(
                    {}, [{"Borough": "x"}, {"gate": None}, {"": [1]}, {"latitude": 4}]
                )
            )

        def make_body() -> list | str | None:
            return self.mostly(
                [make_page_record() for _ in range(self.pick([0, 1, 2, 3, 4, 5]))],
                _BAD_BODIES,
                share=0.1,
            )

        requests = [
            (
                pull_row["pull_id"],
                pull_row["start_offset"]
                + page * pull_row["page_size"]
                + self.mostly(0, [1, -7]),
            )
            for pull_row in [*pulls, pull(999, 3)]
            for page in [0, 1, 1, 2, 3, 4]
        ]
        self.random.shuffle(requests)
        return [
            response(
                fetch_id,
                make_body(),
                pull_id=pull_id,
                page_offset=offset,
                http_status=self.mostly(200, [500, 204, None]),
            )
            for fetch_id, (pull_id, offset) in enumerate(requests)
        ]


def _deduplicate(rows: list[dict], key: tuple[str, ...]) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small versions of all input tables with nulls, duplicates, ties, invalid values and edge cases."""
    generator = _EdgeCaseGenerator(seed)
    pulls = [
        pull(
            pull_id,
            generator.mostly(generator.pick([3, 5]), [0, -1], share=0.1),
            generator.pick([0, 0, 4]),
            generator.pick([None, None, 0, 2, 3, 2**31 - 1]),
            generator.pick(["ridership", "ridership", "wifi", "other"]),
        )
        for pull_id in range(40)
    ]
    return {
        "ridership_feed": generator.feed(generator.raw_ridership, 3_100),
        "wifi_feed": generator.feed(generator.raw_station, 40),
        "ridership_revisions": generator.revisions(generator.raw_ridership, 300),
        "wifi_revisions": generator.revisions(generator.raw_station, 150),
        "pulls": pulls,
        "ridership_pages": generator.pages(pulls[1:], generator.raw_ridership),
        "wifi_pages": generator.pages(pulls[:12], generator.raw_station),
        "stored_ridership": _deduplicate(
            [generator.stored_ridership() for _ in range(1_500)], RIDERSHIP.key
        ),
        "stored_wifi": _deduplicate(
            [generator.stored_station() for _ in range(50)], STATIONS.key
        ),
    }
