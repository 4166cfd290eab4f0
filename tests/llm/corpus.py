"""Small test corpora. All texts, including the edge cases, are synthetic."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import frame

# Unused input columns whose names collide with those that operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "text_hash",
    "count",
    "hash",
    "group",
    "label",
    "size",
    "document",
    "decision",
    "changes",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 !!!",
    "Ünïcode İSTANBUL straße no break 漢字 \U0001f687 \x00 nul",
    "x" * 5_000,
    "again " * 400,
]

_LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_A_TO_Z))


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "aeioubcdfgklmnprst"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang]) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, None)[:3] + ("clash",) * len(CONFLICTING_COLUMNS) for row in rows
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return frame(
        spark, f"doc_id long, text string, lang string, {extra_schema}", padded_rows
    ).coalesce(3)


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
