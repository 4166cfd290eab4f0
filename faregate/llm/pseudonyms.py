"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and the local
part of email addresses are mapped through a keyed permutation. The mapping is one-to-one and
deterministic across tasks and runs, so it needs no shuffle or lookup table.
Anyone with the key can reverse it.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from faregate.llm.feistel import Permutation
from faregate.llm.personal_values import find_replacements
from faregate.llm.tasks import Columns, apply_text_udf

KEY_ENV_VAR = "FAREGATE_PSEUDONYM_KEY"

# Every supported PII format matches this pattern, while most texts do not.
_PII_PREFILTER_PATTERN = r"@|[0-9]{3}|[0-9][ .-][0-9]"


def resolve_pseudonym_key(docs: DataFrame) -> bytes:
    """Return the key in ``FAREGATE_PSEUDONYM_KEY``, falling back to a digest of all raw texts (one scan).

    The digest gives stable pseudonyms for the same corpus and can only be derived with access to
    that corpus. Set the variable to link values across corpora or to restore them.
    """
    if key := os.environ.get(KEY_ENV_VAR):
        return key.encode()
    hash_sums = (
        F.sum(xxhash64(lit(salt), "text").cast("decimal(38, 0)")) for salt in range(4)
    )
    return hashlib.sha256(str(tuple(docs.agg(*hash_sums).first())).encode()).digest()


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    Returns ``doc_id``, the new ``text`` and the pseudonym ``spans`` (``kind`` and the ``start`` and
    ``end`` character offsets). Numbers that fail format validation, such as the Luhn check, are left
    unchanged, as is all other text. A null text stays null and has no spans.
    """
    return _rewrite_documents(docs, Permutation(key))


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    All values are restored, but a date's zero padding or month abbreviation may be lost:
    ``3/5/2021`` can be restored as ``03/05/2021``, and ``Jan`` as ``January``.
    """
    return _rewrite_documents(docs, Permutation(key, distance=-1))


def pseudonymised_text(key: bytes) -> Column:
    """Return the ``text`` output of :func:`pseudonymise` as an expression to select alongside other columns."""
    return coalesce(_compute_changes(Permutation(key))["text"], "text")


def _rewrite_documents(docs: DataFrame, permutation: Permutation) -> DataFrame:
    changes_df = docs.select(
        col("doc_id").cast("long"),
        "text",
        _compute_changes(permutation).alias("changes"),
    )
    return changes_df.select(
        "doc_id", coalesce("changes.text", "text").alias("text"), "changes.spans"
    )


def _compute_changes(permutation: Permutation) -> Column:
    """Return a struct of the new ``text`` and its ``spans``. Unchanged text is null to avoid sending it to the JVM."""

    def rewrite_chunk(texts: pa.Array) -> Columns:
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ):
            new_texts[row], spans[row] = _rewrite_text(texts[row].as_py(), permutation)
        return {"text": new_texts, "spans": spans}

    return apply_text_udf(
        rewrite_chunk,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str | None, list[tuple[str, int, int]]]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, pseudonym in find_replacements(text, permutation):
        parts += [text[read_pos:start], pseudonym]
        read_pos, write_pos = end, write_pos + start - read_pos + len(pseudonym)
        spans.append((kind, write_pos - len(pseudonym), write_pos))
    return "".join([*parts, text[read_pos:]]) if spans else None, spans
