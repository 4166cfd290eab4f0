"""Tests for PII pseudonymisation. All keys and PII values are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest

from faregate.llm import queries
from faregate.llm.feistel import Permutation
from faregate.llm.personal_values import find_replacements
from faregate.llm.pseudonyms import (
    KEY_ENV_VAR,
    resolve_pseudonym_key,
    pseudonymise,
    pseudonymised_text,
    depseudonymise,
)
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows

KEY = b"test key"
VALUES = {
    "4111111111111111": "card",
    "5500 0000 0000 0004": "card",
    "3400-000000-00009": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (202) 555-0142": "phone",
    "202.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "07/04/1976": "date",
    "Ann.Lee7@mail.example.com": "email",
}


def pseudonym(value: str, permutation: Permutation = Permutation(KEY)) -> str:
    ((start, end, _, replacement),) = find_replacements(value, permutation)
    assert (start, end) == (0, len(value))
    return replacement


def format_mask(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1_000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [Permutation(KEY).number(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        value != mapped for value, mapped in enumerate(permuted)
    )
    assert [
        Permutation(KEY, -1).number(value, size, "tweak") for value in permuted
    ] == list(range(size))


@pytest.mark.parametrize("value, kind", VALUES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    replacement = pseudonym(value)
    assert replacement != value and format_mask(replacement) == format_mask(value)
    assert [
        match[2] for match in find_replacements(f"({replacement}).", Permutation(KEY))
    ] == [kind]
    assert pseudonym(replacement, Permutation(KEY, -1)) == value
    assert pseudonym(value, Permutation(b"another key")) != replacement


@pytest.mark.parametrize(
    "spellings",
    [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+1 (202) 555-0142", "202-555-0142", "+12025550142"),
        (
            "+44 20 7946 0958",
            "+442079460958",
            "+44 (20) 7946 0958",
            "+44 (0)20 7946 0958",
        ),
    ],
)
def test_card_and_phone_pseudonyms_are_consistent_across_formats(spellings):
    assert len({re.sub(r"\D", "", pseudonym(value))[-10:] for value in spellings}) == 1


def test_date_and_email_pseudonyms_are_consistent_across_formats():
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y"]
    formats += [
        "%m-%d-%Y",
        "%b %d, %Y",
        "%b. %d, %Y",
        "%d %b %Y",
        "%d-%b-%Y",
        "%d/%b/%Y",
    ]
    assert (
        len(
            {
                datetime.strptime(pseudonym(date(1987, 6, 21).strftime(fmt)), fmt)
                for fmt in formats
            }
        )
        == 1
    )
    assert pseudonym("ANN@EXAMPLE.COM") == pseudonym("ann@example.com").upper()


@pytest.mark.parametrize("separator", "/-")
def test_day_first_and_month_first_dates_get_unique_reversible_pseudonyms(separator):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(366)]
    values = [f"{day:%m/%d/%Y}" for day in days] + [
        f"{day:%d/%m/%Y}" for day in days if day.day > 12
    ]
    values = [value.replace("/", separator) for value in values]
    replacements = list(map(pseudonym, values))
    assert len(set(replacements)) == len(values)
    assert [pseudonym(value, Permutation(KEY, -1)) for value in replacements] == values


@pytest.mark.parametrize("following", ["", " 100 euros", " 2024", " BANK"])
@pytest.mark.parametrize(
    "iban",
    [
        "BE68 5390 0754 7034",
        "NO93 8601 1117 947",
        "BR18 0036 0305 0000 1000 9795 493C 1",
    ],
)
def test_iban_match_uses_country_length_and_ignores_trailing_text(iban, following):
    assert list(find_replacements(iban + following, Permutation(KEY))) == [
        (0, len(iban), "iban", pseudonym(iban))
    ]
    assert pseudonym(iban).replace(" ", "") == pseudonym(iban.replace(" ", ""))
    assert pseudonym(pseudonym(iban), Permutation(KEY, -1)) == iban


def test_iban_with_unknown_country_is_detected_by_checksum():
    candidates = [f"ZZ{check:02d} 1234 5678 9012 34" for check in range(100)]
    assert [
        match[2]
        for text in candidates
        for match in find_replacements(text, Permutation(KEY))
    ] == ["iban"]


def test_single_digit_area_code_never_maps_to_trunk_prefix():
    values = [f"+61 (2) 5550 {line:04d}" for line in range(200)]
    replacements = list(map(pseudonym, values))
    assert not any("(0)" in value for value in replacements)
    assert [pseudonym(value, Permutation(KEY, -1)) for value in replacements] == values


@pytest.mark.parametrize(
    "text",
    "4111111111111112 DE00370400440532013000 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 v4.0 a@b".split(),
)
def test_invalid_values_are_not_replaced(text):
    assert list(find_replacements(text, Permutation(KEY))) == []


def test_documents_round_trip_and_texts_without_pii_are_unchanged(spark):
    pii_texts = [
        " é, ".join(VALUES),
        "filler " * 200_000 + "192.0.2.17",
        "at 2024-02-29T08:00 from 192.0.2.17",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *pii_texts]),
        (None, pii_texts[2]),
        (10, pii_texts[2]),
    ]
    pseudonymised_df = pseudonymise(documents(spark, rows), KEY)
    assert collect_rows(
        depseudonymise(pseudonymised_df, KEY), "doc_id", "text"
    ) == sort_rows(rows)
    assert collect_rows(
        pseudonymised_df.where("size(spans) = 0"), "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))
    all_values_row = pseudonymised_df.where("doc_id = 8").first()
    actual = [
        (all_values_row.text[span.start : span.end], span.kind)
        for span in all_values_row.spans
    ]
    assert actual == [(pseudonym(value), kind) for value, kind in VALUES.items()]


def test_column_expression_preserves_nulls_and_empty_input_produces_no_rows(spark):
    docs = documents(spark, [(1, "192.0.2.17", "en"), (2, None, None)])
    assert collect_rows(docs.select("doc_id", pseudonymised_text(KEY))) == [
        (1, pseudonym("192.0.2.17")),
        (2, None),
    ]
    assert (
        collect_rows(
            pseudonymise(
                documents(spark, []), resolve_pseudonym_key(documents(spark, []))
            )
        )
        == []
    )


def test_key_is_read_from_env_or_derived_from_texts(spark, monkeypatch):
    monkeypatch.delenv(KEY_ENV_VAR, raising=False)
    key, reordered_key, other_key = (
        resolve_pseudonym_key(documents(spark, enumerate(texts)))
        for texts in ("ab", "ba", "ac")
    )
    assert key == reordered_key != other_key
    monkeypatch.setenv(KEY_ENV_VAR, "configured")
    assert resolve_pseudonym_key(documents(spark, [])) == b"configured"


def test_replaces_all_emails_phone_numbers_and_ips_in_sample(spark, sample_data):
    def extract_pii(docs):
        pattern = r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+"
        return [
            value
            for (text,) in collect_rows(docs, "text")
            for value in re.findall(pattern, text)
        ]

    before = extract_pii(queries.read_table(spark, sample_data, "documents"))
    after = extract_pii(queries.pseudonymised_documents(spark, sample_data))
    assert before and not set(before) & set(after)
    assert (len(before), len(set(before))) == (len(after), len(set(after)))
