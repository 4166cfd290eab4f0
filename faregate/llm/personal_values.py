"""Detection, validation and format-preserving pseudonymisation of PII values.

Each pseudonym is a valid value with the same format and layout as the original. The mapping ignores
layout, so ``(664) 555-0142`` and ``+1 664.555.0142`` map to the same phone number.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from faregate.llm.feistel import Permutation

# Ordinals of the dates treated as PII. Pseudonyms fall in the same range.
_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Valid area, group and serial numbers for a US Social Security number.
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Country codes keyed by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# The trunk prefix, dialled only on domestic calls, and a pattern matching every other digit.
_TRUNK_PREFIX = "(0)"
_DIALLED_DIGIT = r"[1-9]|(?<!\()0|0(?!\))"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``permute`` returns the pseudonym for a ``pattern`` match, or None if it fails validation."""

    kind: str
    pattern: str
    permute: Callable[[str, Permutation], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _apply_layout(
    text: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), text)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _permute_card_number(text: str, permutation: Permutation) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_digits(text)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + permutation.characters(digits[1:-1], f"card {digits[0]}")
    return _apply_layout(text, payload + _luhn_check_digit(payload))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02d}"


def _permute_iban(text: str, permutation: Permutation) -> str | None:
    normalised = text.replace(" ", "")
    country = normalised[:2]
    check_digits = normalised[2:4]
    account = normalised[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = permutation.characters(account, f"iban {country}")
    return _apply_layout(
        text, country + _iban_check_digits(country, account) + account, "[^ ]"
    )


def _permute_ssn(text: str, permutation: Permutation) -> str | None:
    numbers = list(map(int, text.split("-")))
    if not all(
        number in valid_values for number, valid_values in zip(numbers, _SSN_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *permutation.fields(numbers, _SSN_FIELDS, "ssn")
    )


def _permute_north_american_phone(text: str, permutation: Permutation) -> str:
    digits = _extract_digits(text)
    return _apply_layout(
        text, digits[:-10] + permutation.characters(digits[-10:], "phone 1")
    )


def _permute_international_phone(text: str, permutation: Permutation) -> str | None:
    """Permute a phone number, preserving the first two digits and any trunk prefix.

    Uses cycle walking to skip results whose area code would look like a trunk prefix.
    """
    digits = _extract_digits(text.replace(_TRUNK_PREFIX, ""))
    if not 8 <= len(digits) <= 15:
        return None
    region, number = digits[:2], digits[2:]
    while True:
        number = permutation.characters(number, f"phone {region}")
        pseudonym = _apply_layout(text, region + number, _DIALLED_DIGIT)
        if _TRUNK_PREFIX in text or _TRUNK_PREFIX not in pseudonym:
            return pseudonym


def _permute_ip_address(text: str, permutation: Permutation) -> str | None:
    octets = text.split(".")
    numbers = list(map(int, octets))
    octet_ranges = [_OCTETS[len(octet)] for octet in octets]
    if not all(
        number in valid_values for number, valid_values in zip(numbers, octet_ranges)
    ):
        return None
    return ".".join(map(str, permutation.fields(numbers, octet_ranges, "ip")))


def _permute_email(text: str, permutation: Permutation) -> str:
    local_part, _, domain = text.partition("@")
    return f"{permutation.characters(local_part, f'email {domain.lower()}')}@{domain}"


def _make_date_permuter(
    field_order: str, month_names: Sequence[str] = ()
) -> Callable[[str, Permutation], str | None]:
    """Return a function that permutes dates written in the given ``field_order``, such as ``ymd``."""

    def permute(text: str, permutation: Permutation) -> str | None:
        parts = dict(zip(field_order, re.findall(r"\w+", text)))
        month_number = (
            month_names.index(parts["m"]) + 1 if month_names else int(parts["m"])
        )
        try:
            parsed_date = date(int(parts["y"]), month_number, int(parts["d"]))
        except ValueError:
            return None
        permuted_date = date.fromordinal(
            *permutation.fields([parsed_date.toordinal()], [_DAYS], "date")
        )
        is_padded = (
            parts["d"].startswith("0")
            if month_names
            else len(parts["m"] + parts["d"]) == 4
        )
        format_number = "{:02d}".format if is_padded else str
        month = (
            month_names[permuted_date.month - 1]
            if month_names
            else format_number(permuted_date.month)
        )
        fields = {
            "y": str(permuted_date.year),
            "m": month,
            "d": format_number(permuted_date.day),
        }
        return _apply_layout(text, [fields[name] for name in field_order], r"\w+")

    return permute


def _permute_day_first_date(text: str, permutation: Permutation) -> str | None:
    """Permute a day-first date, cycle walking until the day exceeds 12 so the field order stays unambiguous."""
    permute = _make_date_permuter("dmy")
    pseudonym = permute(text, permutation)
    while pseudonym and int(re.split("[/-]", pseudonym)[0]) <= len(_MONTHS):
        pseudonym = permute(pseudonym, permutation)
    return pseudonym


def _regex_union(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_YEAR = r"(?:19|20)\d\d"
_MONTH = _regex_union(_MONTHS)
_SHORT_MONTH = _regex_union(_SHORT_MONTHS)
_DATE_IN_EITHER_ORDER = rf"\d\d?(?:/\d\d?/|-\d\d?-){_YEAR}"

# The country-specific length is the only way to tell where a space-separated IBAN ends.
_LISTED_IBAN = r"(?=[A-Z]{2}\d\d)" + _regex_union(
    f"{_regex_union(countries.split())}(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_OTHER_COUNTRY = (
    f"[A-Z]{{2}}(?<!{_regex_union(' '.join(_IBAN_COUNTRIES.values()).split())})"
)

# In priority order: if several formats match at the same position, the first valid match is used.
FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9](?u:[\w.%+-]){0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiFormat("iban", _LISTED_IBAN, _permute_iban),
    PiiFormat(
        "iban",
        _OTHER_COUNTRY + r"\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})",
        _permute_card_number,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _permute_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone", r"\+1[ .-]?\d{3} ?\d{3}[ -]?\d{4}", _permute_north_american_phone
    ),
    PiiFormat("phone", r"\+[2-9](?:[ -]?\d){7,14}", _permute_international_phone),
    PiiFormat(
        "phone",
        r"\+[2-9]\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){5,12}",
        _permute_international_phone,
    ),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    PiiFormat("date", rf"{_YEAR}(?:-\d\d-\d\d|/\d\d/\d\d)", _make_date_permuter("ymd")),
    PiiFormat("date", _DATE_IN_EITHER_ORDER, _make_date_permuter("mdy")),
    PiiFormat("date", _DATE_IN_EITHER_ORDER, _permute_day_first_date),
    PiiFormat("date", rf"\d\d?\.\d\d?\.{_YEAR}", _make_date_permuter("dmy")),
    PiiFormat("date", rf"{_MONTH} \d\d?, {_YEAR}", _make_date_permuter("mdy", _MONTHS)),
    PiiFormat("date", rf"\d\d? {_MONTH} {_YEAR}", _make_date_permuter("dmy", _MONTHS)),
    PiiFormat(
        "date",
        rf"{_SHORT_MONTH}\.? \d\d?, {_YEAR}",
        _make_date_permuter("mdy", _SHORT_MONTHS),
    ),
    PiiFormat(
        "date",
        rf"\d\d?[ /-]{_SHORT_MONTH}\.?[ /-]{_YEAR}",
        _make_date_permuter("dmy", _SHORT_MONTHS),
    ),
)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so it cannot match inside a word or longer dotted number. Dates may have a time suffix."""
    return re.compile(
        rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern})(?!\.\d)(?:(?![A-Za-z0-9])|(?=T\d\d:))",
        re.ASCII,
    )


_MATCHERS = [
    (_compile_with_boundaries(pii_format.pattern), pii_format) for pii_format in FORMATS
]
_ANY_FORMAT = _compile_with_boundaries(
    "|".join(pii_format.pattern for pii_format in FORMATS)
)


def find_replacements(
    text: str, permutation: Permutation
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for each valid PII value in ``text``, from left to right."""
    position = 0
    while candidate := _ANY_FORMAT.search(text, position):
        position = candidate.start() + 1
        for matcher, pii_format in _MATCHERS:
            match = matcher.match(text, candidate.start())
            if match and (pseudonym := pii_format.permute(match[0], permutation)):
                yield match.start(), match.end(), pii_format.kind, pseudonym
                position = match.end()
                break
