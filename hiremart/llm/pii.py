"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value that passes its format's validation is ranked among all values of that format, and the rank is encrypted
with a keyed Feistel permutation. The mapping preserves validity, is deterministic across documents, has no
collisions, and is reversible with the key. It needs no lookup table and no shuffle. Names and street addresses have
no fixed format and are not detected.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, size

from hiremart.llm.feistel import FeistelCycle
from hiremart.llm.tasks import (
    batched_udf,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    31: "MT",
}

MONTHS = "January February March April May June July August September October November December".split()
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Supported date formats. An ambiguous date is parsed with the first format that matches.
DATE_FORMATS = (
    "{year}-{month:02}-{day:02}",
    "{year}-{month}-{day}",
    "{year}/{month:02}/{day:02}",
    "{year}/{month}/{day}",
    "{day:02}.{month:02}.{year}",
    "{day}.{month}.{year}",
    "{day}.{month:02}.{year}",
    "{day:02}-{month:02}-{year}",
    "{month:02}-{day:02}-{year}",
    "{day}-{month}-{year}",
    "{month}-{day}-{year}",
    "{month:02}/{day:02}/{year}",
    "{day:02}/{month:02}/{year}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{month}/{day:02}/{year}",
    "{name} {day}, {year}",
    "{name} {day:02}, {year}",
    "{name} {day}{ending}, {year}",
    "{day} {name} {year}",
    "{day:02} {name} {year}",
    "{day}{ending} {name} {year}",
    "{name:.3} {day}, {year}",
    "{name:.3} {day:02}, {year}",
    "{name:.3} {day}{ending}, {year}",
    "{day} {name:.3} {year}",
    "{day:02} {name:.3} {year}",
    "{day}{ending} {name:.3} {year}",
    "{day:02}-{name:.3}-{year}",
    "{day}-{name:.3}-{year}",
)
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

_MONTH_NUMBERS = {
    name[:length]: number
    for length in (None, 3)
    for number, name in enumerate(MONTHS, 1)
}
_MONTH = f"(?:{'|'.join(_MONTH_NUMBERS)})"
_DAY = r"\d\d?(?:st|nd|rd|th)?"

# Maps (value, domain size, tweak) to another value in [0, domain size).
Permute = Callable[[int, int, str], int]


class PiiFormat(NamedTuple):
    """A PII type with its candidate regex and converter. `convert` returns None for an invalid candidate."""

    kind: str
    pattern: str
    convert: Callable[[str, Permute], str | None]


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    kinds: Collection[str] | None = None,
) -> DataFrame:
    """Replace PII of the given `kinds` (default: all `PII_FORMATS`) with pseudonyms throughout each text.

    Adds `n_pii` and a `pii` array with the `kind`, `start` and `end` of each pseudonym. Offsets are code points in
    the output text. Texts without valid PII, including null and empty ones, are unchanged. In modified texts, invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    return _transform_pii(
        docs, partial(FeistelCycle(key).step, steps=1), text_col, kinds
    )


def depseudonymize(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    kinds: Collection[str] | None = None,
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and kinds."""
    return _transform_pii(
        docs, partial(FeistelCycle(key).step, steps=-1), text_col, kinds
    )


def replace_values(
    text: str, permute: Permute, kinds: Collection[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace valid PII of the given kinds, returning the new text and a (kind, start, end) span per replacement."""
    parts, spans, last_end, offset = [], [], 0, 0
    for match in (
        _CANDIDATE_PATTERN.finditer(text) if _PREFILTER_PATTERN.search(text) else ()
    ):
        if match.lastgroup in kinds and (
            converted := _CONVERTERS[match.lastgroup](match[0], permute)
        ):
            parts += text[last_end : match.start()], converted
            spans.append(
                (
                    match.lastgroup,
                    match.start() + offset,
                    match.start() + offset + len(converted),
                )
            )
            last_end = match.end()
            offset = offset + len(converted) - len(match[0])
    return "".join([*parts, text[last_end:]]), spans


def _transform_pii(
    docs: DataFrame, permute: Permute, text_col: str, kinds: Collection[str] | None
) -> DataFrame:
    selected_kinds = set(_CONVERTERS if kinds is None else kinds)
    if unknown := selected_kinds - set(_CONVERTERS):
        raise ValueError(
            f"Unknown kinds {sorted(unknown)}; choose from {list(_CONVERTERS)}."
        )

    def convert(text: str) -> tuple[str | None, list]:
        converted, spans = replace_values(text, permute, selected_kinds)
        return converted if spans else None, spans

    converted_col = temp_column_name()
    result_type = (
        f"{converted_col} string, pii array<struct<kind: string, start: int, end: int>>"
    )
    converted_df = with_struct_fields(
        docs, batched_udf(convert, result_type)(sanitize_text(text_col))
    )
    return converted_df.withColumns(
        {text_col: coalesce(converted_col, text_col), "n_pii": size("pii")}
    ).drop(converted_col)


def _permute_choices(
    symbols: Sequence, alphabets: Sequence[Sequence], permute: Permute, tweak: str
) -> list:
    """Encode the symbols, one per alphabet, as a mixed-radix integer, then permute and decode it."""
    rank = 0
    for symbol, alphabet in zip(symbols, alphabets):
        rank = rank * len(alphabet) + alphabet.index(symbol)
    rank = permute(rank, math.prod(map(len, alphabets)), tweak)
    permuted = []
    for alphabet in reversed(alphabets):
        rank, index = divmod(rank, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _same_category_characters(character: str) -> list[str]:
    """Return the characters in the same Unicode category and 128-code-point block, such as a to z for q."""
    block_start = ord(character) & ~127
    category = unicodedata.category(character)
    return [
        char
        for char in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(char) == category
    ]


def _permute_characters(
    value: str, permute: Permute, tweak: str, alnum_slice: slice = slice(None)
) -> str:
    """Jointly permute a slice of the alphanumerics. Punctuation and case are preserved and don't affect the mapping."""
    indices = [i for i, character in enumerate(value) if character.isalnum()][
        alnum_slice
    ]
    characters = list(value)
    symbols = [value[i] for i in indices]
    for i, character in zip(
        indices,
        _permute_choices(
            symbols, list(map(_same_category_characters, symbols)), permute, tweak
        ),
    ):
        characters[i] = character
    return "".join(characters)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _permute_email(value: str, permute: Permute) -> str | None:
    local_part, domain = value.split("@")
    if not any(map(str.isalnum, local_part)):
        return None
    return (
        _permute_characters(local_part, permute, f"email {domain.lower()}")
        + "@"
        + domain
    )


def _iban_check_digits(value: str) -> str:
    rearranged = f"{value[4:]}{value[:2]}00".replace(" ", "")
    return format(
        98 - int("".join(str(int(character, 36)) for character in rearranged)) % 97,
        "02",
    )


def _permute_iban(value: str, permute: Permute) -> str | None:
    if value[2:4] != _iban_check_digits(value):
        return None
    permuted = _permute_characters(value, permute, f"iban {value[:2]}", slice(4, None))
    return permuted[:2] + _iban_check_digits(permuted) + permuted[4:]


def _luhn_remainder(value: str) -> int:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10


def _permute_card_number(value: str, permute: Permute) -> str | None:
    """Permute a card number, preserving its first digit and Luhn remainder.

    16-digit numbers are accepted even if invalid, because a mistyped card number is still sensitive.
    """
    remainder = _luhn_remainder(value)
    if len(_extract_digits(value)) != 16 and (remainder or value[0] not in "23456"):
        return None
    payload = _permute_characters(
        value, permute, f"card {value[0]} {remainder}", slice(1, -1)
    )[:-1]
    return payload + str((remainder - _luhn_remainder(payload + "0")) % 10)


def _is_valid_ssn(ssn: str) -> bool:
    area, group, serial = map(int, ssn.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_ssn(value: str, permute: Permute) -> str | None:
    if not _is_valid_ssn(value):
        return None
    while not _is_valid_ssn(value := _permute_characters(value, permute, "ssn")):
        pass
    return value


def _permute_phone(value: str, permute: Permute) -> str:
    """Permute a phone number, preserving the optional +1 if North American and the first two digits otherwise."""
    is_north_american = not value.startswith("+") or value.startswith("+1")
    return _permute_characters(
        value, permute, "phone", slice(-10 if is_north_american else 2, None)
    )


def _permute_ip_address(value: str, permute: Permute) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = [int(octet) for octet in value.split(".")]
    octet_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1]
        for octet in value.split(".")
    ]
    if any(
        octet not in octet_range for octet, octet_range in zip(octets, octet_ranges)
    ):
        return None
    return ".".join(
        map(str, _permute_choices(octets, octet_ranges, permute, "ip_address"))
    )


def _format_date(day: date, date_format: str) -> str:
    suffix = ORDINAL_SUFFIXES.get(day.day, "th")
    return date_format.format(
        year=day.year,
        month=day.month,
        day=day.day,
        name=MONTHS[day.month - 1],
        ending=suffix,
    )


def _parse_date(value: str) -> tuple[date, str] | None:
    parts = re.findall(r"\d+|[A-Z][a-z]+", value)
    for date_format in DATE_FORMATS:
        fields = dict(zip(re.findall("year|month|name|day", date_format), parts))
        with suppress(KeyError, ValueError):
            month = (
                _MONTH_NUMBERS[fields["name"]]
                if "name" in fields
                else int(fields["month"])
            )
            day = date(int(fields["year"]), month, int(fields["day"]))
            if FIRST_DAY <= day <= LAST_DAY and _format_date(day, date_format) == value:
                return day, date_format
    return None


def _permute_date(value: str, permute: Permute) -> str | None:
    """Permute the parsed date so it maps consistently across formats, skipping results that would parse differently."""
    if not (parsed := _parse_date(value)):
        return None
    day, date_format = parsed
    while True:
        day = FIRST_DAY + timedelta(
            permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date")
        )
        if _parse_date(formatted := _format_date(day, date_format)) == (
            day,
            date_format,
        ):
            return formatted


def _standalone_pattern(*patterns: str) -> str:
    """Build a regex matching any of the ASCII patterns, except within a longer word or number. A time may follow."""
    return rf"(?<!\w)(?<!\d\.)(?a:{'|'.join(patterns)})(?:(?!\w)(?!\.\d)|(?=T\d\d:))"


def _iban_pattern(length: int, countries: str) -> str:
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"


PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\w%+-])\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "iban",
        r"(?=[A-Z]{2}\d)"
        + _standalone_pattern(
            *map(_iban_pattern, IBAN_COUNTRIES, IBAN_COUNTRIES.values())
        ),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _standalone_pattern(
            r"\d{14,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card_number,
    ),
    PiiFormat("ssn", _standalone_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat(
        "phone",
        _standalone_pattern(
            r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}",
            r"\(\d{3}\)[ -]?\d{3}[ .-]?\d{4}",
            r"\d{3}[.-]\d{3}[.-]\d{4}",
            r"\+[2-9](?:[ ()-]{0,2}\d){7,14}",
        ),
        _permute_phone,
    ),
    PiiFormat(
        "ip_address",
        _standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ip_address,
    ),
    PiiFormat(
        "date",
        _standalone_pattern(
            r"\d{4}[-/]\d\d?[-/]\d\d?",
            r"\d\d?[-./]\d\d?[-./]\d{4}",
            rf"{_MONTH} {_DAY}, \d{{4}}",
            rf"{_DAY}[ -]{_MONTH}[ -]\d{{4}}",
        ),
        _permute_date,
    ),
)

_CONVERTERS = {fmt.kind: fmt.convert for fmt in PII_FORMATS}
_CANDIDATE_PATTERN = re.compile(
    r"(?<!\w)(?:"
    + "|".join(f"(?P<{fmt.kind}>{fmt.pattern})" for fmt in PII_FORMATS)
    + ")"
)
_PREFILTER_PATTERN = re.compile("[0-9@]")
