"""Test PII pseudonymization. The key and all addresses, numbers and dates are synthetic."""

import re
from datetime import date, datetime
from functools import partial
from ipaddress import IPv4Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiremart.llm import pii
from hiremart.llm.feistel import FeistelCycle
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import assert_rows_equal, get_physical_plan

KEY = b"a key made up for the test"
KINDS = [pii_format.kind for pii_format in pii.PII_FORMATS]

VALUES = {
    "Ann.Lee+7@mail.example.org": "email",
    "éloïse_ж@example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "9807915762804491": "card",
    "219-09-9999": "ssn",
    "+1 (017) 555-0113": "phone",
    "212.555.0199": "phone",
    "(212) 555 0199": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.77": "ip_address",
    "2024-02-29": "date",
    "31.12.1999": "date",
    "25/12/2021": "date",
    "3/7/2021": "date",
    "May 5, 1987": "date",
    "9 September 2001": "date",
    "05 March 1987": "date",
    "June 03, 1990": "date",
    "Jan 22nd, 1975": "date",
    "11th August 1964": "date",
    "07-Oct-2003": "date",
    "31-12-1999": "date",
    "2021/3/7": "date",
}


def pseudonymize(text, steps=1, key=KEY):
    return pii.replace_values(
        text, partial(FeistelCycle(key).step, steps=steps), KINDS
    )[0]


def luhn_checksum(number):
    digits = [
        int(digit) * (1 + i % 2)
        for i, digit in enumerate(reversed(number.replace(" ", "")))
    ]
    return sum(sum(divmod(digit, 10)) for digit in digits) % 10


@pytest.mark.parametrize("size", [2, 3, 10, 64, 65, 1000])
def test_feistel_step_is_reversible_permutation_without_fixed_points(size):
    cycle = FeistelCycle(KEY)
    outputs = [cycle.step(value, size, "test") for value in range(size)]
    assert (
        sorted(outputs)
        == [cycle.step(output, size, "test", -1) for output in outputs]
        == list(range(size))
    )
    assert all(output != value for value, output in enumerate(outputs))


def test_rejects_short_keys_and_unknown_kinds(spark):
    with pytest.raises(ValueError, match="16 bytes"):
        FeistelCycle(b"short")
    with pytest.raises(ValueError, match="passport"):
        pii.pseudonymize(make_documents_df(spark, []), KEY, kinds=["passport"])


@pytest.mark.parametrize(("value", "kind"), VALUES.items())
def test_pseudonymization_changes_value_and_preserves_format(value, kind):
    text, spans = pii.replace_values(f"é {value}!! x", FeistelCycle(KEY).step, KINDS)
    ((detected_kind, start, end),) = spans
    assert (detected_kind, text[:start], text[end:]) == (kind, "é ", "!! x")
    assert text[start:end] not in (value, pseudonymize(value, key=KEY.upper()))
    assert pseudonymize(text[start:end], steps=-1) == value
    if kind != "date":
        assert [
            (c.isdigit(), c.isupper(), c.isalnum() or c) for c in text[start:end]
        ] == [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in value]


def test_pseudonyms_preserve_checksums_and_validity():
    assert (
        luhn_checksum(pseudonymize("4111 1111 1111 1111"))
        == luhn_checksum(pseudonymize("378282246310005"))
        == 0
    )
    assert luhn_checksum(pseudonymize("4111111111111112")) == 1
    iban = pseudonymize("GB82WEST12345698765432")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert IPv4Address(pseudonymize("255.0.99.100"))


def test_pseudonyms_are_consistent_across_formatting_variants():
    assert pseudonymize("4111-1111-1111-1111").replace("-", "") == pseudonymize(
        "4111111111111111"
    )
    assert pseudonymize("ANN@EXAMPLE.ORG").lower() == pseudonymize("ann@example.org")
    assert re.sub(r"\D", "", pseudonymize("+1 212 555 0199")) == "1" + re.sub(
        r"\D", "", pseudonymize("(212) 555-0199")
    )
    assert (
        date.fromisoformat(pseudonymize("1987-05-05"))
        == datetime.strptime(pseudonymize("5 May 1987"), "%d %B %Y").date()
    )


@pytest.mark.parametrize("layout", pii.DATE_FORMATS)
def test_all_date_formats_are_pseudonymized_and_round_trip(layout):
    for month, day, suffix in [
        (1, 2, "nd"),
        (5, 5, "th"),
        (3, 21, "st"),
        (11, 3, "rd"),
        (12, 12, "th"),
    ]:
        date_str = layout.format(
            year=1987, month=month, day=day, name=pii.MONTHS[month - 1], ending=suffix
        )
        assert (
            pseudonymize(date_str)
            != date_str
            == pseudonymize(pseudonymize(date_str), steps=-1)
        )


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29 and 31.04.2020",
        "256.1.1.1, 1.2.3.4.5, 01.2.3.4 or version 2.0.1",
        "DE88 3704 0044 0532 0130 00",
        "000-12-3456 666-12-3456",
        "378282246310006 ab4111111111111111cd 3.4111111111111111",
        "@home, me@localhost, 1700000000000, 12,345 + 678",
    ],
)
def test_non_pii_lookalikes_are_unchanged(text):
    assert pseudonymize(text) == text


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.sampled_from(list(VALUES)),
            st.ip_addresses(v=4).map(str),
            st.integers(0, 10**19).map(str),
            st.dates().flatmap(
                lambda day: st.sampled_from(
                    [str(day), f"{day.month}/{day.day}/{day.year}"]
                )
            ),
            st.text("aZ é\n", max_size=5),
        )
    )
)
def test_arbitrary_value_combinations_round_trip(parts):
    text = "; ".join(parts)
    assert pseudonymize(pseudonymize(text), steps=-1) == text


def test_document_pseudonymization_is_consistent_reversible_and_shuffle_free(spark):
    texts = [
        *(f"Call {value}, now" for value in VALUES),
        f"{LONG_TEXT} {'a.' * 50_000} 203.0.113.77",
        None,
        "",
    ]
    pseudonymized_df = pii.pseudonymize(make_documents_df(spark, texts), KEY)
    assert "Exchange" not in get_physical_plan(pseudonymized_df)
    expected = [(text and pseudonymize(text), int(bool(text))) for text in texts]
    assert_rows_equal(pseudonymized_df.select("text", "n_pii"), expected)
    assert_rows_equal(
        pii.depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"),
        enumerate(texts),
    )


def test_pseudonymizes_only_selected_kinds(spark):
    (row,) = pii.pseudonymize(
        make_documents_df(spark, ["2024-02-29 219-09-9999"]), KEY, kinds=["ssn"]
    ).collect()
    assert row.text.startswith("2024-02-29 ") and row.pii == [("ssn", 11, 22)]


def test_edge_case_rows_are_unchanged(spark):
    pseudonymized_df = pii.pseudonymize(make_edge_case_documents_df(spark), KEY)
    assert_rows_equal(
        pseudonymized_df.select("doc_id", "text", "n_pii", "`a.b`"),
        [(*row[:2], 0, "theirs") for row in EDGE_CASE_ROWS],
    )
