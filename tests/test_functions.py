"""Tests for column expressions."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import parse_json, to_json

from hiremart.functions import arithmetic, documents, geo, keys, text, times, urls
from tests.support import as_tuples, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against cases of the form (*inputs, expected)."""

    def assert_expression(expression, schema, cases):
        df = make_df(spark, [case[:-1] for case in cases], schema)
        assert as_tuples(df.select(expression.alias("result"))) == [
            case[-1:] for case in cases
        ]

    return assert_expression


def digest(value):
    return md5(value.encode()).hexdigest()


def test_surrogate_key_distinguishes_null_from_empty(check):
    cases = [
        ("é", 1, digest("é-1")),
        ("", 1, digest("-1")),
        (None, 1, digest(f"{keys.NULL_TOKEN}-1")),
    ]
    check(keys.surrogate_key("a", "b"), "a string, b int", cases)


def test_legacy_surrogate_key_treats_null_as_empty(check):
    key = keys.surrogate_key("a", "b", null_token=keys.LEGACY_NULL_TOKEN)
    check(key, "a string, b int", [("", 1, digest("-1")), (None, 1, digest("-1"))])


def test_normalize_label(check):
    cases = [
        (None, "UNKNOWN"),
        ("  ", ""),
        (" Straße  é ", "STRASSE  É"),
        ("a\t", "A\t"),
    ]
    check(keys.normalize_label("a"), "a string", cases)


def test_safe_add_and_subtract_treat_null_as_zero(check):
    schema = "a int, b int, c int"
    check(
        arithmetic.safe_add("a", "b", "c"),
        schema,
        [(4, None, 5, 9), (None, None, None, 0)],
    )
    check(
        arithmetic.safe_subtract("a", "b", "c"),
        schema,
        [(9, 4, 3, 2), (None, None, 7, -7)],
    )


def test_safe_divide_keeps_full_precision_of_wide_decimals(check):
    cases = [(1, 3, 1 / 3), (1, 0, None), (0, 4, 0.0), (None, 4, None), (4, None, None)]
    check(arithmetic.safe_divide("a", "b"), "a decimal(38,0), b decimal(38,0)", cases)


def test_percentage_rounds_half_up(check):
    cases = [
        (201, 20_000, Decimal("1.01")),
        (201 * 10**8 - 1, 2 * 10**12, Decimal("1.00")),
        (1, 0, None),
    ]
    check(arithmetic.percentage("a", "b"), "a bigint, b bigint", cases)


def test_width_bucket_includes_lower_bounds(check):
    cases = [(9.9, 0), (10.0, 1), (29.99, 2), (30.0, 3), (50.0, 5), (None, None)]
    check(arithmetic.width_bucket("a", 10, 50, 4), "a double", cases)


def test_haversine_distance(check):
    schema = "a double, b double, c double, d double"
    coordinate_cols = "abcd"
    cases = [
        (0, 0, 90, 0, 6222),
        (-12, -94, 12, 86, 12444),
        (0, 179.5, 0, -179.5, 69),
        (None, 0, 0, 0, None),
    ]
    check(F.round(geo.haversine_distance(*coordinate_cols)), schema, cases)
    check(
        F.round(geo.haversine_distance(*coordinate_cols, unit="km")),
        schema,
        [(0, 0, 90, 0, 10013)],
    )
    with pytest.raises(ValueError, match="unit"):
        geo.haversine_distance(*coordinate_cols, unit="m")


def test_url_host(check):
    cases = [
        ("https://a.example:80/x", "a.example:80"),
        ("android-app://b.example?q=/", "b.example"),
        ("HTTP://c.example", "HTTP:"),
        (None, None),
    ]
    check(urls.url_host("a"), "a string", cases)


def test_url_path(check):
    cases = [
        ("http://a.example/x/y/#z?q", "x/y/#z"),
        ("a.example?q=1", ""),
        ("a.example", None),
        ("a?u=/v?w", "v"),
    ]
    check(urls.url_path("a"), "a string", cases)


def test_url_parameter(check):
    cases = [
        ("a?id=%20&b=2", "%20"),
        ("a?uid=7&id=8", "7"),
        ("a?id=&b", None),
        ("a?id=1id=2", "1"),
        ("a", None),
    ]
    check(urls.url_parameter("a", "id"), "a string", cases)


def test_distinct_words_and_strip_accents(check):
    check(
        text.distinct_words("a"),
        "a string",
        [("V++, Pâté; v++ 2", ("v++", "pâté", "2")), (None, ())],
    )
    check(
        text.strip_accents("a"),
        "a string",
        [("Müllvarde SØN Café 数", "Mullvarde SON Cafe 数")],
    )


def test_utc_expressions_ignore_session_time_zone(check):
    in_dst_gap = datetime(2026, 3, 8, 2, 30, 0, 120000)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    cases = [(ntz.replace(tzinfo=UTC), ntz) for ntz in (in_dst_gap, before_epoch)]
    check(times.to_utc_ntz("a"), "a timestamp", cases)
    check(
        times.from_utc_ntz("a"),
        "a timestamp_ntz",
        [(ntz, instant) for instant, ntz in cases],
    )
    check(
        times.utc_date("a"),
        "a timestamp",
        [(instant, ntz.date()) for instant, ntz in cases],
    )
    day = timedelta(days=1)
    check(
        times.add_duration("a", day),
        "a timestamp",
        [(instant, instant + day) for instant, _ in cases],
    )
    check(
        times.add_calendar_units("a", "day", 1),
        "a timestamp",
        [(instant, instant + day) for instant, _ in cases],
    )
    check(
        times.format_instant("a"),
        "a timestamp",
        [(cases[0][0], "2026-03-08T02:30:00.12+00:00")],
    )
    check(
        times.from_utc_ntz("a"),
        "a date",
        [(date(2026, 3, 8), datetime(2026, 3, 8, tzinfo=UTC))],
    )


def test_parse_timestamp_ntz_preserves_local_time(check):
    valid_inputs = [
        "2026-03-08T02:30:00-05:00",
        "2026-03-08 02:30",
        "20260308T023000Z",
        "2026-03-08T02:30+0530",
    ]
    invalid_inputs = [
        "2026",
        "20260308",
        "today",
        "2026-02-30T00:00:00Z",
        "2026-03-08T25:00",
        "2026-03-08T02:30\n",
        "",
    ]
    cases = [(value, datetime(2026, 3, 8, 2, 30)) for value in valid_inputs] + [
        (t, None) for t in invalid_inputs
    ]
    cases += [("2026-03-08", datetime(2026, 3, 8))]
    cases += [("2026-03-08T02:30:01,1234567Z", datetime(2026, 3, 8, 2, 30, 1, 123456))]
    check(times.parse_timestamp_ntz("a"), "a string", cases)


def test_parse_instant_requires_utc_offset(check):
    valid_inputs = [
        "2026-03-08T12:00:00Z",
        "2026-03-08T07:00-05:00",
        "20260308T173000+0530",
        "2026-03-08T13:00:00.0+01",
    ]
    cases = [(value, datetime(2026, 3, 8, 12, tzinfo=UTC)) for value in valid_inputs]
    check(
        times.parse_instant("a"),
        "a string",
        [*cases, ("2026-03-08T12:00:00", None), ("2026-03-08", None)],
    )


def test_with_parsed_json_requires_exactly_one_value(spark):
    texts = [
        ' {"a": 1, "a": 2}\n',
        "[1]",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}]',
        "{},{}",
        "{'a': 1}",
        "",
        None,
    ]
    parsed_df = documents.with_parsed_json(
        make_df(spark, [(t,) for t in texts], "text string"), "value", "text"
    )
    assert as_tuples(parsed_df.select(to_json("value"))) == [
        ('{"a":2}',),
        ("[1]",),
        *[(None,)] * 7,
    ]


def test_json_type(check):
    cases = [
        ('"1"', "string"),
        ("1.5", "number"),
        ("[{}]", "array"),
        ("{}", "object"),
        ("null", "null"),
        (None, None),
    ]
    check(documents.json_type(parse_json("a")), "a string", cases)


def test_repair_surrogates_matches_utf16_decoder(spark):
    # Synthetic malformed input: random sequences of surrogates, backslashes and text that resembles an escape.
    rng = random.Random(1)
    fragments = [
        "\ud83d",
        "\ude80",
        "\\",
        "ud83d",
        "?",
        "\N{REPLACEMENT CHARACTER}",
        '"',
        "é",
    ]
    malformed = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(8)] * 40 + [200_000]
    ]
    df = make_df(spark, [(json.dumps(value),) for value in malformed], "text string")
    repaired_col = documents.repair_surrogates("text")
    results = as_tuples(
        df.select(repaired_col, documents.repair_surrogates(repaired_col))
    )
    expected = [
        value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
        for value in malformed
    ]
    assert [json.loads(repaired) for repaired, _ in results] == expected
    assert all(repaired == repaired_twice for repaired, repaired_twice in results)
