"""JSON parsing and extraction using Spark's `variant` type, so that a bad value never affects other fields."""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)

from hiremart.functions.columns import ColumnOrName, as_column
from hiremart.session import REPEATED_NAMES_SETTING

# Accept only standard JSON, and lift the parser's default limits on string and number length.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

_END_SENTINEL = secrets.token_hex(16)
_WHITESPACE = " \t\r\n"

_HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_ANY_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
# Each match starts where the previous one ended and consumes complete escape sequences, so that an escaped
# backslash followed by 'u' is never mistaken for a Unicode escape.
_UP_TO_LONE_SURROGATE = rf"(?s)\G((?:[^\\]++|{_HIGH_SURROGATE}{_LOW_SURROGATE}|(?!{_ANY_SURROGATE})\\.)*+){_ANY_SURROGATE}"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING + r'|[\[\]{},]|[^"\[\]{},]++'

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}


def with_parsed_json(
    df: DataFrame, output_column: str, json_text: ColumnOrName
) -> DataFrame:
    """Parse `json_text` into the variant `output_column`, which is null unless the text is exactly one JSON value.

    If an object has duplicate keys, the last value is used. Spark only supports this through a session setting,
    which `session.allow_duplicate_json_keys` enables.
    """
    return df.withColumn(output_column, get(_parse_single_json_value(df, json_text), 0))


def parse_valid_json_rows(
    df: DataFrame, output_column: str, json_text: ColumnOrName
) -> DataFrame:
    """Parse like `with_parsed_json`, but drop invalid rows. Filtering on the new column would parse each row twice."""
    return df.withColumn(
        output_column, explode(_parse_single_json_value(df, json_text))
    )


def _parse_single_json_value(df: DataFrame, json_text: ColumnOrName) -> Column:
    """Parse exactly one JSON value into a one-element array; return an empty array or null for any other input."""
    if df.sparkSession.conf.get(REPEATED_NAMES_SETTING).lower() != "true":
        raise RuntimeError(
            f"Set {REPEATED_NAMES_SETTING}, or documents that repeat a name would be lost."
        )

    def is_fully_parsed(values: Column) -> Column:
        return (size(values) == 2) & (text_at(get(values, 1)) == _END_SENTINEL)

    # The parser stops after the first value, so append a random sentinel to verify that it consumed all the input.
    wrapped = concat(lit("["), as_column(json_text), lit(f',"{_END_SENTINEL}"]'))
    parsed = array(from_json(wrapped, "array<variant>", JSON_OPTIONS))
    return transform(F.filter(parsed, is_fully_parsed), lambda values: values[0])


def set_json_member(json_object: ColumnOrName, key: str, value_json: Column) -> Column:
    """Add or replace the top-level member `key` in a valid JSON object string.

    Other members are preserved verbatim, because parsing and reserializing them would round high-precision numbers.
    """
    json_text = as_column(json_object)
    quoted_key = json.dumps(key)
    trimmed = btrim(json_text, lit(_WHITESPACE))
    body = btrim(substr(trimmed, lit(2), length(trimmed) - 2), lit(_WHITESPACE))
    members = when(json_text.contains(quoted_key), split_raw_json(json_text)).otherwise(
        array(body)
    )
    other_members = F.filter(
        members, lambda member: (member != "") & ~member.startswith(quoted_key)
    )
    return concat(
        lit("{"),
        concat_ws(",", other_members, concat(lit(f"{quoted_key}:"), value_json)),
        lit("}"),
    )


def split_raw_json(json_text: ColumnOrName) -> Column:
    """Split a valid JSON object or array into the raw, trimmed text of its top-level members or elements."""

    def scan_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_boundary = ((acc["depth"] == 0) != (depth == 0)) | (
            (depth == 1) & (token == ",")
        )
        boundaries = when(is_boundary, array_append(acc["cuts"], acc["at"])).otherwise(
            acc["cuts"]
        )
        return struct(
            depth.alias("depth"), (acc["at"] + 1).alias("at"), boundaries.alias("cuts")
        )

    def split_tokens(tokens: Column) -> Column:
        def join_tokens_between(start: Column, end: Column) -> Column:
            return btrim(
                array_join(F.slice(tokens, start + 1, end - start - 1), ""),
                lit(_WHITESPACE),
            )

        def extract_segments(acc: Column) -> Column:
            num_segments = size(acc["cuts"]) - 1
            return zip_with(
                F.slice(acc["cuts"], 1, num_segments),
                F.slice(acc["cuts"], 2, num_segments),
                join_tokens_between,
            )

        initial_state = struct(lit(0), lit(1), array()).cast(
            "struct<depth: int, at: int, cuts: array<int>>"
        )
        return aggregate(tokens, initial_state, scan_token, extract_segments)

    return array_remove(
        transform(array(regexp_extract_all(json_text, lit(_TOKEN), 0)), split_tokens)[
            0
        ],
        "",
    )


def starts_with_json_object(json_text: ColumnOrName) -> Column:
    """Check whether the trimmed text starts with '{'. Much cheaper than checking the type of a parsed document."""
    return btrim(json_text, lit(_WHITESPACE)).startswith("{")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type: 'string', 'number', 'boolean', 'array', 'object' or 'null'; null for a missing value."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = create_map(
        *(lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    return when(
        as_column(value).isNotNull(),
        coalesce(try_element_at(type_map, spark_type), lit("number")),
    )


def value_at(document: ColumnOrName, path: str) -> Column:
    """Return the variant at the case-sensitive `path`, or null if it is missing."""
    return try_variant_get(document, path, "variant")


def text_at(document: ColumnOrName, path: str = "$") -> Column:
    """Return the value at `path` as text: strings unchanged, JSON null as null, and other values as compact JSON."""
    return try_variant_get(document, path, "string")


def string_at(document: ColumnOrName, path: str = "$") -> Column:
    """Return the string at `path`, or null if the value is not a string."""
    return when(
        schema_of_variant(value_at(document, path)) == "STRING", text_at(document, path)
    )


def array_at(document: ColumnOrName, path: str = "$") -> Column:
    """Return the array at `path`, or null if the value is not an array."""
    return try_variant_get(document, path, "array<variant>")


def fields_at(document: ColumnOrName, path: str = "$") -> Column:
    """Return the object at `path` as a map, or null if the value is not an object."""
    return try_variant_get(document, path, "map<string,variant>")


def repair_surrogates(json_text: ColumnOrName, marks: int = 1) -> Column:
    """Replace each unpaired UTF-16 surrogate escape with `marks` escaped replacement characters (U+FFFD).

    This must run before parsing, which turns an unpaired surrogate into a '?' indistinguishable from a literal one.
    """
    return regexp_replace(json_text, _UP_TO_LONE_SURROGATE, "$1" + r"\\ufffd" * marks)


def json_length_without_keys(value: ColumnOrName) -> Column:
    """Return the character length of a variant serialized as compact JSON, excluding object keys."""
    return length(regexp_replace(to_json(value), f"{_STRING}:|({_STRING})", "$1"))
