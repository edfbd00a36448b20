"""Strict parsing of untrusted text. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode_outer,
    from_json,
    get,
    json_object_keys,
    lit,
    schema_of_variant,
    transform,
    when,
)

from crosswind.functions.columns import as_column

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# The name is random so that a producer cannot guess it and inject JSON that escapes the envelope.
_SENTINEL_FIELD = f"_{secrets.token_hex(8)}"
_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_json_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse text containing exactly one JSON object into a struct with the schema ``fields_ddl``.

    Any other input yields null, and a type mismatch nulls only the affected field. Plain ``from_json`` cannot
    distinguish a malformed object from an empty one and ignores trailing text. To validate and parse in one pass, the
    text is wrapped in an array and followed by a sentinel, which is the array's second and last element only if the
    text is a single valid JSON value.

    The result is a generator expression with one row per input row, so select it with an alias before accessing its
    fields. This prevents the optimizer from repeating the parse in each filter on those fields.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        as_column(text),
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    envelope = from_json(
        wrapped,
        f"{_SENTINEL_FIELD} array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, flawed string",
        _JSON_OPTIONS,
    )

    def extract_valid_object(parsed: Column) -> Column:
        # Spark keeps parsing after a malformed string as it does after a type mismatch, so revalidate corrupt records.
        is_well_formed = (
            parsed["flawed"].isNull() | json_object_keys(parsed["flawed"]).isNotNull()
        )
        objects = parsed[_SENTINEL_FIELD]
        has_valid_sentinel = (array_size(objects) == 2) & get(objects, 1)[
            _SENTINEL_FIELD
        ]
        return when(
            has_valid_sentinel & is_well_formed, objects[0].dropFields(_SENTINEL_FIELD)
        )

    return explode_outer(transform(array(envelope), extract_valid_object))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_wire_time(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null if the format or value is invalid."""
    text = as_column(text)
    return when(text.rlike(_WIRE_TIME_PATTERN), text.try_cast("timestamp_ntz"))
