"""Strict JSON Lines parsing on top of Spark's lenient `from_json`.

`from_json` stops after the first value, so it accepts lines with trailing content. To detect this,
each line is wrapped in an array between two sentinel objects. The sentinels are parsed at their
expected indexes only if the line contains exactly one value.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_values,
    replace,
    substring,
    transform,
    when,
)

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# The sentinel objects' only field. Its name is random so that input cannot spoof a sentinel.
_SENTINEL_FIELD = f"g{secrets.token_hex(8)}"


def parse_object(line: Column, fields: Mapping[str, str]) -> Column:
    """Parse a line with the given field types, for `is_valid_object` and `get_parsed_fields`."""
    fields_ddl = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in {**fields, _SENTINEL_FIELD: "int"}.items()
    )
    sentinel = f'{{"{_SENTINEL_FIELD}":0}}'
    document = concat(lit(f'{{"items":[{sentinel},'), line, lit(f",{sentinel}]}}"))
    return from_json(
        document, f"items array<struct<{fields_ddl}>>, damage string", _STRICT
    )


def get_parsed_fields(parsed: Column) -> Column:
    """Extract the struct of parsed fields from a `parse_object` result."""
    return get(parsed["items"], 1)


def is_valid_object(parsed: Column) -> Column:
    """Check whether `parse_object` found exactly one valid JSON object matching the schema."""
    sentinels = parsed["items"][_SENTINEL_FIELD]
    return (
        parsed["damage"].isNull()
        & get(sentinels, 0).isNotNull()
        & get_parsed_fields(parsed).isNotNull()
        & get(sentinels, 2).isNotNull()
    )


def is_single_object(line: Column) -> Column:
    """Check whether a line is exactly one valid JSON object, regardless of schema."""
    return parse_object(line, {}) == parse_object(lit("{}"), {})


def field_types(line: Column) -> Column:
    """Return (field, json_type) for each top-level key, preserving order and duplicates."""
    # 5 and "5" parse to the same string. Add a space after each quote to distinguish JSON strings.
    marked = from_json(replace(line, lit('"'), lit('" ')), "map<string, string>")
    types = transform(map_values(marked), _infer_json_type)
    return arrays_zip(json_object_keys(line).alias("field"), types.alias("json_type"))


def _infer_json_type(value: Column) -> Column:
    first_char = substring(value, 1, 1)
    return (
        when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
