"""Parse dump lines into raw records, enforcing strict JSON and the declared field types."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    schema_of_variant,
    size,
    struct,
    to_variant_object,
    when,
)

from starledger.functions.strict_json import (
    get_parsed_fields,
    is_valid_object,
    is_single_object,
    parse_object,
)
from starledger.schemas import IMAGE_FIELDS, KEY

_STRING_FIELDS = [*KEY, "title", "text"]
# Schema of a dump record. Spark coerces any JSON value to a string, so string fields are read as
# variants, which preserve the JSON type and distinguish a null from a missing key.
RECORD_FIELDS = {
    **dict.fromkeys(_STRING_FIELDS, "variant"),
    "rating": "double",
    "helpful_vote": "variant",
    "verified_purchase": "boolean",
    "timestamp": "variant",
    "images": f"array<struct<{', '.join(f'{name}: variant' for name in IMAGE_FIELDS)}>>",
}
_MAX_BIGINT = 2**63 - 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the feed record fields and a `defect` column (bad_json, bad_type or null) to dump lines.

    Valid lines are parsed once. Only lines that fail are parsed again, to classify the error.
    Only the first image is retained, and it is null if any of its keys is missing.
    """
    parse_expr, parsed_cols, record_cols = _build_parse_expressions()
    return (
        lines.withColumn("parsed", parse_expr)
        .select(*lines.columns, *parsed_cols)
        .select(*lines.columns, *record_cols)
    )


@cache
def _build_parse_expressions() -> tuple[Column, list[Column], list[Column]]:
    """Build the expressions for `parse_lines`. Cached because it takes thousands of JVM calls."""
    line, parsed = col("line"), col("parsed")
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parse.
    parse_expr = explode(array(parse_object(line, RECORD_FIELDS)))
    fields = get_parsed_fields(parsed)
    parsed_cols = [
        is_valid_object(parsed).alias("intact"),
        *(fields[n].alias(n) for n in RECORD_FIELDS),
    ]
    parse_error = (
        when(col("intact"), when(_has_wrong_type(), "bad_type"))
        .when(is_single_object(line), "bad_type")
        .otherwise("bad_json")
    )
    record_cols = [
        *(col(name).cast("string") for name in _STRING_FIELDS),
        col("rating"),
        _vote_as_string("helpful_vote").alias("helpful_vote"),
        col("verified_purchase"),
        _epoch_millis("timestamp").alias("timestamp"),
        _first_image(col("images")).alias("images"),
        parse_error.alias("defect"),
    ]
    return parse_expr, parsed_cols, record_cols


def _has_wrong_type() -> Column:
    non_string_checks = (
        ~_variant_type(name).isin("STRING", "VOID") for name in _STRING_FIELDS
    )
    image_types = schema_of_variant(to_variant_object("images"))
    return (
        reduce(or_, non_string_checks)
        | _variant_type("helpful_vote").rlike("^(BOOLEAN|ARRAY|OBJECT)")
        | ~(
            _variant_type("timestamp").isin("BIGINT", "VOID")
            | _is_huge_integer("timestamp")
        )
        | image_types.rlike(": (?!STRING|VOID)")
    )


def _variant_type(field: str) -> Column:
    return schema_of_variant(col(field))


def _is_huge_integer(field: str) -> Column:
    return (
        _variant_type(field).like("DECIMAL(%,0)")
        & col(field).try_cast("bigint").isNull()
    )


def _epoch_millis(field: str) -> Column:
    # An integer that overflows 64 bits is not a type error. Range validation rejects it later.
    overflow_value = when(_is_huge_integer(field), _MAX_BIGINT)
    return coalesce(col(field).try_cast("bigint"), overflow_value)


def _vote_as_string(field: str) -> Column:
    # Casting the variant 3.0 to a string gives "3", which would be accepted as an integer.
    value = col(field)
    is_decimal = _variant_type(field).startswith("DECIMAL")
    decimal_string = value.try_cast("double").cast("string")
    return when(is_decimal, decimal_string).otherwise(value.cast("string"))


def _first_image(images: Column) -> Column:
    values = {name: get(images, 0)[name] for name in IMAGE_FIELDS}
    has_missing_key = reduce(or_, (value.isNull() for value in values.values()))
    image = struct(
        *(value.cast("string").alias(name) for name, value in values.items())
    )
    return when(size(images) > 0, array(when(~has_missing_key, image)))
