"""Strict JSON parsing.

`from_json` alone is too permissive for validation: it ignores content after the first value, and
it does not distinguish a field type mismatch from a syntax error.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_values,
    replace,
    schema_of_variant,
    size,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from chartpulse.schemas import VARIANT, LONG, TEXT, nullable_struct

# The key is random so that producers cannot forge it.
_END_SENTINEL = f"_{secrets.token_hex(8)}"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8; return null for invalid input."""
    return try_validate_utf8(value.cast("string"))


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    """Parse `text` with a sentinel appended, which comes second only if `text` is a single value."""
    extended_schema = StructType([*schema.fields, StructField(_END_SENTINEL, TEXT)])
    wrapped_json = concat(
        lit('{"values":['), text, lit(f',{{"{_END_SENTINEL}":"yes"}}]}}')
    )
    return from_json(
        wrapped_json,
        nullable_struct(values=ArrayType(extended_schema), problem=TEXT),
        _JSON_OPTIONS,
    )


def _reparse_integer_fields(
    parsed: Column, text: Column, field_names: Sequence[str]
) -> Column:
    """Reparse integers as variants, as `from_json` keeps a duplicate key's last well-typed value."""
    if not field_names:
        return parsed

    def replace_integer_fields(raw_fields: Column) -> Column:
        fields = parsed
        for name in field_names:
            fields = fields.withField(name, parse_json_integer(raw_fields[name]))
        return fields

    variants = from_json(text, nullable_struct(**dict.fromkeys(field_names, VARIANT)))
    return transform(array(variants), replace_integer_fields)[0]


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct of `schema`; return null unless it is exactly one JSON object.

    String fields accept any value as written, such as "5" or "true"; other fields are null on a
    type mismatch. The expression is a generator that emits one row per input row, which prevents
    Catalyst from repeating the parse in every filter and projection that uses a field.
    """
    integer_fields = [field.name for field in schema if field.dataType == LONG]

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_value = (size(values) == 2) & get(values, 1)[
            _END_SENTINEL
        ].isNotNull()
        # Only corrupt records are reparsed. An empty schema rules out field type mismatches.
        is_well_formed = _parse_with_sentinel(text, nullable_struct())[
            "problem"
        ].isNull()
        reparsed = when(
            is_well_formed, _reparse_integer_fields(values[0], text, integer_fields)
        )
        fields = when(parsed["problem"].isNull(), values[0]).otherwise(reparsed)
        return when(is_single_value, fields)

    return explode(transform(array(_parse_with_sentinel(text, schema)), unwrap))


def parse_json_integer(variant: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits; null for "9", 1.5 or true."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def is_json_value(variant: Column) -> Column:
    """Return true unless the key is missing or its value is JSON null."""
    return variant.isNotNull() & ~is_variant_null(variant)


def json_value_types(object_text: Column) -> Column:
    """Return the JSON type of each top-level value of an object, in `json_object_keys` order."""

    def infer_type(value: Column) -> Column:
        return (
            when(value.isNull(), "null")
            .when(value.startswith(" "), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.try_cast("bigint").isNotNull(), "integer")
            .otherwise("number")
        )

    # "9" and 9 are indistinguishable when parsed as strings. Inserting a space after every quote
    # keeps the JSON valid and makes strings the only values with a leading space.
    padded_json = replace(object_text, lit('"'), lit('" '))
    return transform(
        map_values(from_json(padded_json, "map<string,string>")), infer_type
    )
