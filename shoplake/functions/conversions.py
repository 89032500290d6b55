"""Validate raw JSON or text values and cast them to a column's declared type."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.amounts import is_finite
from shoplake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    LOAD_TIME,
    MONEY,
    TEXT,
    TIME,
    Field,
)

NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

# The JSON types that each column type accepts.
JSON_TYPES = {
    TEXT: ("STRING",),
    BOOLEAN: ("BOOLEAN",),
    INT: ("BIGINT",),
    BIGINT: ("BIGINT",),
    MONEY: NUMBER_TYPES,
    DOUBLE: NUMBER_TYPES,
}

# The text format that each column type accepts. Spark's built-in casts are much more lenient.
TEXT_PATTERNS = {
    BOOLEAN: r"true|false",
    INT: r"[+-]?[0-9]+",
    BIGINT: r"[+-]?[0-9]+",
    MONEY: r"[+-]?[0-9]+(\.[0-9]+)?",
    DOUBLE: r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# Sentinel that text feeds use to request the column's default value.
DEFAULT_KEYWORD = "DEFAULT"


class ConversionResult(NamedTuple):
    """A typed value and a condition for each possible error. The first matching error takes precedence."""

    value: Column
    faults: dict[str, Column]


def json_type(value: Column) -> Column:
    """Return a variant's type: VOID, BOOLEAN, STRING, BIGINT (no point or exponent), DECIMAL, DOUBLE or NESTED."""
    # Inferring the schema of a deeply nested value can overflow the stack. These casts inspect at most one level.
    is_nested = (
        value.try_cast("array<boolean>").isNotNull()
        | value.try_cast("map<string,boolean>").isNotNull()
    )
    return F.when(is_nested, "NESTED").otherwise(
        F.substring_index(F.schema_of_variant(value), "(", 1)
    )


def get_default_value(field: Field, load_time: Column) -> Column:
    return (
        load_time
        if field.default is LOAD_TIME
        else F.lit(field.default).cast(field.dtype)
    )


def from_typed(value: Column, field: Field) -> ConversionResult:
    """Validate an already typed value against the field's constraints."""
    errors = {}
    if field.required:
        errors["missing"] = value.isNull()
    if field.max_length:
        errors["too_long"] = F.char_length(value) > field.max_length
    return ConversionResult(value, errors)


def from_json(raw: Column, field: Field, load_time: Column) -> ConversionResult:
    """Cast and validate a variant. A missing key gets the default, while an explicit null stays null."""
    value = _cast(raw, field)
    errors = {"bad_cast": ~json_type(raw).isin("VOID", *JSON_TYPES[field.dtype])}
    if field.dtype not in (TEXT, BOOLEAN):
        errors["overflow"] = raw.isNotNull() & ~F.is_variant_null(raw) & value.isNull()
    if field.default is not None:
        value = F.when(raw.isNull(), get_default_value(field, load_time)).otherwise(
            value
        )
    return ConversionResult(value, errors | from_typed(value, field).faults)


def from_text(raw: Column, field: Field, load_time: Column) -> ConversionResult:
    """Cast and validate text, trimming spaces for non-string types. Amounts round half away from zero."""
    if field.dtype == TEXT:
        return from_typed(raw, field)
    text = F.trim(raw)
    well_formed = text.rlike(rf"\A(?:{TEXT_PATTERNS[field.dtype]})\z")
    value = F.when(well_formed, _cast(text, field))
    if field.default is not None:
        value = value.when(text == DEFAULT_KEYWORD, get_default_value(field, load_time))
    invalid = raw.isNotNull() & value.isNull()
    errors = (
        {"bad_cast": invalid}
        if field.dtype == TIME
        else {"overflow": invalid & well_formed, "bad_cast": invalid}
    )
    return ConversionResult(value, errors | from_typed(raw, field).faults)


def _cast(raw: Column, field: Field) -> Column:
    value = raw.try_cast(field.dtype)
    return F.when(is_finite(value), value) if field.dtype == DOUBLE else value
