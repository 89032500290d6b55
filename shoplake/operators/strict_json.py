"""Strict JSON parsing that distinguishes missing keys from nulls and preserves each value's JSON type.

Each requested key is parsed to a variant: SQL null when the key is missing, variant null when its
value is ``null``. For duplicate keys the last value is used; ``spark.sql.variant.allowDuplicateKeys``
is enabled on the session so that this also applies to nested values.

Numbers and keys may have any length. Two limits apply, as RFC 8259 allows: input is treated as malformed
if it is nested deeper than ``MAX_NESTING``, which would overflow the stack, or if a requested value
exceeds the 128 MiB variant size limit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructField,
    StructType,
    VariantType,
)

MAX_NESTING = 1000
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(MAX_NESTING + 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# The parser's key length limit is fixed. Requested keys are far shorter, so long keys are blanked before parsing.
LONG_KEY_CHARACTERS = 20_000
STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
LONG_KEY_PATTERN = rf'\G((?:[^"]++|"{STRING_CHAR_PATTERN}{{0,{LONG_KEY_CHARACTERS}}}+"|"{STRING_CHAR_PATTERN}*+"(?!\s*:))*+)"{STRING_CHAR_PATTERN}*+"'
# Rounding time is proportional to the exponent, and exponents of six or more digits yield 0 or overflow anyway.
LONG_EXPONENT_PATTERN = r"([eE][+-]?)0*+[0-9]{6,}"

PAIR_COLUMN = "__pair"
CHECKSUM_FIELD = "__seal"


def parse_object(
    df: DataFrame, json_col: str, keys: Sequence[str], into: str
) -> DataFrame:
    """Add a struct column with one variant per key, or null unless ``json_col`` is exactly one JSON object."""
    parsed = _parse_with_checksum(
        df, json_col, _object_schema(keys), f'{{"{CHECKSUM_FIELD}":', "}"
    )
    value = F.get(PAIR_COLUMN, 0)
    checksum = F.get(PAIR_COLUMN, 1)
    return parsed.withColumn(
        into, F.when(_has_valid_checksum(checksum, json_col), value)
    ).drop(PAIR_COLUMN)


def parse_objects(
    df: DataFrame, json_col: str, keys: Sequence[str], into: str
) -> DataFrame:
    """Add an array of ``parse_object`` structs, or null unless ``json_col`` is exactly one JSON array of only objects."""
    parsed = _parse_with_checksum(
        df, json_col, ArrayType(_object_schema(keys)), f'[{{"{CHECKSUM_FIELD}":', "}]"
    )
    value = F.get(PAIR_COLUMN, 0)
    checksum = F.get(F.get(PAIR_COLUMN, 1), 0)
    only_objects = F.forall(value, lambda item: item.isNotNull())
    return parsed.withColumn(
        into, F.when(_has_valid_checksum(checksum, json_col) & only_objects, value)
    ).drop(PAIR_COLUMN)


def parse_exact_amounts(json_col: str, key: str, scale: int) -> Column:
    """Parse ``key`` from each object in a JSON array as a decimal, rounding from the original digits.

    Variants store numbers with an exponent or over 38 digits as doubles, which may round differently.
    Input without such numbers is not reparsed and yields null.
    """
    clamped_json = F.regexp_replace(
        _blank_long_keys(json_col), LONG_EXPONENT_PATTERN, r"$1\99999"
    )
    amounts = F.from_json(
        clamped_json,
        ArrayType(StructType().add(key, DecimalType(38, scale))),
        STRICT_JSON_OPTIONS,
    )[key]
    return F.when(F.col(json_col).rlike(r"[0-9][eE][-+0-9]|[0-9]{19}"), amounts)


def _blank_long_keys(json_col: str) -> Column:
    may_have_long_key = F.octet_length(json_col) > LONG_KEY_CHARACTERS
    return F.when(
        may_have_long_key, F.regexp_replace(json_col, LONG_KEY_PATTERN, '$1""')
    ).otherwise(F.col(json_col))


def _object_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, VariantType()) for key in keys]).add(
        CHECKSUM_FIELD, "long"
    )


def _parse_with_checksum(
    df: DataFrame, json_col: str, dtype: DataType, prefix: str, suffix: str
) -> DataFrame:
    """Wrap the JSON text and its checksum in a two-element array and parse it.

    Spark's parser ignores content after the first value. The checksum is only reached if there is no trailing content.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = F.concat(
        F.lit(prefix), F.xxhash64(json_col).cast("string"), F.lit(suffix)
    )
    wrapped = F.concat(
        F.lit("["), _blank_long_keys(json_col), F.lit(","), checksum, F.lit("]")
    )
    # The explode forces a single parse; a filter pushed through a plain projection would reparse on every reference.
    return df.withColumn(
        PAIR_COLUMN,
        F.explode(F.array(F.from_json(wrapped, ArrayType(dtype), STRICT_JSON_OPTIONS))),
    )


def _has_valid_checksum(checksum: Column, json_col: str) -> Column:
    return (F.size(PAIR_COLUMN) == 2) & (
        checksum[CHECKSUM_FIELD] == F.xxhash64(json_col)
    )
