"""Enforcement of types, defaults and constraints, which file storage does not provide.

Checks that take a ``TableSpec`` collect violations in ``errors``, an array column of
``(column_name, error)`` structs. A row is valid when the array is empty.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from shoplake.functions import conversions
from shoplake.functions.constants import typed_literal
from shoplake.operators.joins import lookup
from shoplake.runtime import checkpoint, fits_broadcast
from shoplake.schemas import TEXT, TableSpec

ERRORS_TYPE = "array<struct<column_name string, error string>>"
ORPHAN_COLUMN = "__orphan"

# Resolves the table name referenced by a foreign key to its DataFrame.
ParentResolver = Callable[[str], DataFrame]


def apply_defaults(df: DataFrame, spec: TableSpec, load_time: Column) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""
    missing_fields = [
        field for field in spec.supplied_fields if field.name not in df.columns
    ]
    return df.withColumns(
        {
            field.name: conversions.get_default_value(field, load_time)
            for field in missing_fields
        }
    )


def conform_types(
    df: DataFrame, spec: TableSpec, load_time: Column | None = None
) -> DataFrame:
    """Cast the ``spec`` columns present in ``df`` to their declared types and add ``errors``.

    A column may hold text, parsed JSON values or its declared type. Unparseable, overflowing,
    overlong and missing required values are reported without failing the job.
    """
    load_time = F.localtimestamp() if load_time is None else load_time
    source_types = {column.name: column.dataType for column in df.schema}
    converted = {}
    for field in spec.fields:
        dtype = source_types.get(field.name)
        raw = F.col(field.name)
        if dtype == field.dtype:
            converted[field.name] = conversions.from_typed(raw, field)
        elif dtype == TEXT:
            converted[field.name] = conversions.from_text(raw, field, load_time)
        elif dtype == VariantType():
            converted[field.name] = conversions.from_json(raw, field, load_time)
        elif dtype is not None:
            raise TypeError(
                f"{spec.name}.{field.name} cannot be loaded from {dtype.simpleString()}"
            )
    values = {name: result.value for name, result in converted.items()}
    errors = F.concat(
        *(
            build_column_errors(name, result.faults)
            for name, result in converted.items()
        )
    )
    return df.withColumns({**values, "errors": errors})


def flag_orphans(
    df: DataFrame,
    spec: TableSpec,
    resolve_parent: ParentResolver,
    row_key: Sequence[str],
) -> DataFrame:
    """Append an error for each non-null foreign key with no parent row. ``row_key`` identifies a row of ``df``."""
    for field in spec.foreign_keys:
        marked = _mark_orphans(
            df, resolve_parent(field.references), field.name, row_key
        )
        df = _append_error(marked, field.name, F.col(ORPHAN_COLUMN), "unknown").select(
            *df.columns
        )
    return df


def flag_duplicates(df: DataFrame, column: str, key: str) -> DataFrame:
    """Append an error to valid rows that share a ``column`` value, except the row with the lowest ``key``."""
    duplicates = check_unique(
        df.filter(has_no_errors()), [column], F.min(key).alias("__first")
    ).drop("count")
    # There are usually few duplicate values, so materializing them first avoids shuffling the input.
    duplicates = checkpoint(duplicates)
    flagged = _append_error(
        lookup(df, duplicates, column, "left", [key]),
        column,
        F.col(key) > F.col("__first"),
        "repeated",
    )
    return flagged.select(*df.columns)


def has_no_errors() -> Column:
    return F.size("errors") == 0


def build_column_errors(column: str, error_conditions: Mapping[str, Column]) -> Column:
    """Build an ``errors`` array with the column's first matching error, or an empty array if none matches."""
    errors = F.array().cast(ERRORS_TYPE)
    for error, condition in reversed(error_conditions.items()):
        errors = F.when(
            condition,
            typed_literal([{"column_name": column, "error": error}], ERRORS_TYPE),
        ).otherwise(errors)
    return errors


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the violating column in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in columns))
    )
    return df.withColumn("column_name", F.explode(null_columns))


def check_unique(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Return duplicate ``key`` values with their ``count`` and any additional ``aggregates``.

    Keys containing a null are ignored.
    """
    counts = (
        df.na.drop(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("count"), *aggregates)
    )
    return counts.filter(F.col("count") > 1)


def check_foreign_key(
    child: DataFrame, parent: DataFrame, foreign_key: str
) -> DataFrame:
    """Return ``child`` rows whose foreign key matches no ``id`` in ``parent``. Null foreign keys are allowed."""
    return (
        _mark_orphans(child, parent, foreign_key)
        .filter(ORPHAN_COLUMN)
        .select(*child.columns)
    )


def _mark_orphans(
    child: DataFrame, parent: DataFrame, foreign_key: str, row_key: Sequence[str] = ()
) -> DataFrame:
    parent_keys = parent.select(F.col("id").alias(foreign_key))
    if fits_broadcast(parent_keys):
        joined = child.join(
            parent_keys.withColumn(ORPHAN_COLUMN, F.lit(False)), foreign_key, "left"
        )
        return joined.withColumn(
            ORPHAN_COLUMN,
            F.col(ORPHAN_COLUMN).isNull() & F.col(foreign_key).isNotNull(),
        )
    # There are usually few orphan keys, so materializing them first avoids shuffling the child table.
    orphan_keys = checkpoint(
        child.select(foreign_key).distinct().join(parent_keys, foreign_key, "left_anti")
    )
    return lookup(
        child,
        orphan_keys.withColumn(ORPHAN_COLUMN, F.lit(True)),
        foreign_key,
        "left",
        row_key,
    )


def _append_error(
    df: DataFrame, column: str, condition: Column, error: str
) -> DataFrame:
    return df.withColumn(
        "errors", F.concat("errors", build_column_errors(column, {error: condition}))
    )
