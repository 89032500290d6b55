"""Validation of the insert feeds.

A statement is one batch or one single-sale insert, and is accepted or rejected atomically.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.conversions import JSON_TYPES, json_type
from shoplake.operators.constraints import (
    ParentResolver,
    apply_defaults,
    conform_types,
    build_column_errors,
    flag_orphans,
    has_no_errors,
)
from shoplake.operators.strict_json import parse_exact_amounts, parse_objects
from shoplake.runtime import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    repartition_if_small,
)
from shoplake.schemas import LOAD_TIME, MONEY, SALES, TableSpec


class ValidationResult(NamedTuple):
    """Typed rows from accepted statements, and raw rejected statements with their ``errors``."""

    accepted: DataFrame
    rejected: DataFrame
    n_statements: int


def targets_table(spec: TableSpec) -> Column:
    return F.col("target") == spec.name


def get_table_batches(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the batches targeting a table, deduplicated by ``batch_id``."""
    return batches.filter(targets_table(spec)).dropDuplicates(["batch_id"])


def explode_batches(
    batches: DataFrame, keys: Sequence[str], amounts: Sequence[str] = ()
) -> DataFrame:
    """Explode each payload into one row per object, with a 1-based ``position`` and a variant column per key.

    A batch without objects keeps one row with a null position; ``readable`` distinguishes an empty
    array from a payload that is not a strict JSON array of objects. Numbers under the ``amounts``
    keys are parsed to cent precision without a lossy conversion to double.
    """
    parsed = parse_objects(
        repartition_if_small(batches, "batch_id"), "payload", keys, into="objects"
    )
    for key in amounts:
        exact_objects = F.zip_with(
            "objects",
            parse_exact_amounts("payload", key, MONEY.scale),
            _exact_amount_replacer(key),
        )
        parsed = parsed.withColumn("objects", F.coalesce(exact_objects, "objects"))
    exploded = parsed.select(
        "batch_id",
        "received_at",
        F.col("objects").isNotNull().alias("readable"),
        F.posexplode_outer("objects"),
    )
    values = [F.col("col")[key].alias(key) for key in keys]
    return exploded.select(
        "batch_id",
        "received_at",
        "readable",
        (F.col("pos") + 1).alias("position"),
        *values
    )


def extract_unique_keys(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract correctly typed unique key values from a table's batches, even from objects with other errors."""
    key = F.col(spec.unique)
    dtype = spec.schema[spec.unique].dataType
    objects = explode_batches(get_table_batches(batches, spec), [spec.unique])
    return objects.filter(json_type(key).isin(*JSON_TYPES[dtype])).select(
        key.try_cast(dtype).alias(spec.unique)
    )


def _exact_amount_replacer(key: str) -> Callable[[Column, Column], Column]:
    def replace_amount(item: Column, exact_amount: Column) -> Column:
        # If a JSON key is duplicated and its last value overflows every decimal type,
        # ``exact_amount`` comes from an earlier occurrence.
        is_inexact = (json_type(item[key]) == "DOUBLE") & (
            F.abs(item[key].try_cast("double") - exact_amount) < 1
        )
        return item.withField(
            key, F.when(is_inexact, exact_amount.cast("variant")).otherwise(item[key])
        )

    return replace_amount


def validate_batches(
    batches: DataFrame, spec: TableSpec, resolve_parent: ParentResolver
) -> ValidationResult:
    """Cast and validate the batches targeting ``spec``. A batch is rejected if any of its objects is invalid."""
    batches = get_table_batches(batches, spec)
    keys = [
        field.name for field in spec.supplied_fields if field.default is not LOAD_TIME
    ]
    received_at = F.col("received_at")
    is_object = F.col("position").isNotNull()

    objects = explode_batches(
        batches,
        keys,
        amounts=[field.name for field in spec.fields if field.dtype == MONEY],
    )
    rows = apply_defaults(conform_types(objects, spec, received_at), spec, received_at)
    payload_errors = build_column_errors("payload", {"malformed": ~F.col("readable")})
    rows = rows.withColumn(
        "errors", F.when(is_object, F.col("errors")).otherwise(payload_errors)
    )
    rows, metrics = checkpoint_with_metrics(
        rows, n_statements=F.count_if(~is_object | (F.col("position") == 1))
    )

    invalid_rows = flag_orphans(
        rows, spec, resolve_parent, ["batch_id", "position"]
    ).filter(~has_no_errors())
    row_errors = invalid_rows.select("batch_id", "position", F.inline("errors"))
    batch_errors = F.sort_array(
        F.collect_list(F.struct("position", "column_name", "error"))
    )
    return ValidationResult(
        rows.filter(is_object)
        .join(row_errors, "batch_id", "left_anti")
        .drop("received_at", "readable", "errors"),
        batches.join(
            row_errors.groupBy("batch_id").agg(batch_errors.alias("errors")), "batch_id"
        ),
        metrics["n_statements"],
    )


def conform_sales(inserts: DataFrame) -> DataFrame:
    """Deduplicate and cast single-sale inserts, adding ``errors`` and keeping the original values in ``raw``."""
    deduplicated = inserts.dropDuplicates(["insert_id"]).withColumn(
        "raw", F.struct(*inserts.columns)
    )
    return conform_types(deduplicated, SALES, F.col("received_at"))


def validate_sales(
    inserts: DataFrame, resolve_parent: ParentResolver
) -> ValidationResult:
    """Cast and validate single-sale inserts."""
    rows = flag_orphans(conform_sales(inserts), SALES, resolve_parent, ["insert_id"])
    rows, n_statements = checkpoint_with_count(
        rows.withColumn("raw", F.when(~has_no_errors(), F.col("raw")))
    )
    return ValidationResult(
        rows.filter(has_no_errors()).drop("received_at", "raw", "errors"),
        rows.filter(~has_no_errors()).select("raw.*", "errors"),
        n_statements,
    )
