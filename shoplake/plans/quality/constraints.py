"""Read-only checks that report every type and constraint violation without running a load."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.conversions import json_type
from shoplake.operators import constraints
from shoplake.operators.feeds import (
    explode_batches,
    get_table_batches,
    conform_sales,
    extract_unique_keys,
)
from shoplake.schemas import (
    CATEGORIES,
    CUSTOMERS,
    INSERT_BATCHES,
    PRODUCT_UPDATES,
    PRODUCT_VECTORS,
    PRODUCTS,
    SALE_INSERTS,
    SALES,
    STORED_TABLES,
    STREET_EDGES,
    STREET_NODES,
    TEXT,
    TableSpec,
)
from shoplake.sources.tables import read_table


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw sale values that do not conform to their column type: ``bad_cast``, ``overflow`` or ``too_long``."""
    errors = conform_sales(read_table(spark, data_dir, SALE_INSERTS)).select(
        "insert_id", "raw", F.inline("errors")
    )
    text_columns = [field.name for field in SALE_INSERTS.fields if field.dtype == TEXT]
    raw_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, F.col("raw")[name])
            for name in text_columns
        )
    )
    return errors.filter(F.col("error") != "missing").select(
        "insert_id", "column_name", raw_value.alias("value"), "error"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or null required values in the insert feeds, regardless of other validation errors."""
    batches = read_table(spark, data_dir, INSERT_BATCHES)

    def find_null_violations(
        spec: TableSpec, incoming: DataFrame, statement_id_column: str
    ) -> DataFrame:
        return constraints.check_not_null(incoming, spec.required_columns).select(
            F.lit(spec.name).alias("target"),
            F.col(statement_id_column).alias("statement_id"),
            "position",
            "column_name",
        )

    def check_batches(spec: TableSpec) -> DataFrame:
        json_types = {
            name: F.nullif(json_type(F.col(name)), F.lit("VOID"))
            for name in spec.required_columns
        }
        return find_null_violations(
            spec,
            _extract_objects(batches, spec, spec.required_columns).withColumns(
                json_types
            ),
            "batch_id",
        )

    inserts = read_table(spark, data_dir, SALE_INSERTS).withColumn("position", F.lit(1))
    violations = [*map(check_batches, (CATEGORIES, PRODUCTS, CUSTOMERS, STREET_NODES))]
    return reduce(
        DataFrame.unionByName,
        violations,
        find_null_violations(SALES, inserts, "insert_id").distinct(),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the key values that would violate a unique constraint if every incoming row were inserted."""
    batches = read_table(spark, data_dir, INSERT_BATCHES)

    def get_key_values(spec: TableSpec) -> DataFrame:
        key_columns = F.lit(spec.name), F.col(spec.unique).cast("string")
        stored_keys = read_table(spark, data_dir, spec).select(
            *key_columns, F.lit(True)
        )
        return stored_keys.union(
            extract_unique_keys(batches, spec).select(*key_columns, F.lit(False))
        )

    keys = reduce(
        DataFrame.union,
        [get_key_values(spec) for spec in STORED_TABLES.values() if spec.unique],
    )
    return constraints.check_unique(
        keys.toDF("target", "key_value", "stored"),
        ["target", "key_value"],
        F.count_if("stored").alias("n_stored"),
        F.count_if(~F.col("stored")).alias("n_offered"),
    ).drop("count")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table and feed rows that reference a nonexistent product or street node."""
    violations = []
    for spec in (SALES, SALE_INSERTS, PRODUCT_UPDATES, PRODUCT_VECTORS, STREET_EDGES):
        for field in spec.foreign_keys:
            child = read_table(spark, data_dir, spec, [spec.key, field.name]).toDF(
                "row_id", "missing_id"
            )
            parent = read_table(spark, data_dir, STORED_TABLES[field.references])
            labels = F.lit(spec.name).alias("table_name"), F.lit(field.name).alias(
                "column_name"
            )
            violations.append(
                constraints.check_foreign_key(child, parent, "missing_id").select(
                    *labels, "*"
                )
            )
    return reduce(DataFrame.unionByName, violations).distinct()


def _extract_objects(batches: DataFrame, spec: TableSpec, keys: list[str]) -> DataFrame:
    return explode_batches(get_table_batches(batches, spec), keys).dropna(
        subset="position"
    )
