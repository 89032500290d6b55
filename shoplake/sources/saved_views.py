"""Export a database's user-defined views so that they can be recreated in another database."""

import json
import re
from collections.abc import Collection
from typing import TypedDict

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shoplake.schemas import STORED_TABLES
from shoplake.sources import catalog, clustered

STANDARD_VIEWS = {
    *STORED_TABLES,
    *catalog.VIEWS,
    *(f"{name}_current" for name in clustered.LAYOUTS),
}

# Match SQL raw strings, string literals and comments (never rewritten), and quoted or unquoted identifiers.
LITERAL_OR_COMMENT_PATTERN = (
    r"""r'[^']*'|r"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
)
IDENTIFIER_PATTERN = r"`[^`]*`|\w+"
SQL_TOKEN_REGEX = re.compile(
    rf"{LITERAL_OR_COMMENT_PATTERN}|(?P<owner>{IDENTIFIER_PATTERN})(?=\s*\.\s*(?P<member>{IDENTIFIER_PATTERN}))|{IDENTIFIER_PATTERN}",
    re.DOTALL | re.IGNORECASE,
)


class SavedView(TypedDict):
    """A portable view definition and the Spark settings it was created with.

    ``pieces`` is the DDL after the view name, split on qualifiers that reference the view's database.
    ``namespace`` is used to resolve unqualified names; None means the view's own database.
    """

    pieces: list[str]
    namespace: str | None
    settings: dict[str, str]


def save_views(spark: SparkSession, database: str) -> dict[str, SavedView]:
    """Return the views in ``database`` by name, excluding those defined by this library."""
    object_names = _list_object_names(spark, "TABLES", database)
    saved_views = {}
    for view in sorted(_list_object_names(spark, "VIEWS", database) - STANDARD_VIEWS):
        (ddl,) = spark.sql(f"SHOW CREATE TABLE {database}.`{view}`").first()
        metadata = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {database}.`{view}` AS JSON").first()[0]
        )
        namespace = metadata["view_catalog_and_namespace"]
        qualified_database = f"{metadata['catalog_name']}.{metadata['schema_name']}"
        saved_views[view] = SavedView(
            pieces=split_on_database_qualifier(
                ddl.split(maxsplit=3)[3], database, object_names
            ),
            namespace=None if namespace.lower() == qualified_database else namespace,
            settings=metadata.get("view_creation_spark_configuration", {}),
        )
    return saved_views


def restore_views(
    spark: SparkSession, database: str, views: dict[str, SavedView]
) -> None:
    """Create any ``views`` missing from ``database``, in dependency order and with their original settings.

    Views with missing dependencies are reported in a ``LookupError`` after all the others have been created.
    """
    while views:
        errors = {}
        for name, view in views.items():
            try:
                _create_view_if_missing(spark.newSession(), database, name, view)
            except AnalysisException as error:
                errors[name] = error.getCondition()
        if len(errors) == len(views):
            raise LookupError(
                f"{database} lacks these views, which cannot be defined: {errors}"
            )
        views = {name: views[name] for name in errors}


def split_on_database_qualifier(
    statement: str, database: str, object_names: Collection[str]
) -> list[str]:
    """Split ``statement`` on ``database`` wherever it qualifies one of ``object_names``, which must be lowercase."""
    offsets = [0]
    for token in SQL_TOKEN_REGEX.finditer(statement):
        qualifier, object_name = (
            (part or "").strip("`").lower() for part in token.group("owner", "member")
        )
        if qualifier == database.lower() and object_name in object_names:
            offsets += token.span()
    return [
        statement[start:end] for start, end in zip(offsets[::2], [*offsets[1::2], None])
    ]


def _list_object_names(
    spark: SparkSession, object_type: str, database: str
) -> set[str]:
    return {
        row[1]
        for row in spark.sql(f"SHOW {object_type} IN {database}").collect()
        if not row.isTemporary
    }


def _create_view_if_missing(
    session: SparkSession, database: str, name: str, view: SavedView
) -> None:
    for key, value in view["settings"].items():
        session.conf.set(key, value)
    session.sql(f"USE {view['namespace'] or database}")
    if not session.catalog.tableExists(f"{database}.`{name}`"):
        session.sql(f"CREATE VIEW {database}.`{name}` {database.join(view['pieces'])}")
