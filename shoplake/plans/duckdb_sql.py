"""Loader for the DuckDB reference queries (``.sql`` files) next to the jobs, which read views named after the tables."""

from pathlib import Path


def duckdb_sql(name: str) -> str:
    (path,) = Path(__file__).parent.parent.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
