import duckdb
import pytest

from shoplake.llm import queries
from shoplake.plans.duckdb_sql import duckdb_sql
from tests.support import assert_same_rows

SQL_REFERENCES = {
    queries.benchmark_contamination: "benchmark_overlap",
    queries.substring_dedup: "repeated_passages",
    queries.warc_round_trip: "archived_pages",
    queries.infilling_digests: "rearranged_lines",
}


@pytest.mark.parametrize("report", SQL_REFERENCES, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, sample, report):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample.path}/{table}.parquet'"
        )
    result = report(spark, sample.path)
    expected = connection.sql(duckdb_sql(SQL_REFERENCES[report]))
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
