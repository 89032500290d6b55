"""Helpers for creating test data directories, comparing results and collecting Spark metrics."""

import math
import uuid
from collections import namedtuple
from contextlib import contextmanager
from functools import cache, cached_property
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake import schemas
from shoplake.sources import files

SPECS = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}


class Shop:
    """A directory of Parquet tables that can be read without Spark."""

    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def create(cls, path, **tables):
        shop = cls(path)
        for name in SPECS:
            shop.deliver(name, tables.pop(name, []))
        assert not tables, f"unknown tables: {list(tables)}"
        return shop

    def deliver(self, table, rows):
        """Append rows (tuples or dicts) as a new Parquet file. Omitted trailing values or keys become null."""
        spec = SPECS[table]
        table_dir = Path(self.path, f"{table}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(spec.columns, row))
            for row in rows
        ]
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), part_file
        )

    def rows(self, table):
        """Return the table's rows as named tuples."""
        return [
            _row_type(table)(**row)
            for row in pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        ]

    def sql(self, query):
        return self._duckdb.sql(query)

    @cached_property
    def _duckdb(self):
        connection = duckdb.connect()
        for name in SPECS:
            path = Path(self.path, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection


@cache
def _row_type(table):
    return namedtuple(table, SPECS[table].columns)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, other values exactly."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row):
    non_float_key = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at_commit(number):
    """Inject and expect a crash just before commit ``number`` (1-based), after that commit's data is written."""
    original_create, commits = files.create_text, []

    def create_or_crash(*args):
        commits.append(args)
        if len(commits) >= number:
            raise SimulatedCrash("stopped before a commit")
        original_create(*args)

    patcher = mock.patch.object(files, "create_text", create_or_crash)
    with patcher, pytest.raises(Exception, match="stopped before a commit"):
        yield


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_scanned(df):
    """Return the number of rows output by a simple filter query's file scans, after pruning and data skipping."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    job_ids = []
    sc.addJobTag(tag)
    try:
        yield job_ids
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc._jsc.sc().statusTracker().getJobIdsForTag(tag)


def rows_read(spark, job):
    """Return the total number of rows read from files while building and collecting ``job()``."""
    return sum(stage.inputRecords() for stage in _get_job_stages(spark, job))


def bytes_shuffled(spark, job):
    """Return the total shuffle bytes written while building and collecting ``job()``."""
    return sum(stage.shuffleWriteBytes() for stage in _get_job_stages(spark, job))


def _get_job_stages(spark, job):
    with jobs_started(spark) as job_ids:
        job().collect()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds
    }
    for stage_id in stage_ids:
        try:
            yield spark._jsc.sc().statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # Long sessions evict skipped stages first, even recent ones. They ran no tasks, so they are safe to ignore.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
