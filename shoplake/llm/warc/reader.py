"""Read WARC files in parallel splits by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a record from payload bytes that look like one, so it only
collects candidates: each offset that parses as a record, and the offset of its successor. The real records
are the candidates reachable from the start of the file. Pointer jumping finds them in a logarithmic number
of iterations: locally within each split, then across splits using joins.
"""

import gzip
import io
import math
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoplake.llm.corpus import materialize
from shoplake.llm.warc import storage
from shoplake.llm.warc.records import (
    GZIP_MAGIC,
    MAGIC,
    gzip_successor,
    parse_records,
    plain_successor,
)
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints
from shoplake.sources import files

SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 8
BUFFER_BYTES = 1 << 20

OFFSETS_TYPE = pa.list_(pa.int64())
CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "end": pa.int64()}
    | {"offsets": OFFSETS_TYPE, "successors": OFFSETS_TYPE, "exits": OFFSETS_TYPE}
)
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
    | {"http_headers": pa.string(), "payload": pa.binary()}
)
COLUMN_TO_WARC_FIELD = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
HTTP_HEADERS_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the WARC files at ``path`` (a file, directory or glob) into one row per record.

    Each row has the file ``path``, the record ``offset``, the header ``fields`` keyed by lowercase name, and the
    derived columns ``record_type``, ``record_id``, ``target_uri`` and ``refers_to``. An HTTP block is split into
    ``http_headers`` and the raw, undecoded ``payload``; any other block goes entirely into ``payload``.

    Records embedded in a payload, including nested archives, are not returned as rows. A corrupt or truncated
    file raises an error if ``strict``; otherwise the records before the corruption are returned. Empty files
    produce no rows. A record may span multiple splits. Unsupported file systems fail fast on the driver.
    """
    storage.to_arrow_uri(files.qualify_path(spark, path))
    warc_files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"), "length")
    )
    warc_files = warc_files.filter(F.col("length") > 0)
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    n_splits, max_splits = (
        n or 1
        for n in warc_files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    n_tasks = max(
        math.ceil(n_splits / SPLITS_PER_TASK),
        min(n_splits, spark.sparkContext.defaultParallelism),
    )

    splits = warc_files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    splits = splits.withColumn("end", F.least(F.col("start") + split_bytes, "length"))
    candidates = materialize(
        splits.repartition(n_tasks, "path", "start").mapInArrow(
            _scan_splits, from_arrow_schema(CANDIDATE_SCHEMA)
        )
    )

    entries = _resolve_entry_offsets(candidates, max_splits)
    entries = entries.withColumn("start", F.col("entry") - F.col("entry") % split_bytes)
    reachable_splits = (
        candidates.drop("exits")
        .join(entries, ["path", "start"])
        .repartition(n_tasks, "path", "start")
    )
    records = reachable_splits.mapInArrow(
        partial(_read, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )
    return records.withColumns(
        {column: F.col("fields")[name] for column, name in COLUMN_TO_WARC_FIELD.items()}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if there is none."""
    non_revisits = records.filter(F.col("record_type") != "revisit").dropDuplicates(
        ["record_id"]
    )
    originals = non_revisits.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = lookup(
        records.filter(is_revisit),
        originals,
        "refers_to",
        "left",
        spread_by=["record_id"],
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _resolve_entry_offsets(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the ``entry`` offset at which the record chain from the start of a file enters each split."""
    reachable = candidates.filter(F.col("start") == 0).select(
        "path", F.col("start").alias("entry")
    )
    edges = candidates.select("path", F.inline(F.arrays_zip("offsets", "exits"))).toDF(
        "path", "entry", "exit"
    )
    candidate_entries = (
        edges.select("path", F.col("exit").alias("entry")).union(reachable).distinct()
    )
    edges = edges.join(candidate_entries, ["path", "entry"], "left_semi")
    # Pointer jumping: each iteration doubles both the splits an edge spans and the resolved length of the chain.
    for _ in range((max_splits - 1).bit_length()):
        edges = materialize(edges)
        prev_reachable = reachable
        reachable = materialize(
            reachable.union(
                reachable.join(edges, ["path", "entry"]).select("path", "exit")
            )
        )
        release_checkpoints(prev_reachable)
        edges = (
            edges.toDF("path", "entry", "via")
            .join(edges.toDF("path", "via", "exit"), ["path", "via"])
            .drop("via")
        )
    return reachable


def _open(uri: str) -> tuple[BinaryIO, bool]:
    """Open ``uri`` and return a buffered stream and whether the file is gzipped."""
    fs, path = storage.resolve_filesystem(uri)
    file = fs.open_input_file(path)
    return (
        io.BufferedReader(file, BUFFER_BYTES),
        file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC,
    )


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        stream, is_gzipped = _open(split["path"])
        magic, find_successor = (
            (GZIP_MAGIC, gzip_successor) if is_gzipped else (MAGIC, plain_successor)
        )
        with stream:
            stream.seek(split["start"])
            data = stream.read(split["end"] - split["start"] + len(magic) - 1)
            positions = (
                split["start"] + match.start()
                for match in re.finditer(re.escape(magic), data)
            )
            edges = {
                pos: successor
                for pos in positions
                if (successor := find_successor(stream, pos, split["length"]))
            }
        offsets = np.fromiter(edges, np.int64)
        successors = np.fromiter(edges.values(), np.int64)
        row = split | {
            "offsets": offsets,
            "successors": successors,
            "exits": _find_exit_offsets(offsets, successors, split["end"]),
        }
        yield pa.RecordBatch.from_pylist([row], CANDIDATE_SCHEMA)


def _find_exit_offsets(
    offsets: np.ndarray, successors: np.ndarray, end: int
) -> list[int | None]:
    """Return the first offset past the split on each candidate's chain, or None if the chain ends inside the split."""
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return [
        offset if offset >= end else None for offset in successors[pointers].tolist()
    ]


def _read(batches: Iterator[pa.RecordBatch], strict: bool) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for offset, fields, block in _read_split_records(split, strict):
            row = {
                "path": split["path"],
                "offset": offset,
                "fields": fields,
                "payload": block,
            }
            if fields.get("content-type", "").startswith("application/http"):
                separator = HTTP_HEADERS_END_PATTERN.search(block)
                row |= {
                    "http_headers": block[: separator.start()].decode("latin-1"),
                    "payload": block[separator.end() :],
                }
            rows.append(row)
            n_bytes += len(block) + sum(map(len, fields.values()))
            if n_bytes >= BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_split_records(
    split: dict, strict: bool
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    successors = dict(zip(split["offsets"], split["successors"]))
    offset = split["entry"]
    stream, is_gzipped = _open(split["path"])
    with stream:
        stream.seek(offset)
        while offset in successors:
            buffer = io.BytesIO(stream.read(successors[offset] - offset))
            for fields, block in parse_records(
                gzip.GzipFile(fileobj=buffer) if is_gzipped else buffer
            ):
                yield offset, fields, block
            offset = successors[offset]
    if strict and offset < split["end"]:
        raise ValueError(f"{split['path']} has no whole record at byte {offset}")
