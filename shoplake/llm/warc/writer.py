"""Write pages to WARC files, deduplicating large payloads with revisit records."""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.clock import RUN_TIME
from shoplake.llm.corpus import materialize, text_bytes
from shoplake.llm.warc import storage
from shoplake.llm.warc.records import GZIP_WBITS, format_record
from shoplake.operators.joins import lookup
from shoplake.runtime import release_checkpoints
from shoplake.sources import files

PAGE_ID_FIELD = "Page-ID"
# Profile URI from the WARC specification for a revisit whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")
WRITE_BATCH_SIZE = 256


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 1,
    crawled_at: datetime = RUN_TIME,
) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` into a new ``folder``; return each file's ``name, n_records``.

    The payload is the html in UTF-8, and the id goes into the field ``Page-ID``. Of pages with equal payloads
    of ``min_revisit_bytes`` or more, that with the largest id is a response and the others revisit it. Each
    task writes one file, plain if ``gzip_level`` is None, which appears whole and once however often the task runs.

    A null html is empty and a null url ``about:blank``; spaces and control characters in a url are
    percent-encoded. A null id is left out and counts as the smallest. Rows that tie for the largest id are
    all responses, and repeated rows give repeated records. Other columns are ignored; no rows give no files.
    A page of any length is one record. A folder on storage that tasks could not open is refused at once.
    """
    spark = pages.sparkSession
    fs, output_path = files.get_fs_and_path(spark, folder)
    uri = storage.to_arrow_uri(fs.makeQualified(output_path).toUri().toASCIIString())
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    page_id = F.col("page_id")
    payload = text_bytes("html")
    url = F.make_valid_utf8(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    )
    pages = pages.select(page_id.cast("long"), url, payload, F.sha1(payload)).toDF(
        "page_id", "url", "payload", "sha1"
    )

    large_by_hash = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    originals = large_by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    originals = materialize(originals.filter(F.col("n_pages") > 1).drop("n_pages"))
    records = lookup(pages, originals, "sha1", "left", spread_by=["page_id", "url"])
    records = records.withColumn(
        "original",
        F.when(~page_id.eqNullSafe(F.col("original.page_id")), F.col("original")),
    )

    fs.mkdirs(output_path)
    write_partition = partial(
        _write_file,
        folder_uri=uri,
        gzip_level=gzip_level,
        date=f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    written_files = materialize(
        records.mapInArrow(write_partition, "name string, n_records long")
    )
    files.create_text(spark, f"{folder}/_SUCCESS", "")
    release_checkpoints(originals)
    return written_files


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    gzip_level: int | None,
    date: str,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + WRITE_BATCH_SIZE]
        for batch in batches
        for start in range(0, len(batch), WRITE_BATCH_SIZE)
    )
    records = (
        _build_record(date, **row) for chunk in chunks for row in chunk.to_pylist()
    )
    if (first_record := next(records, None)) is None:
        return
    fs, folder = storage.resolve_filesystem(folder_uri)
    name = f"part-{TaskContext.get().partitionId():06}.warc{'' if gzip_level is None else '.gz'}"
    # Readers ignore underscore-prefixed files, so a temporary file left by a failed task is harmless.
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in chain([first_record], records):
            stream.write(
                record
                if gzip_level is None
                else zlib.compress(record, gzip_level, GZIP_WBITS)
            )
            n_records += 1
    fs.move(temp_path, f"{folder}/{name}")
    yield pa.record_batch({"name": [name], "n_records": [n_records]})


def _build_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    sha1: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(sha1, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(sha1, **original)
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(fields, http_headers if original else http_headers + payload)


def _record_id(sha1: str, page_id: int | None, url: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {sha1} {url}').urn}>"


def _escape_uri(url: str) -> str:
    return UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
