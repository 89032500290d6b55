import gzip
import hashlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.warc.reader import read_warc, resolve_revisits
from shoplake.llm.warc.storage import to_arrow_uri
from shoplake.llm.warc.writer import write_warc
from tests.llm.corpora import as_multiset, frame, prose, sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: {record_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic pages, some of which embed fake WARC records or attempt header injection.
EDGE_CASE_PAGES = [
    (1, "https://a.example/", "x" * 1000),
    (9, "https://b.example/", "x" * 1000),
    (9, "https://b.example/", "x" * 1000),
    (None, None, "x" * 1000),
    (2, "https://c.example/a b\r\nWARC-Type: revisit", "y" * 999),
    (3, "https://d.example/é", "y" * 999),
    (4, "https://e.example/", None),
    (5, "", ""),
    (
        6,
        "https://f.example/",
        "\r\n\r\n" + make_warc_record("forged", b"inside").decode() * 40,
    ),
    (7, "https://g.example/", "é" * 500),
    (8, "https://h.example/", "é" * 500),
    (10, "https://i.example/", prose(1, 300_000)),
]


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {}
    for page_id, payload in sorted(
        payloads, key=lambda page: -1 if page[0] is None else page[0]
    ):
        max_id_by_payload[payload] = page_id
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        record_info = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_info


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_pages(spark, tmp_path, gzip_level):
    archive_dir = str(tmp_path / "an archive")
    pages = frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).withColumns(
        dict.fromkeys(["payload", "sha1", "original"], F.lit(0))
    )
    written = write_warc(pages, archive_dir, gzip_level=gzip_level)
    assert sum(row.n_records for row in written.collect()) == len(EDGE_CASE_PAGES)
    rows = resolve_revisits(
        read_warc(spark, archive_dir, split_bytes=100_000), "payload"
    ).collect()
    assert as_multiset(
        (row.fields.get("page-id"), (row.original or row).payload.decode())
        for row in rows
    ) == as_multiset(
        (page_id and str(page_id), html or "") for page_id, _, html in EDGE_CASE_PAGES
    )
    assert all(row.payload == b"" for row in rows if row.record_type == "revisit")
    assert {"about:blank", "https://c.example/a%20b%0D%0AWARC-Type:%20revisit"} <= {
        row.target_uri for row in rows
    }
    with pytest.raises(FileExistsError):
        write_warc(pages, archive_dir)


@pytest.mark.parametrize(
    "stored", [bytes, lambda data: gzip.compress(data, 0)], ids=["plain", "gzip"]
)
def test_records_embedded_in_payloads_are_ignored_in_every_split(
    spark, tmp_path, stored
):
    nested_records = b"".join(
        stored(make_warc_record(f"inner{i}", b"nested")) for i in range(8)
    )
    # With its trailing CRLFs removed, this fake record ends at the same offset as the enclosing record.
    aligned_record = make_warc_record("rejoining", b"forged")[:-4]
    blocks = [
        nested_records,
        b"",
        aligned_record,
        b"WARC/1.0\r\n" * 30,
        nested_records + aligned_record,
        b"\x1f\x8b\x08" * 50,
    ]
    (tmp_path / "archive").write_bytes(
        b"".join(
            stored(make_warc_record(f"real{i}", block))
            for i, block in enumerate(blocks)
        )
    )
    (tmp_path / "empty").write_bytes(b"")
    (tmp_path / "_draft of a lost task").write_bytes(nested_records[:-9])
    rows = read_warc(spark, str(tmp_path), split_bytes=97).collect()
    assert as_multiset((row.record_id, row.payload) for row in rows) == as_multiset(
        (f"real{i}", b) for i, b in enumerate(blocks)
    )


def test_corrupt_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    # The second record is deliberately truncated.
    (tmp_path / "a.warc").write_bytes(
        make_warc_record("whole", b"1")
        + make_warc_record("cut", b"2" * 300)[:-50]
        + make_warc_record("after", b"3")
    )
    assert [
        row.record_id
        for row in read_warc(spark, str(tmp_path), 200, strict=False).collect()
    ] == ["whole"]
    with pytest.raises(PythonException, match="no whole record"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "pages",
    [
        [],
        EDGE_CASE_PAGES
        + [(i, f"https://{i}.example/", "z" * 2000) for i in range(20, 3000)],
    ],
)
def test_report_matches_brute_force_on_edge_cases(spark, tmp_path, no_broadcast, pages):
    frame(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert as_multiset(
        queries.warc_round_trip(spark, str(tmp_path)).collect()
    ) == as_multiset(expected_report(pages))


def test_report_matches_brute_force(spark, sample):
    expected = expected_report(sample_rows(sample, "pages", "page_id, url, html"))
    assert as_multiset(
        queries.warc_round_trip(spark, sample.path).collect()
    ) == as_multiset(expected)


def test_hadoop_uris_are_converted_or_rejected():
    assert (
        to_arrow_uri("s3a://bucket/a:b")
        == to_arrow_uri("S3N://bucket/a:b")
        == "s3://bucket/a:b"
    )
    assert to_arrow_uri("hdfs://host:8020/crawl") == "hdfs://host:8020/crawl"
    with pytest.raises(ValueError, match="scheme"):
        to_arrow_uri("ftp://host/crawl")
