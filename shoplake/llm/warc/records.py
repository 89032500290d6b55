"""Serialize and parse WARC records: a version line, header fields, a blank line, the content block and two CRLFs."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"
VERSION_PATTERN = re.compile(rb"WARC/\d\.\d\d?\r\n")
FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)\r\n")
CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
GZIP_WBITS = 16 + zlib.MAX_WBITS
INFLATE_BYTES = 1 << 13


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and content block of each record in ``stream``."""
    while version := stream.readline():
        if (
            not VERSION_PATTERN.fullmatch(version)
            or (fields := _fields(stream)) is None
        ):
            raise ValueError("not a record header")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record does not end where its length says")
        yield fields, block


def plain_successor(stream: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the offset after the uncompressed record at ``offset``, or None if no complete record starts there."""
    stream.seek(offset)
    if (
        not VERSION_PATTERN.fullmatch(stream.readline(16))
        or (fields := _fields(stream)) is None
    ):
        return None
    successor = stream.tell() + int(fields["content-length"]) + len(RECORD_END)
    if successor > file_size:
        return None
    stream.seek(successor - len(RECORD_END))
    return successor if stream.read(len(RECORD_END)) == RECORD_END else None


def gzip_successor(stream: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return the offset after the gzip member at ``offset``.

    Return None unless the member's content starts with the WARC magic bytes and its checksum is valid.
    """
    stream.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WBITS)
    prefix = b""
    try:
        while (
            not decompressor.eof
            and stream.tell() < file_size
            and MAGIC.startswith(prefix)
        ):
            prefix += decompressor.decompress(stream.read(INFLATE_BYTES))[
                : len(MAGIC) - len(prefix)
            ]
    except zlib.error:
        return None
    return (
        stream.tell() - len(decompressor.unused_data)
        if decompressor.eof and prefix == MAGIC
        else None
    )


def _fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header fields after the version line, or return None if invalid. Repeated fields are comma-joined."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if match := FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            value = match[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        else:
            return None
    return (
        fields
        if CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else None
    )
