"""Map Hadoop URIs to the PyArrow file systems that tasks use to open WARC files.

PyArrow uses different URI schemes for some file systems and does not support others.
"""

from pyarrow.fs import FileSystem

# Maps each supported Hadoop URI scheme to its PyArrow equivalent.
ARROW_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}


def to_arrow_uri(uri: str) -> str:
    """Convert a qualified Hadoop URI to a PyArrow URI. PyArrow reads credentials from the executor's environment."""
    scheme, _, rest = uri.partition(":")
    if scheme.lower() not in ARROW_SCHEMES:
        raise ValueError(
            f"archives cannot lie at {uri}: the scheme must be one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme.lower()]}:{rest}"


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop URI."""
    return FileSystem.from_uri(to_arrow_uri(uri))
