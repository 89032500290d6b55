"""Name-based UUIDs (RFC 4122)."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_DNS) -> Column:
    """Return the version 5 UUID of a string's UTF-8 bytes, or null for null input."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        variant,
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )


def uuid_version(key: Column) -> Column:
    return key.substr(15, 1).cast("int")
