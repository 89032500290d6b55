"""Column literals for lists and dicts."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, dtype: str) -> Column:
    """Return ``value`` as a single literal of type ``dtype``. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), dtype)
