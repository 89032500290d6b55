"""The Spark session used by the command line and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short stages, so cache and reuse generated code and minimize explain and debugging overhead.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session on ``cores`` local threads, or on the ``spark-submit`` master if ``cores`` is omitted.

    Job results do not depend on ``SETTINGS``, so jobs can run in any session.
    """
    builder = SparkSession.builder.appName("shoplake")
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
