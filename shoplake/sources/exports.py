"""JSON exports of reports and responses for consumers outside Spark."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.pricing import is_valid
from shoplake.sources.output import Layout, OutputFolder


def export_json(
    df: DataFrame, name: str, output_dir: str | None, generated_at: datetime
) -> DataFrame:
    """Write ``df`` as JSON Lines and return a DataFrame over the written files.

    Every record includes all fields, with amounts as JSON numbers and timestamps as ISO 8601 strings.
    Sort order is preserved when the files are read in name order. The folder's manifest records the
    row count and ``generated_at``.
    """
    output = OutputFolder(df.sparkSession, output_dir)
    return output.publish(name, df, "json", generated_at=generated_at.isoformat())


def export_responses(responses: DataFrame, output_dir: str | None) -> DataFrame:
    """Write price request responses in one pass, partitioned into ``outcome=answered`` and ``outcome=refused``."""
    outcome = F.when(is_valid(), "answered").otherwise("refused")
    output = OutputFolder(responses.sparkSession, output_dir)
    with output.transaction() as txn:
        txn.replace(
            "responses",
            responses.withColumn("outcome", outcome),
            "json",
            Layout(["outcome"]),
        )
    return output.read("responses")
