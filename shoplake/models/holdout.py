"""Time-based train/test split. Holding out the newest products approximates performance on future data."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.dates import timestamp_ntz_literal


def split_by_creation_time(is_labelled: Column, test_start: datetime) -> Column:
    """Assign each product to the ``train``, ``test`` or ``unlabelled`` split.

    Labelled products created at or after ``test_start`` go to ``test``. Those with an earlier or null
    ``created_at`` go to ``train``.
    """
    split = F.when(
        F.col("created_at") >= timestamp_ntz_literal(test_start), "test"
    ).otherwise("train")
    return F.when(is_labelled, split).otherwise("unlabelled")
