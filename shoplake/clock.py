"""Default dates and timestamps. Batch jobs never read the wall clock, so reruns are reproducible."""

from datetime import date, datetime

REPORT_DATE = date(2025, 6, 15)
RUN_TIME = datetime(2025, 6, 16)
YEAR_START = datetime(2025, 1, 1)
