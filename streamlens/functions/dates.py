"""Date parsing and formatting for status times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status time form, e.g. "Thu Mar 05 17:08:00 +0100 2026". Spark does not
# parse day-of-week text, so the weekday is cut off and not checked.
STATUS_TIME_SHAPE = r"^\p{L}{3} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
STATUS_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

# How documents and cells write a time: UTC, to the second, no zone suffix.
DOCUMENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def parse_status_time(created_at: Column) -> Column:
    """Instant named by a status time, honouring its offset; null if not a real date."""
    parsed = F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit(STATUS_TIME_PATTERN))
    return F.when(created_at.rlike(STATUS_TIME_SHAPE), parsed)


def format_utc(ts: Column, pattern: str = DOCUMENT_TIME_PATTERN) -> Column:
    """Format a timestamp in the session zone (UTC for every job)."""
    return F.date_format(ts, pattern)
