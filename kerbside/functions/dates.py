"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(timestamp).cast("date"), "month")
