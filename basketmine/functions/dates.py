"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_seconds, trunc

_SECONDS_PER_DAY = 24 * 60 * 60


def utc_day_sql(timestamp: str) -> str:
    """Return SQL for a timestamp's UTC epoch day. Unlike a Python date, it never overflows."""
    return f"int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY}))"


def utc_midnight(epoch_day: int) -> Column:
    """Return the timestamp of midnight UTC at the start of ``epoch_day``."""
    return timestamp_seconds(lit(epoch_day * _SECONDS_PER_DAY))


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date({utc_day_sql(timestamp)})")


def utc_week(timestamp: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return trunc(utc_date(timestamp), "week")


def utc_month(timestamp: str) -> Column:
    """Return the first day of the UTC month of a timestamp."""
    return trunc(utc_date(timestamp), "month")
