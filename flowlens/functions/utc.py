"""UTC date and hour bucketing, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)

from flowlens.functions.sql import quoted

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def is_on_utc_day(column: str, day: date) -> Column:
    """Test whether a timestamp falls on `day`, using a range to allow Parquet predicate pushdown."""
    start, stop = (
        f"TIMESTAMP '{day + timedelta(offset)} 00:00:00Z'" for offset in (0, 1)
    )
    return expr(f"{quoted(column)} >= {start} AND {quoted(column)} < {stop}")


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(column) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
