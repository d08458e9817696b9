"""Column expressions for ``yyyy-MM-dd HH:mm`` timestamp strings in local time, without a time zone.

Valid timestamps sort lexicographically, so filters can use the raw column and be pushed down to the file scan.
None of these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def _date_sql(timestamp: str) -> str:
    return f"try_cast(left({timestamp}, 10) AS DATE)"


def _hour_sql(timestamp: str) -> str:
    return f"try_cast(substr({timestamp}, 12, 2) AS INT)"


def is_valid_timestamp(timestamp: str = "time_stamp") -> Column:
    """Check that the string is a valid, zero-padded date and time. Null input is never valid."""
    return F.expr(
        f"{timestamp} RLIKE r'{_TIMESTAMP_PATTERN}' AND {_date_sql(timestamp)} IS NOT NULL"
    )


def parse_timestamp(timestamp: str = "time_stamp") -> Column:
    """Parse the string as a ``TIMESTAMP_NTZ``."""
    return F.expr(f"try_cast({timestamp} AS TIMESTAMP_NTZ)")


def day(timestamp: str = "time_stamp") -> Column:
    """Return the date as a ``yyyy-MM-dd`` string."""
    return F.expr(f"left({timestamp}, 10)")


def hour_start(timestamp: str = "time_stamp") -> Column:
    """Truncate the timestamp to the hour, as a ``yyyy-MM-dd HH:00`` string."""
    return F.expr(f"concat(left({timestamp}, 13), ':00')")


def weekday(timestamp: str = "time_stamp") -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.expr(f"weekday({_date_sql(timestamp)})")


def hour(timestamp: str = "time_stamp") -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(_hour_sql(timestamp))


def epoch_minutes(timestamp: str = "time_stamp") -> Column:
    """Return wall-clock minutes since 1970-01-01, for computing time differences."""
    minute = f"try_cast(substr({timestamp}, 15, 2) AS INT)"
    return F.expr(
        f"unix_date({_date_sql(timestamp)}) * 1440L + {_hour_sql(timestamp)} * 60 + {minute}"
    )
