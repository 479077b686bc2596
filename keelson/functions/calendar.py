"""Day index and timestamp helpers. Timestamps are UTC `timestamp_ntz`, so the session time zone has no effect."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_ZERO = datetime.date(2021, 1, 1)
DAY_MICROS = 86_400_000_000

_UNIX_EPOCH = datetime.date(1970, 1, 1)


def day_index(timestamp: Column) -> Column:
    """Return the number of days from `DAY_ZERO` to a date or timestamp."""
    return F.datediff(timestamp.cast("date"), F.lit(DAY_ZERO))


def date_of(day: Column) -> Column:
    """Convert a day index to a date."""
    return F.date_add(F.lit(DAY_ZERO), day)


def month_of(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant, such as a file's modification time, to a UTC `timestamp_ntz`."""
    return F.lit(_UNIX_EPOCH).cast("timestamp_ntz") + F.unix_micros(instant) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def timestamp_to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the start of `DAY_ZERO`."""
    elapsed = timestamp - F.lit(DAY_ZERO).cast("timestamp_ntz")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("long")


def micros_to_timestamp(micros: Column) -> Column:
    """Convert microseconds since the start of `DAY_ZERO` to a timestamp."""
    return F.lit(DAY_ZERO).cast("timestamp_ntz") + micros * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2025-03-09T14:05:00Z."""
    return F.concat(
        F.replace(
            F.substring_index(timestamp.cast("string"), ".", 1), F.lit(" "), F.lit("T")
        ),
        F.lit("Z"),
    )
