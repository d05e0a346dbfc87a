"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# exactly seventeen ASCII digits: yyyyMMddHHmmssSSS
_COMPACT = r"^[0-9]{17}\z"


def compact_utc_timestamp(col: Column | str) -> Column:
    """Parse ``yyyyMMddHHmmssSSS`` text as a UTC instant; null when not a valid time."""
    c = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    seconds = part(13, 2)
    fraction = F.substring(c, 13, 5).cast("decimal(8,3)") / F.lit(1000)
    made = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), fraction.cast("decimal(16,6)"), F.lit("UTC")
    )
    return F.when(c.rlike(_COMPACT) & (seconds < 60), made)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    hours = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))
