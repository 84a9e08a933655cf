"""Local wall-clock time and calendar buckets.

Raw times are UTC instants. Models work in the marketplace's local wall-clock
time, a zone-less timestamp, and count days as midnights crossed between two
local calendar dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Sao_Paulo"


def local_time(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of a UTC instant in ``zone``, as ``timestamp_ntz``.

    Independent of the session time zone: the instant is rendered in the
    session zone and then moved from that zone to ``zone``.
    """
    return F.convert_timezone(
        F.current_timezone(), F.lit(zone), instant.cast("timestamp_ntz")
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Signed number of midnights between two local times; NULL if either is."""
    return F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")


def week_start_sunday(day: Column) -> Column:
    """The Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(day: Column) -> Column:
    """First day of the month of a date or local time, as a date."""
    return F.trunc(F.to_date(day), "month")


def quarter_start(day: Column) -> Column:
    """First day of the quarter of a date or local time, as a date."""
    return F.trunc(F.to_date(day), "quarter")


def months_between_calendar(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("long")
