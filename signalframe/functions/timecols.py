"""Millisecond time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

MS_PER_DAY = 86_400_000

#: Milliseconds of the first and the last day with a calendar date, years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def floor_to(ms: Column, size_ms: int) -> Column:
    """Round a millisecond time down to a multiple of ``size_ms`` (floor, also below 0)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("long"))


def epoch_ms(ts: Column, dtype: DataType | None = None) -> Column:
    """Epoch milliseconds of a timestamp, rounded down.

    A ``TIMESTAMP`` is an instant; a ``TIMESTAMP_NTZ`` is read as UTC wall time.
    Neither depends on the session time zone.
    """
    if isinstance(dtype, TimestampNTZType):
        # From its parts: differences of wall times skip hours that the session zone lacks.
        seconds = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
        micros = seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    else:
        micros = F.unix_micros(ts)
    # Exact: the dividend is a multiple of 1000 below 2**53.
    return (floor_to(micros, 1000) / 1000).cast("long")


def date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null outside the years 1 to 9999."""
    days = (floor_to(ms, MS_PER_DAY) / MS_PER_DAY).cast("int")
    return F.when(ms.between(FIRST_MS, LAST_MS), F.date_from_unix_date(days))


def timestamp_of_ms(ms: Column) -> Column:
    """The instant of an epoch-millisecond time; null outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(FIRST_MS, LAST_MS), ms))
