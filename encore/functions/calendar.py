"""UTC calendar fields computed from epoch microseconds.

Spark's ``hour``, ``to_date`` and ``date_format`` follow the session time
zone.  Event times are UTC instants, so these helpers work on
``unix_micros`` instead and give the same answer whatever zone the caller's
session uses.  They are plain arithmetic and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Integer division rounding toward minus infinity, exact for any long.

    The remainder is taken off first, so the decimal quotient is a whole
    number and no floating-point rounding can creep in.
    """
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    whole = (value - F.pmod(value, d)).cast("decimal(38,0)")
    return (whole / d.cast("decimal(38,0)")).cast("long")


def _div_time(micros: Column, unit: int) -> Column:
    """Floor division of an epoch-microsecond value by a time unit.

    Epoch microseconds stay below 2**53 until the year 2255, so the double
    quotient of an exact multiple is exact and this stays cheap arithmetic.
    """
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, in UTC."""
    return _div_time(F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(_div_time(epoch_micros(ts), MICROS_PER_DAY).cast("int"))


def day_of_week(ts: Column | str) -> Column:
    """Day of week in UTC, Sunday 0 to Saturday 6 (1970-01-01 was a Thursday)."""
    days = _div_time(epoch_micros(ts), MICROS_PER_DAY)
    return F.pmod(days + F.lit(4), F.lit(7)).cast("int")


def _time_parts(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    of_day = F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))
    hour = _div_time(of_day, MICROS_PER_HOUR)
    minute = _div_time(F.pmod(of_day, F.lit(MICROS_PER_HOUR)), 60 * MICROS_PER_SECOND)
    second = _div_time(F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)), MICROS_PER_SECOND)
    micros = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    return hour, minute, second, micros


def hms_text(ts: Column | str) -> Column:
    """Time of day as ``HH:mm:ss`` in UTC."""
    hour, minute, second, _ = _time_parts(ts)
    return F.format_string("%02d:%02d:%02d", hour, minute, second)


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text in UTC with microseconds and no zone suffix."""
    hour, minute, second, micros = _time_parts(ts)
    return F.when(
        _col(ts).isNotNull(),
        F.concat(
            utc_date(ts).cast("string"),
            F.format_string("T%02d:%02d:%02d.%06d", hour, minute, second, micros),
        ),
    )
