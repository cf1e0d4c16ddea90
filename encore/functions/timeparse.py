"""Parsing event times from text.

Accepted forms: an ISO date-time with ``T`` or one space between date and
time, an optional fraction of up to six digits, and an optional ``Z`` or
numeric offset.  Text with no zone means UTC.  Optionally a bare date
(midnight UTC) or an integer (seconds since the epoch).  Anything else,
including impossible dates such as 30 February, gives NULL rather than an
error, so one bad row never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, separator, time, fraction, zone.  \z anchors at the very end, so a
# trailing newline does not match.
ISO_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
LONG_FRACTION = r"(\.\d{6})\d+"
MOST_SECONDS = (2**63 - 1) // 1_000_000
BARE_DATE = r"^\d{4}-\d{2}-\d{2}\z"
EPOCH_SECONDS = r"^-?\d+\z"


def parse_instant(
    text: Column | str,
    *,
    bare_date: bool = False,
    epoch_seconds: bool = False,
    any_fraction: bool = False,
) -> Column:
    """Text to a UTC instant (``TimestampType``), NULL when unreadable.

    With ``any_fraction``, a fraction of more than six digits is cut to microseconds.
    """
    t = F.col(text) if isinstance(text, str) else text
    if any_fraction:
        t = F.regexp_replace(t, LONG_FRACTION, "$1")
    zone = F.regexp_extract(t, ISO_DATE_TIME, 4)
    zoned = F.when(zone == "", F.concat(t, F.lit("Z"))).otherwise(t)
    parsed = F.when(t.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))
    if bare_date:
        parsed = parsed.when(
            t.rlike(BARE_DATE), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp")
        )
    if epoch_seconds:
        parsed = parsed.when(t.rlike(EPOCH_SECONDS), epoch_instant(t.try_cast("long")))
    return parsed


def epoch_instant(seconds: Column) -> Column:
    """Seconds since the epoch to an instant, NULL beyond what a timestamp can hold."""
    return F.when(F.abs(seconds) <= MOST_SECONDS, F.timestamp_seconds(seconds))
