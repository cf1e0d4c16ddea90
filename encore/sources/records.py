"""Typing batch event records whose times are text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparse import parse_instant
from encore.schema import EVENT_FIELDS


def conform_event_records(records: DataFrame) -> DataFrame:
    """Records with text ``event_ts`` to typed events, one row per record.

    ISO date-times (``T`` or a space, optional fraction and zone) and bare
    dates become UTC instants; other text gives NULL and the row is kept.
    Every other column is copied unchanged.
    """
    return records.select(
        *[
            parse_instant(F.col(name), bare_date=True).alias(name)
            if name == "event_ts"
            else F.col(name)
            for name in EVENT_FIELDS
        ]
    )


# Reference SQL (DuckDB dialect, table ``event_records``).
CONFORM_EVENT_RECORDS_SQL = """
SELECT event_id,
       CASE
         WHEN regexp_full_match(event_ts,
                '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}(:?\\d{2})?)?')
           THEN TRY_CAST(CASE WHEN regexp_matches(event_ts, '(Z|[+-]\\d{2}(:?\\d{2})?)$')
                              THEN event_ts ELSE event_ts || '+00:00' END AS TIMESTAMPTZ)
         WHEN regexp_full_match(event_ts, '\\d{4}-\\d{2}-\\d{2}')
           THEN TRY_CAST(event_ts || ' 00:00:00+00:00' AS TIMESTAMPTZ)
       END AS event_ts,
       user_id, song_id, artist_id, action, device, location
FROM event_records
"""
