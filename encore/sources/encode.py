"""Publishing events as topic messages.

Each event becomes one JSON object with the eight event fields (ISO UTC
time with microseconds, JSON null for NULL), the song's length from the
catalog (180 s when unknown) and a session identifier.  Decoding the value
with :func:`encore.sources.messages.decode_event_messages` gives the eight
fields back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_micros, iso_text
from encore.operators.sessions import attach_sessions, session_starts
from encore.schema import EVENT_FIELDS

DEFAULT_SONG_DURATION = 180


def session_id(user_id, session_start) -> F.Column:
    """Stable text id of a session from its user and start instant.

    The start's microseconds follow the last separator and contain only
    digits, so distinct (user, start) pairs never give the same input.
    """
    key = F.concat_ws("\u0001", user_id, epoch_micros(session_start).cast("string"))
    return F.when(
        user_id.isNotNull() & session_start.isNotNull(), F.concat(F.lit("session_"), F.md5(key))
    )


def encode_events(events: DataFrame, catalog: DataFrame, max_length="2 hours") -> DataFrame:
    """``(event_id, value)``: one JSON message per event row, repeats included.

    The catalog join is left to Spark: it broadcasts the catalog when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    starts = session_starts(events, max_length)
    sessioned = attach_sessions(events, starts, max_length, keep_unmatched=True)
    durations = catalog.select("song_id", F.col("duration").alias("_duration"))
    enriched = sessioned.join(durations, on="song_id", how="left")
    payload = F.struct(
        F.col("event_id"),
        iso_text("event_ts").alias("event_ts"),
        *[F.col(name) for name in EVENT_FIELDS[2:]],
        F.coalesce(F.col("_duration"), F.lit(DEFAULT_SONG_DURATION)).alias("song_duration"),
        session_id(F.col("user_id"), F.col("session_start")).alias("session_id"),
    )
    return enriched.select(
        "event_id", F.to_json(payload, {"ignoreNullFields": "false"}).alias("value")
    )
