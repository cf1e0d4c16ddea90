"""Decoding topic messages into playback events.

A message's ``value`` is a UTF-8 JSON object with the event fields.  The
decoder reads it with an explicit schema (every field as text, so a JSON
number 7 becomes ``'7'``) and a corrupt-record column, then parses the event
time itself.  It never drops a message: malformed payloads and unreadable
times are flagged, NULL and empty payloads become all-NULL rows.  The same
functions work on a stored topic table and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timeparse import EPOCH_SECONDS, epoch_instant, parse_instant
from encore.schema import EVENT_FIELDS

CORRUPT_COLUMN = "_corrupt_record"

# Payload fields read from the JSON object; other fields are ignored.
PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_FIELDS])

# The parser stops at the end of the first value, so text behind it would pass
# unseen.  Inside a wrapping object, everything up to ``end`` must be valid.  A
# payload could still close the object early and add members of its own, so it must
# also be the only element of an array, where members are not allowed.
WRAPPED_SCHEMA = T.StructType(
    [
        T.StructField("payload", PAYLOAD_SCHEMA),
        T.StructField("end", T.IntegerType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)
LISTED_SCHEMA = "array<struct<event_id string>>"
STRICT_JSON = {
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
STRICT_LIST = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Members can only follow a payload that is an object behind a brace and a comma.
OBJECT_START = r"^\s*\{"
MORE_MEMBERS = r"\}\s*,"

# The event time read as a JSON integer (NULL when it is a string).
EPOCH_SCHEMA = T.StructType([T.StructField("event_ts", T.LongType())])

MALFORMED_JSON = "malformed_json"
BAD_EVENT_TS = "bad_event_ts"

DECODED_COLUMNS = EVENT_FIELDS + ("kafka_timestamp", "partition", "offset")


def payload_text(raw: DataFrame) -> Column:
    return raw["value"].cast("string")


def decode_with_reason(raw: DataFrame) -> DataFrame:
    """Decoded events plus ``payload`` text and ``corrupt_reason`` (NULL when clean).

    Built as a chain of projections so that the JSON parse, the corrupt test
    and the time parse are each evaluated once per message.  The last one unpacks
    one struct per message: Spark would copy the whole decoding into a caller's
    filter otherwise, once for every field that the decoding looks at.
    """
    payload = payload_text(raw)
    alone = payload.rlike(OBJECT_START) & ~payload.rlike(MORE_MEMBERS)
    parsed = raw.select(
        payload.alias("payload"),
        F.from_json(
            F.concat(F.lit('{"payload":'), payload, F.lit(',"end":1}')), WRAPPED_SCHEMA, STRICT_JSON
        ).alias("w"),
        F.when(alone, 1)
        .otherwise(F.size(F.from_json(F.concat(F.lit("["), payload, F.lit("]")), LISTED_SCHEMA, STRICT_LIST)))
        .alias("values"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition"),
        F.col("offset"),
    )
    blank = F.col("payload").isNull() | (F.col("payload") == "")
    valid = (
        F.col("w.payload").isNotNull()
        & F.col("w.end").eqNullSafe(1)
        & F.col(f"w.{CORRUPT_COLUMN}").isNull()
        & F.col("values").eqNullSafe(1)
    )
    bad_json = ~blank & ~valid
    flagged = parsed.select(
        "payload",
        F.when(~bad_json, F.col("w.payload")).alias("j"),
        bad_json.alias("_bad_json"),
        "kafka_timestamp",
        "partition",
        "offset",
    )
    # Only a JSON integer means epoch seconds; a quoted string of digits is
    # text.  The type is looked up with a second, typed parse, and only for
    # values that are all digits.
    ts_text = F.col("j.event_ts")
    as_number = F.from_json(F.col("payload"), EPOCH_SCHEMA)["event_ts"]
    timed = flagged.select(
        "*",
        F.when(ts_text.rlike(EPOCH_SECONDS), epoch_instant(as_number))
        .otherwise(parse_instant(ts_text, any_fraction=True))
        .alias("_ts"),
    )
    reason = F.when(F.col("_bad_json"), F.lit(MALFORMED_JSON)).when(
        F.col("j.event_ts").isNotNull() & F.col("_ts").isNull(), F.lit(BAD_EVENT_TS)
    )
    fields = [
        F.col("_ts").alias(name) if name == "event_ts" else F.col(f"j.{name}").alias(name)
        for name in EVENT_FIELDS
    ]
    decoded = F.struct(
        *fields,
        "kafka_timestamp",
        "partition",
        "offset",
        "payload",
        reason.alias("corrupt_reason"),
    )
    return timed.select(F.inline(F.array(decoded)))


def decode_event_messages(raw: DataFrame) -> DataFrame:
    """One typed event per message with its broker time, position and ``is_corrupt``."""
    decoded = decode_with_reason(raw)
    return decoded.select(
        *DECODED_COLUMNS, F.col("corrupt_reason").isNotNull().alias("is_corrupt")
    )


def message_events(raw: DataFrame) -> DataFrame:
    """Events of the messages whose payload is a JSON object.

    NULL, empty and malformed payloads are not events; an object whose time
    is unreadable still is, with a NULL ``event_ts``.
    """
    decoded = decode_with_reason(raw)
    keep = (
        F.col("payload").isNotNull()
        & (F.col("payload") != "")
        & (F.col("corrupt_reason").isNull() | (F.col("corrupt_reason") == BAD_EVENT_TS))
    )
    return decoded.filter(keep).select(*DECODED_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Messages with malformed payloads or unreadable event times, kept verbatim."""
    decoded = decode_with_reason(raw)
    return decoded.filter(F.col("corrupt_reason").isNotNull()).select(
        "partition",
        "offset",
        "kafka_timestamp",
        "payload",
        F.col("corrupt_reason").alias("reason"),
    )


def flag_quarantined(raw: DataFrame) -> DataFrame:
    """Every message decoded, with ``quarantined``; write it partitioned by that flag to split it in one pass.

    Quarantined messages keep their ``payload`` and the ``reason``.
    """
    decoded = decode_with_reason(raw)
    quarantined = F.col("corrupt_reason").isNotNull()
    return decoded.select(
        *DECODED_COLUMNS,
        F.when(quarantined, F.col("payload")).alias("payload"),
        F.col("corrupt_reason").alias("reason"),
        quarantined.alias("quarantined"),
    )


QUARANTINE_COLUMNS = ("partition", "offset", "kafka_timestamp", "payload", "reason")


# Reference SQL (DuckDB dialect, table ``event_messages``).  DECODED_MESSAGES_CTE
# defines ``decoded``: every message decoded, plus ``payload``, ``present``
# (non-empty payload) and ``bad_json``.
DECODED_MESSAGES_CTE = """
WITH m AS (
  SELECT decode(value) AS p, "timestamp" AS kafka_timestamp, "partition", "offset"
  FROM event_messages
),
v AS (
  SELECT *, coalesce(p <> '', false) AS present, coalesce(json_valid(p), false) AS valid FROM m
),
j AS (
  SELECT *, present AND json_type(CASE WHEN valid THEN p ELSE '0' END) <> 'OBJECT' AS bad_json
  FROM v
),
k AS (
  SELECT *, CASE WHEN present AND NOT bad_json THEN p ELSE '{}' END AS pj FROM j
),
f AS (
  SELECT *, regexp_replace(json_extract_string(pj, '$.event_ts'), '(\\.\\d{6})\\d+', '\\1') AS ts_text, json_type(pj, '$.event_ts') AS ts_type
  FROM k
),
t AS (
  SELECT *,
         CASE
           WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN to_timestamp(ts_text::BIGINT)
           WHEN regexp_full_match(ts_text,
                  '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}(:?\\d{2})?)?')
             THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\\d{2}(:?\\d{2})?)$')
                                THEN ts_text ELSE ts_text || '+00:00' END AS TIMESTAMPTZ)
         END AS ts
  FROM f
),
decoded AS (
SELECT json_extract_string(pj, '$.event_id') AS event_id,
       ts AS event_ts,
       json_extract_string(pj, '$.user_id') AS user_id,
       json_extract_string(pj, '$.song_id') AS song_id,
       json_extract_string(pj, '$.artist_id') AS artist_id,
       json_extract_string(pj, '$.action') AS action,
       json_extract_string(pj, '$.device') AS device,
       json_extract_string(pj, '$.location') AS location,
       kafka_timestamp, "partition", "offset",
       bad_json OR (ts_text IS NOT NULL AND ts IS NULL) AS is_corrupt,
       p AS payload, present, bad_json, ts_text
FROM t
)
"""

DECODED_COLUMNS_SQL = (
    "event_id, event_ts, user_id, song_id, artist_id, action, device, location, "
    "kafka_timestamp, \"partition\", \"offset\""
)

DECODE_EVENT_MESSAGES_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {DECODED_COLUMNS_SQL}, is_corrupt FROM decoded
"""

# Events of the messages whose payload is a JSON object.
MESSAGE_EVENTS_SQL = DECODED_MESSAGES_CTE + f"""
SELECT {DECODED_COLUMNS_SQL} FROM decoded WHERE present AND NOT bad_json
"""

CORRUPT_MESSAGE_QUARANTINE_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", "offset", kafka_timestamp, payload,
       CASE WHEN bad_json THEN 'malformed_json' ELSE 'bad_event_ts' END AS reason
FROM decoded WHERE is_corrupt
"""
