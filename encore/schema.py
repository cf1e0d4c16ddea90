"""Schemas and fixed vocabularies of playback events."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a playback event, in their canonical order.
EVENT_FIELDS = (
    "event_id",
    "event_ts",
    "user_id",
    "song_id",
    "artist_id",
    "action",
    "device",
    "location",
)

# Raw warehouse table: the eight fields plus the topic arrival time.
RAW_FIELDS = EVENT_FIELDS + ("kafka_timestamp",)

# Accepted action and device values; comparisons are exact (case and spaces matter).
ACTIONS = ("play", "pause", "skip", "complete")
DEVICES = ("mobile", "web", "tv", "desktop")

# Actions that end a song in a listening session.
ENDING_ACTIONS = ("skip", "complete")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("kafka_timestamp", T.TimestampType())]
)

# Envelope of a message as read from the broker (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Batch records with text times.
RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in EVENT_FIELDS]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

# Decimal type of mart rates, scores and durations: wide enough that no
# rate overflows (10 skips on 1 play is 1000.00).
MART_DECIMAL = T.DecimalType(18, 2)
