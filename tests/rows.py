"""Small hand-built event tables for tests (all rows are made up for the tests)."""

import datetime as dt

from encore.schema import EVENT_SCHEMA

UTC = dt.timezone.utc


def ts(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# Ten events over two days; 7 January 2024 is a Sunday; e08 has no city.
TEN_EVENTS = [
    ("e01", "2024-01-07T09:00:00.900000", "user_1", "song_1", "artist_1", "play", "mobile", "Chicago"),
    ("e02", "2024-01-07T09:00:31.100000", "user_1", "song_1", "artist_1", "pause", "mobile", "Chicago"),
    ("e03", "2024-01-07T09:01:00", "user_1", "song_1", "artist_1", "play", "mobile", "Chicago"),
    ("e04", "2024-01-07T09:03:00", "user_1", "song_1", "artist_1", "complete", "mobile", "Chicago"),
    ("e05", "2024-01-07T09:04:00", "user_1", "song_2", "artist_2", "play", "web", "Austin"),
    ("e06", "2024-01-07T09:04:10.100000", "user_1", "song_2", "artist_2", "skip", "web", "Austin"),
    ("e07", "2024-01-07T09:30:00", "user_2", "song_1", "artist_1", "play", "mobile", "Chicago"),
    ("e08", "2024-01-07T12:00:00", "user_2", "song_1", "artist_1", "skip", "tv", None),
    ("e09", "2024-01-07T23:59:59.999999", "user_3", "song_3", "artist_1", "skip", "desktop", "Dallas"),
    ("e10", "2024-01-08T00:00:00", "user_3", "song_1", "artist_2", "play", "desktop", "Dallas"),
]


def events(spark, rows):
    data = [(r[0], ts(r[1]), *r[2:]) for r in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def with_kafka_time(df):
    from pyspark.sql import functions as F

    return df.withColumn("kafka_timestamp", F.col("event_ts"))
