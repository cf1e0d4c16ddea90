"""The batch report over raw events, and its two exports.

All parts read the events as stored: nothing is cleaned, a NULL key forms
its own group, values compare exactly and repeated rows count each time.
Every part is one aggregation with map-side partial aggregation, so the
shuffle carries at most one partial row per key and task even when one user
or song holds a large share of the rows; top-k parts end in
``TakeOrderedAndProject`` rather than a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import utc_hour
from encore.functions.measures import half_up_double
from encore.operators.topk import top_k


def _is(action: str):
    return F.col("action") == F.lit(action)


def action_summary(events: DataFrame) -> DataFrame:
    """Events per action value, largest first."""
    return events.groupBy("action").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("action").asc_nulls_last()
    )


def song_play_counts(events: DataFrame) -> DataFrame:
    """Plays (action exactly 'play') per song and artist pair that was played."""
    return (
        events.filter(_is("play"))
        .groupBy("song_id", "artist_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


def top_songs(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` song and artist pairs with the most plays."""
    return top_k(song_play_counts(events), "play_count", ["song_id", "artist_id"], k)


def user_totals(events: DataFrame) -> DataFrame:
    """Events and distinct songs (any action) for every user."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("song_id").alias("unique_songs"),
    )


def top_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most events, with distinct songs and actions."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("song_id").alias("unique_songs"),
        F.countDistinct("action").alias("unique_actions"),
    )
    return top_k(per_user, "total_events", ["user_id"], k)


def device_usage(events: DataFrame) -> DataFrame:
    """Events, distinct users and events per user for each device value."""
    per_device = events.groupBy("device").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
    )
    return per_device.select(
        "device",
        "total_events",
        "unique_users",
        F.when(
            F.col("unique_users") > 0,
            half_up_double(F.col("total_events"), F.col("unique_users")),
        ).alias("avg_events_per_user"),
    ).orderBy(F.col("total_events").desc(), F.col("device").asc_nulls_last())


def geo_distribution(events: DataFrame) -> DataFrame:
    """Events, distinct users and distinct songs for each location value."""
    return events.groupBy("location").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("song_id").alias("unique_songs"),
    ).orderBy(F.col("total_events").desc(), F.col("location").asc_nulls_last())


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events per UTC hour of day, all dates pooled; NULL times form their own row."""
    return (
        events.groupBy(utc_hour("event_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def user_spans(events: DataFrame) -> DataFrame:
    """Each user's first and last event time, events and span in whole-second minutes."""
    per_user = events.groupBy("user_id").agg(
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
        F.count(F.lit(1)).alias("total_events"),
    )
    seconds = F.unix_seconds("last_event") - F.unix_seconds("first_event")
    return per_user.select(
        "user_id",
        "first_event",
        "last_event",
        "total_events",
        half_up_double(seconds, F.lit(60)).alias("session_duration_minutes"),
    )


def longest_user_spans(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the longest first-to-last span above zero."""
    spans = user_spans(events).filter(F.col("session_duration_minutes") > 0)
    return top_k(spans, "session_duration_minutes", ["user_id"], k)


def song_rates(events: DataFrame) -> DataFrame:
    """Plays, skips, completes and their rates per played song and artist pair.

    Rates are ``round(n / plays * 100, 2)`` on the double value, as the
    report has always shown them (23 skips on 160 plays give 14.37).
    """
    counts = events.groupBy("song_id", "artist_id").agg(
        F.count_if(_is("play")).alias("plays"),
        F.count_if(_is("skip")).alias("skips"),
        F.count_if(_is("complete")).alias("completes"),
    )
    played = counts.filter(F.col("plays") > 0)
    return played.select(
        "song_id",
        "artist_id",
        "plays",
        "skips",
        "completes",
        F.round(F.col("skips") / F.col("plays") * 100, 2).alias("skip_rate"),
        F.round(F.col("completes") / F.col("plays") * 100, 2).alias("completion_rate"),
    )


def song_skip_rates(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` played song and artist pairs with the highest skip rate."""
    return top_k(song_rates(events), "skip_rate", ["song_id", "artist_id"], k)


def report(events: DataFrame) -> dict[str, DataFrame]:
    """Every part of the batch report, keyed by part name."""
    return {
        "action_summary": action_summary(events),
        "top_songs": top_songs(events),
        "top_users": top_users(events),
        "device_usage": device_usage(events),
        "geo_distribution": geo_distribution(events),
        "hourly_activity": hourly_activity(events),
        "longest_user_spans": longest_user_spans(events),
        "song_skip_rates": song_skip_rates(events),
    }


# Reference SQL (DuckDB dialect, table ``play_events``) stating what each
# report part returns; the tests compare the operators with it.
ACTION_SUMMARY_SQL = """
SELECT action, count(*) AS count FROM play_events GROUP BY action
"""

TOP_SONGS_SQL = """
SELECT song_id, artist_id, count(*) AS play_count
FROM play_events WHERE action = 'play'
GROUP BY song_id, artist_id
ORDER BY play_count DESC, song_id ASC NULLS LAST, artist_id ASC NULLS LAST
LIMIT 10
"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS total_events, count(DISTINCT song_id) AS unique_songs,
       count(DISTINCT action) AS unique_actions
FROM play_events GROUP BY user_id
ORDER BY total_events DESC, user_id ASC NULLS LAST
LIMIT 10
"""

DEVICE_USAGE_SQL = """
SELECT device, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       CASE WHEN count(DISTINCT user_id) > 0
            THEN ((200 * count(*) + count(DISTINCT user_id)) // (2 * count(DISTINCT user_id))) / 100.0
       END::DOUBLE AS avg_events_per_user
FROM play_events GROUP BY device
"""

GEO_DISTRIBUTION_SQL = """
SELECT location, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT song_id) AS unique_songs
FROM play_events GROUP BY location
"""

HOURLY_ACTIVITY_SQL = """
SELECT CAST(((epoch_us(event_ts) // 3600000000) % 24 + 24) % 24 AS INTEGER) AS hour,
       count(*) AS count
FROM play_events GROUP BY 1
"""

LONGEST_USER_SPANS_SQL = """
WITH s AS (
  SELECT user_id, min(event_ts) AS first_event, max(event_ts) AS last_event,
         count(*) AS total_events,
         floor(epoch_us(max(event_ts)) / 1000000) - floor(epoch_us(min(event_ts)) / 1000000) AS secs
  FROM play_events GROUP BY user_id
)
SELECT user_id, first_event, last_event, total_events,
       (((200 * secs::BIGINT + 60) // 120) / 100.0)::DOUBLE AS session_duration_minutes
FROM s WHERE secs > 0
ORDER BY session_duration_minutes DESC, user_id ASC NULLS LAST
LIMIT 10
"""

SONG_SKIP_RATES_SQL = """
WITH c AS (
  SELECT song_id, artist_id,
         count(*) FILTER (WHERE action = 'play') AS plays,
         count(*) FILTER (WHERE action = 'skip') AS skips,
         count(*) FILTER (WHERE action = 'complete') AS completes
  FROM play_events GROUP BY song_id, artist_id
)
SELECT song_id, artist_id, plays, skips, completes,
       round(skips / plays * 100, 2) AS skip_rate,
       round(completes / plays * 100, 2) AS completion_rate
FROM c WHERE plays > 0
ORDER BY skip_rate DESC, song_id ASC NULLS LAST, artist_id ASC NULLS LAST
LIMIT 10
"""

SONG_PLAY_COUNTS_SQL = """
SELECT song_id, artist_id, count(*) AS play_count
FROM play_events WHERE action = 'play' GROUP BY song_id, artist_id
"""

USER_TOTALS_SQL = """
SELECT user_id, count(*) AS total_events, count(DISTINCT song_id) AS unique_songs
FROM play_events GROUP BY user_id
"""
