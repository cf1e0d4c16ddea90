"""Live dashboard and monitor figures over a table of events.

Running totals, shares, leaderboards, the hourly profile and the latest
events.  Each is an ordinary aggregate, so the same figures come out of a
stored table, a replayed topic or (see :mod:`encore.streaming.live`) a
running stream.  Values compare exactly and repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import MICROS_PER_SECOND, epoch_micros, hms_text, utc_hour
from encore.functions.measures import half_up_decimal, half_up_double
from encore.operators.topk import top_k

RECENT_CAP = 100


def overview(events: DataFrame) -> DataFrame:
    """One row of headline totals.

    ``unique_songs`` counts songs over all actions, ``unique_songs_played``
    over plays only; ``recent_events_count`` is the total capped at 100.
    """
    totals = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("unique_users"),
        F.countDistinct("song_id").alias("unique_songs"),
        F.countDistinct(F.when(F.col("action") == "play", F.col("song_id"))).alias(
            "unique_songs_played"
        ),
    )
    return totals.withColumn(
        "recent_events_count", F.least(F.col("total_events"), F.lit(RECENT_CAP)).cast("long")
    )


def rate_from_span(total: str, first: str, last: str) -> tuple:
    """(elapsed_seconds, events_per_second) columns from a count and two instants."""
    micros = epoch_micros(F.col(last)) - epoch_micros(F.col(first))
    has_span = micros.isNotNull() & (micros > 0)
    elapsed = F.when(has_span, micros / F.lit(MICROS_PER_SECOND)).otherwise(F.lit(0.0))
    rate = F.when(
        has_span, half_up_double(F.col(total) * F.lit(MICROS_PER_SECOND), micros)
    ).otherwise(F.lit(0.0))
    return elapsed, rate


def event_rate(events: DataFrame, start=None, end=None) -> DataFrame:
    """Events per second over the event-time span, or over given bounds.

    ``start`` and ``end`` default to the earliest and latest event time;
    with no elapsed time both figures are 0.
    """
    totals = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_ts").alias("_first"),
        F.max("event_ts").alias("_last"),
    )
    if start is not None:
        totals = totals.withColumn("_first", F.lit(start).cast("timestamp"))
    if end is not None:
        totals = totals.withColumn("_last", F.lit(end).cast("timestamp"))
    elapsed, rate = rate_from_span("total_events", "_first", "_last")
    return totals.select(
        "total_events", elapsed.alias("elapsed_seconds"), rate.alias("events_per_second")
    )


def user_leaderboard(events: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` users with the most events; ``k=1`` is the most active user."""
    counts = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_events"))
    return top_k(counts, "total_events", ["user_id"], k)


def song_leaderboard(events: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` most played songs, counted by song alone (the artist is ignored)."""
    counts = (
        events.filter(F.col("action") == "play")
        .groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    return top_k(counts, "play_count", ["song_id"], k)


def location_leaderboard(events: DataFrame, k: int | None = 5) -> DataFrame:
    """The ``k`` busiest locations; ``k=None`` lists them all."""
    counts = events.groupBy("location").agg(F.count(F.lit(1)).alias("total_events"))
    return top_k(counts, "total_events", ["location"], k)


def share_of_total(counts: DataFrame, column: str) -> DataFrame:
    """Adds ``pct``: 100 x count / sum of counts, half up to one decimal.

    The window has no partition key, so it runs in one task; it is applied
    to the already aggregated rows (one per category), never to raw events.
    """
    total = F.sum("total_events").over(Window.partitionBy())
    return counts.select(
        column,
        "total_events",
        F.when(
            total > 0, half_up_decimal(F.col("total_events") * 100, total, 1, "decimal(38,1)")
        )
        .otherwise(0)
        .cast("double")
        .alias("pct"),
    )


def category_share(events: DataFrame, column: str) -> DataFrame:
    counts = events.groupBy(column).agg(F.count(F.lit(1)).alias("total_events"))
    return share_of_total(counts, column)


def action_share(events: DataFrame) -> DataFrame:
    """Count and percentage share of each action value."""
    return category_share(events, "action")


def device_share(events: DataFrame) -> DataFrame:
    """Count and percentage share of each device value."""
    return category_share(events, "device")


def hourly_profile(events: DataFrame) -> DataFrame:
    """Events per UTC hour of day labelled ``HH:00``; NULL times are left out."""
    hour = utc_hour("event_ts")
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(F.format_string("%02d:00", hour).alias("hour_label"))
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy("hour_label")
    )


RECENT_COLUMNS = ("user_id", "action", "song_id", "device", "location")


def recent_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest events, newest first, ties by event id descending (NULL last).

    A bounded top-n: each task keeps its own n latest rows.
    """
    latest = (
        events.filter(F.col("event_ts").isNotNull())
        .orderBy(F.col("event_ts").desc(), F.col("event_id").desc_nulls_last())
        .limit(n)
    )
    return latest.select(hms_text("event_ts").alias("time"), *RECENT_COLUMNS)


# Reference SQL (DuckDB dialect, table ``play_events``).
OVERVIEW_TOTALS_SQL = """
SELECT count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT song_id) AS unique_songs,
       count(DISTINCT song_id) FILTER (WHERE action = 'play') AS unique_songs_played,
       least(count(*), 100) AS recent_events_count
FROM play_events
"""

EVENT_RATE_SQL = """
WITH t AS (
  SELECT count(*) AS total_events, epoch_us(max(event_ts)) - epoch_us(min(event_ts)) AS us
  FROM play_events
)
SELECT total_events,
       CASE WHEN us > 0 THEN us / 1000000.0 ELSE 0 END::DOUBLE AS elapsed_seconds,
       CASE WHEN us > 0
            THEN ((total_events::HUGEINT * 200000000 + us) // (2 * us)) / 100.0
            ELSE 0 END::DOUBLE AS events_per_second
FROM t
"""

USER_LEADERBOARD_SQL = """
SELECT user_id, count(*) AS total_events FROM play_events GROUP BY user_id
ORDER BY total_events DESC, user_id ASC NULLS LAST LIMIT 5
"""

SONG_LEADERBOARD_SQL = """
SELECT song_id, count(*) AS play_count FROM play_events WHERE action = 'play'
GROUP BY song_id ORDER BY play_count DESC, song_id ASC NULLS LAST LIMIT 5
"""

LOCATION_LEADERBOARD_SQL = """
SELECT location, count(*) AS total_events FROM play_events GROUP BY location
ORDER BY total_events DESC, location ASC NULLS LAST LIMIT 5
"""

ACTION_SHARE_SQL = """
SELECT action, count(*) AS total_events,
       ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0)::DOUBLE AS pct
FROM play_events GROUP BY action
"""

DEVICE_SHARE_SQL = """
SELECT device, count(*) AS total_events,
       ((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) / 10.0)::DOUBLE AS pct
FROM play_events GROUP BY device
"""

HOURLY_PROFILE_SQL = """
SELECT lpad(CAST(((epoch_us(event_ts) // 3600000000) % 24 + 24) % 24 AS VARCHAR), 2, '0') || ':00'
         AS hour_label,
       count(*) AS total_events
FROM play_events WHERE event_ts IS NOT NULL GROUP BY 1
"""

RECENT_EVENTS_SQL = """
SELECT strftime(event_ts AT TIME ZONE 'UTC', '%H:%M:%S') AS time,
       user_id, action, song_id, device, location
FROM play_events WHERE event_ts IS NOT NULL
ORDER BY event_ts DESC, event_id DESC NULLS LAST LIMIT 10
"""
