"""Watches the raw event table: arrivals and delays per hour, and unusual traffic.

All times are counted in whole microseconds, seconds or hours since 1970 UTC,
so results do not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import MICROS_PER_HOUR, MICROS_PER_SECOND, epoch_micros, floor_div
from encore.schema import DEVICES

# The lateness that the windowed stream jobs allow.
LATE_AFTER_SECONDS = 10
_MINUTE = 60 * MICROS_PER_SECOND
_WEEK_HOURS = 7 * 24


def _hour_start(hour: str) -> Column:
    return F.timestamp_seconds(F.col(hour) * 3600)


def _running(count: str, order: str, *group: str) -> Column:
    """The sum of ``count`` over the earlier rows of the group."""
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(upto), F.lit(0))


def _delay_ranks(delays: DataFrame, percents: tuple[int, ...]) -> DataFrame:
    """(hour, percent, delay): the least delay that so many percent of the hour's delays do not exceed.

    The rank is first looked up among whole seconds, then inside one second, so
    no task sorts all the delays of a busy hour.
    """
    values = delays.groupBy("hour", "delay").agg(F.count("*").alias("n"))
    values = values.withColumn("second", floor_div(F.col("delay"), MICROS_PER_SECOND))
    seconds = values.groupBy("hour", "second").agg(F.sum("n").alias("n"))
    seconds = seconds.withColumn("before", _running("n", "second", "hour"))
    seconds = seconds.withColumn("total", F.sum("n").over(Window.partitionBy("hour")))
    seconds = seconds.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    rank = floor_div(F.col("percent") * F.col("total") + 99, 100) - F.col("before")
    chosen = seconds.withColumn("rank", rank).where("rank between 1 and n").drop("n", "before", "total")
    inside = values.withColumn("before", _running("n", "delay", "hour", "second"))
    return (
        inside.join(chosen, ["hour", "second"])
        .where("rank > before and rank <= before + n")
        .select("hour", "percent", "delay")
    )


def _silences(arrivals: DataFrame) -> DataFrame:
    """(hour, silence): the longest wait, in microseconds, that ends in each hour.

    Waits are taken inside minutes, then between the minutes of an hour, then
    between hours.  Only the last step, one row per hour, is ordered in one task.
    """
    parts = arrivals.groupBy("arrived").agg(F.count("*").alias("n")).select(
        floor_div(F.col("arrived"), MICROS_PER_HOUR).alias("hour"),
        floor_div(F.col("arrived"), _MINUTE).alias("minute"),
        F.col("arrived").alias("first"),
        F.col("arrived").alias("last"),
        F.when(F.col("n") > 1, F.lit(0)).cast("long").alias("silence"),
    )
    for group in (["hour", "minute"], ["hour"], []):
        wait = F.col("first") - F.lag("last").over(Window.partitionBy(*group).orderBy("first"))
        parts = parts.withColumn("silence", F.greatest("silence", wait))
        if group:
            parts = parts.groupBy(*group).agg(
                F.min("first").alias("first"), F.max("last").alias("last"), F.max("silence").alias("silence")
            )
    return parts.select("hour", "silence")


def data_freshness(events: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Arrivals, late events, delays and the longest silence for every UTC hour.

    Hours run from the first arrival to the last, quiet ones included.  A delay
    is arrival minus event time; events without a time have none.
    """
    arrived = epoch_micros("kafka_timestamp")
    arrivals = events.where("kafka_timestamp is not null").select(
        arrived.alias("arrived"),
        floor_div(arrived, MICROS_PER_HOUR).alias("hour"),
        (arrived - epoch_micros("event_ts")).alias("delay"),
    )
    counts = arrivals.groupBy("hour").agg(
        F.count("*").alias("total_events"),
        F.count_if(F.col("delay") > late_after * MICROS_PER_SECOND).alias("late_events"),
    )
    ranks = _delay_ranks(arrivals.where("delay is not null"), (50, 95)).groupBy("hour").agg(
        F.max(F.when(F.col("percent") == 50, F.col("delay"))).alias("median"),
        F.max(F.when(F.col("percent") == 95, F.col("delay"))).alias("p95"),
    )
    span = arrivals.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).where("low is not null")
    hours = span.select(F.explode(F.sequence("low", "high")).alias("hour"))
    found = hours.join(counts, "hour", "left").join(ranks, "hour", "left").join(_silences(arrivals), "hour", "left")
    return found.select(
        _hour_start("hour").alias("arrival_hour"),
        F.coalesce("total_events", F.lit(0)).alias("total_events"),
        F.coalesce("late_events", F.lit(0)).alias("late_events"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_delay_seconds"),
        (F.col("p95") / MICROS_PER_SECOND).alias("p95_delay_seconds"),
        (F.col("silence") / MICROS_PER_SECOND).alias("longest_silence_seconds"),
    )


def volume_alerts(events: DataFrame, threshold: int = 3) -> DataFrame:
    """Hours in which a device's events depart strongly from the same hour of the 7 days before.

    Strongly means by more than ``threshold`` population standard deviations,
    decided on whole numbers.  Every count is sent to the seven later days that
    it is compared with, so hours without events need no rows of their own.
    The first week has nothing to be compared with and gives no alerts.
    """
    hour = floor_div(epoch_micros("kafka_timestamp"), MICROS_PER_HOUR)
    counts = events.where("kafka_timestamp is not null").groupBy("device", hour.alias("hour"))
    counts = counts.agg(F.count("*").alias("n"))
    span = counts.agg(F.min("hour").alias("low"), F.max("hour").alias("high")).first()
    exact = lambda c: c.cast("decimal(19,0)")
    days = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("day")
    later = counts.where(F.col("device").isin(*DEVICES)).select("device", "hour", "n", days)
    now = F.col("day") == 0
    compared = later.groupBy("device", (F.col("hour") + 24 * F.col("day")).alias("hour")).agg(
        F.coalesce(F.sum(F.when(now, F.col("n"))), F.lit(0)).alias("total_events"),
        F.coalesce(F.sum(F.when(~now, F.col("n"))), F.lit(0)).alias("sum"),
        F.coalesce(F.sum(F.when(~now, exact(F.col("n")) * exact(F.col("n")))), F.lit(0)).alias("squares"),
    )
    # With seven days, 7 x difference and 49 x variance are whole numbers.
    apart = exact(7 * F.col("total_events") - F.col("sum"))
    variance = F.col("squares") * 7 - exact(F.col("sum")) * exact(F.col("sum"))
    judged = compared.where(F.col("hour").between(F.lit(span.low) + _WEEK_HOURS, F.lit(span.high)))
    return judged.where(apart * apart > variance * threshold**2).select(
        "device",
        _hour_start("hour").alias("hour_start"),
        "total_events",
        (F.col("sum") / 7).alias("expected_events"),
        (F.sqrt(variance.cast("double")) / 7).alias("spread"),
        F.when(apart > 0, "high").otherwise("low").alias("direction"),
    )


# Reference SQL (DuckDB dialect, table ``play_events``).
DATA_FRESHNESS_SQL = """
WITH arrivals AS (
  SELECT epoch_us(kafka_timestamp) AS arrived, epoch_us(kafka_timestamp) // 3600000000 AS hour,
         epoch_us(kafka_timestamp) - epoch_us(event_ts) AS delay,
         epoch_us(kafka_timestamp) - lag(epoch_us(kafka_timestamp)) OVER (ORDER BY kafka_timestamp) AS wait
  FROM play_events WHERE kafka_timestamp IS NOT NULL
), hours AS (
  SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM arrivals
)
SELECT to_timestamp(hours.hour * 3600) AS arrival_hour,
       count(arrived) AS total_events,
       count(*) FILTER (delay > 10000000) AS late_events,
       quantile_disc(delay, 0.5) / 1e6 AS median_delay_seconds,
       quantile_disc(delay, 0.95) / 1e6 AS p95_delay_seconds,
       max(wait) / 1e6 AS longest_silence_seconds
FROM hours LEFT JOIN arrivals ON arrivals.hour = hours.hour
GROUP BY hours.hour
"""

VOLUME_ALERTS_SQL = """
WITH counts AS (
  SELECT device, epoch_us(kafka_timestamp) // 3600000000 AS hour, count(*) AS n
  FROM play_events WHERE kafka_timestamp IS NOT NULL GROUP BY ALL
), span AS (
  SELECT min(hour) AS low, max(hour) AS high FROM counts
), grid AS (
  SELECT device, unnest(generate_series(low, high)) AS hour
  FROM span, (SELECT unnest(['mobile', 'web', 'tv', 'desktop']) AS device)
), filled AS (
  SELECT device, hour, coalesce(n, 0)::HUGEINT AS n FROM grid LEFT JOIN counts USING (device, hour)
), judged AS (
  SELECT a.device, a.hour, a.n, sum(b.n) AS s, sum(b.n * b.n) AS q
  FROM filled a JOIN filled b
    ON a.device = b.device AND a.hour - b.hour IN (24, 48, 72, 96, 120, 144, 168)
  GROUP BY ALL HAVING count(*) = 7
)
SELECT device, to_timestamp(hour * 3600) AS hour_start, n::BIGINT AS total_events,
       s / 7 AS expected_events, sqrt(7 * q - s * s) / 7 AS spread,
       CASE WHEN 7 * n > s THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE (7 * n - s) * (7 * n - s) > 9 * (7 * q - s * s)
"""
