"""Streaming jobs over the event topic, run until the available messages are
drained.

Each function streams the stored topic of ``base_dir`` (in production, the
Kafka topic; see :mod:`encore.streaming.source`) with an ``availableNow``
trigger, so it processes everything available, commits and stops; run again
on the same ``root`` it resumes from its checkpoint.  It then returns the
table the stream maintains.  Tables and checkpoints live under ``root``, by
default a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.calendar import hms_text
from encore.operators import live as live_sql
from encore.operators import marts as mart_sql
from encore.operators.live import RECENT_COLUMNS
from encore.operators.marts import song_daily_metrics, stage_events
from encore.session import run_dir
from encore.sources.tables import read_event_messages
from encore.sources.messages import (
    DECODE_EVENT_MESSAGES_SQL,
    MESSAGE_EVENTS_SQL,
    decode_event_messages,
    message_events,
)
from encore.streaming import live
from encore.streaming.job import StreamPaths, start_streams
from encore.streaming.lateness import read_late_counts, start_late_counts
from encore.streaming.landing import start_landing
from encore.streaming.sessions import streaming_sessions as sessionize
from encore.streaming.progress import ProgressLog
from encore.streaming.sinks import (
    LiveTable,
    latest_per_key,
    latest_version,
    read_if_present,
    version_before,
    write_version,
)
from encore.streaming.source import replay_stream, stored_topic_stream, write_replay_slices
from encore.streaming.upsert import start_song_daily_upsert
from encore.streaming.windowed import WINDOWED, start_windowed, windowed_aggregate

DRAIN = {"availableNow": True}
SESSION_FILES = 64  # topic files that a micro-batch of the session stream reads at most


def _drain(*queries: StreamingQuery) -> None:
    """Waits for every query to finish; if one fails, stops the rest and raises."""
    try:
        for q in queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def _root(spark: SparkSession, name: str, root: str | None) -> StreamPaths:
    return StreamPaths(root or run_dir(spark, name))


def raw_event_landing(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Lands every message, decoded, in the raw table; returns the table."""
    paths = _root(spark, "raw_event_landing", root)
    q = start_landing(
        stored_topic_stream(spark, base_dir), paths.table("raw_events"),
        paths.checkpoint("raw_events"), DRAIN,
    )
    _drain(q)
    return spark.read.parquet(paths.table("raw_events"))


def _windowed(name: str) -> Callable[..., DataFrame]:
    def run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
        paths = _root(spark, name, root)
        decoded = decode_event_messages(stored_topic_stream(spark, base_dir))
        _drain(start_windowed(decoded, name, paths.table(name), paths.checkpoint(name), DRAIN))
        keys = list(WINDOWED[name][3])
        shape = windowed_aggregate(decode_event_messages(read_event_messages(spark, base_dir)), name)
        log = read_if_present(spark, paths.table(name))
        if log is None:
            return shape.limit(0)
        return latest_per_key(log, keys).select(*shape.columns)

    run.__name__ = name
    run.__doc__ = f"Runs the {name.replace('_', ' ')} stream and returns the last row per key."
    return run


windowed_action_counts = _windowed("windowed_action_counts")
windowed_song_plays = _windowed("windowed_song_plays")
windowed_user_activity = _windowed("windowed_user_activity")


def _versioned(
    spark: SparkSession, name: str, root: str | None, stream: DataFrame, mode: str,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Runs ``stream`` and writes ``derive(batch)`` under each batch id; returns
    the newest version."""
    paths = _root(spark, name, root)
    table = paths.table(name)
    q = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(lambda batch, batch_id: write_version(derive(batch), table, batch_id))
        .option("checkpointLocation", paths.checkpoint(name))
        .trigger(**DRAIN)
        .start()
    )
    _drain(q)
    return latest_version(spark, table)


def _empty_like(spark: SparkSession, base_dir: str, derive) -> DataFrame:
    events = message_events(read_event_messages(spark, base_dir)).limit(0)
    return derive(events)


def _summary_versions(
    table: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    publish: Callable[[SparkSession], None] | None = None,
):
    """``foreachBatch`` function: new version = merge(version before this batch, batch).

    ``publish`` then refreshes the figures that are derived from the summary.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = version_before(batch.sparkSession, table, batch_id)
        write_version(merge(previous, batch), table, batch_id)
        if publish:
            publish(batch.sparkSession)

    return apply


def start_summary(
    spark: SparkSession,
    base_dir: str,
    paths: StreamPaths,
    trigger: dict | None = None,
    source: Callable[[], DataFrame] | None = None,
    top: int = 10,
    publish: Callable[[SparkSession], None] | None = None,
) -> list[StreamingQuery]:
    """Starts the two queries that keep the live summary: new keys and the tally.

    ``source`` makes the message stream (default: the stored topic of
    ``base_dir``); each query reads its own copy of it.  ``top`` is the length of
    the longest leaderboard that the summary must serve; one more candidate is
    kept, as a leaderboard may leave out the NULL key.  ``publish`` runs after
    every micro-batch of either query.
    """
    trigger = trigger or DRAIN
    source = source or (lambda: stored_topic_stream(spark, base_dir))
    keys = (
        live.new_keys(message_events(source()))
        .writeStream.queryName("live_new_keys")
        .outputMode("append")
        .foreachBatch(_summary_versions(paths.table("distinct_counts"), live.add_new_keys, publish))
        .option("checkpointLocation", paths.checkpoint("distinct_counts"))
        .trigger(**trigger)
        .start()
    )
    counts = (
        live.tally(message_events(source()))
        .writeStream.queryName("live_tally")
        .outputMode("update")
        .foreachBatch(_summary_versions(paths.table("tally_summary"), partial(live.merge_tally, k=top + 1), publish))
        .option("checkpointLocation", paths.checkpoint("tally_summary"))
        .trigger(**trigger)
        .start()
    )
    return [keys, counts]


def read_summary(spark: SparkSession, base_dir: str, paths: StreamPaths) -> DataFrame:
    """The current live summary: newest distinct counts and newest tally summary."""
    parts = [latest_version(spark, paths.table(t)) for t in ("distinct_counts", "tally_summary")]
    parts = [p for p in parts if p is not None]
    if not parts:
        return _empty_like(spark, base_dir, live.summary_of)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def start_figure(
    spark: SparkSession,
    base_dir: str,
    paths: StreamPaths,
    name: str,
    derive: Callable[[DataFrame], DataFrame],
    trigger: dict | None = None,
    source: Callable[[], DataFrame] | None = None,
    top: int = 10,
) -> list[StreamingQuery]:
    """Starts the live summary and refreshes the table ``name`` from it after every micro-batch."""
    table = LiveTable(paths.table(name))

    def publish(session: SparkSession) -> None:
        table.refresh(session, lambda: derive(read_summary(session, base_dir, paths)))

    return start_summary(spark, base_dir, paths, trigger, source, top, publish)


def _summary_figure(name: str, derive: Callable[[DataFrame], DataFrame], top: int = 10):
    def run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
        paths = _root(spark, name, root)
        _drain(*start_figure(spark, base_dir, paths, name, derive, top=top))
        figure = latest_version(spark, paths.table(name))
        return derive(read_summary(spark, base_dir, paths)) if figure is None else figure

    run.__name__ = name
    return run


live_overview_stream = _summary_figure("live_overview_stream", live.overview_from_summary)
live_overview_stream.__doc__ = "Headline totals kept current from the stream's live summary."

monitor_metrics_snapshot = _summary_figure("monitor_metrics_snapshot", live.monitor_from_summary)
monitor_metrics_snapshot.__doc__ = "The monitor's running metrics in one row, from the live summary."


def live_song_leaderboard_stream(
    spark: SparkSession, base_dir: str, root: str | None = None, k: int = 10
) -> DataFrame:
    """Top songs by plays, from the live summary's top candidates."""
    return _summary_figure(
        "live_song_leaderboard_stream", lambda s: live.song_leaderboard_from_summary(s, k), top=k
    )(spark, base_dir, root)


def approx_live_overview(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Headline totals with bounded-memory distinct-count sketches."""
    events = message_events(stored_topic_stream(spark, base_dir))
    result = _versioned(
        spark, "approx_live_overview", root, live.approx_overview(events), "complete", lambda b: b
    )
    return result if result is not None else _empty_like(spark, base_dir, live.approx_overview)


def _recent_merger(table: str, n: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = version_before(spark, table, batch_id)
        merged = live.merge_recent(kept, batch.select("event_ts", "event_id", *RECENT_COLUMNS), n)
        write_version(merged, table, batch_id)

    return merge


def _start_recent(spark, messages: DataFrame, paths: StreamPaths, n: int) -> StreamingQuery:
    events = message_events(messages)
    return (
        events.writeStream.queryName("live_recent_events")
        .foreachBatch(_recent_merger(paths.table("recent_events"), n))
        .option("checkpointLocation", paths.checkpoint("recent_events"))
        .trigger(**DRAIN)
        .start()
    )


def _format_recent(kept: DataFrame) -> DataFrame:
    ordered = kept.orderBy(F.col("event_ts").desc(), F.col("event_id").desc_nulls_last())
    return ordered.select(hms_text("event_ts").alias("time"), *RECENT_COLUMNS)


def live_recent_events_stream(
    spark: SparkSession, base_dir: str, root: str | None = None, n: int = 10
) -> DataFrame:
    """The latest events, merged batch by batch into a kept list of ``n`` rows."""
    paths = _root(spark, "live_recent_events", root)
    _drain(_start_recent(spark, stored_topic_stream(spark, base_dir), paths, n))
    kept = latest_version(spark, paths.table("recent_events"))
    if kept is None:
        return _empty_like(spark, base_dir, lambda e: _format_recent(e.select("event_ts", "event_id", *RECENT_COLUMNS)))
    return _format_recent(kept)


def dashboard_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The dashboard's figures from the live summary and the recent-events list."""
    paths = _root(spark, "dashboard", root)
    queries = start_summary(spark, base_dir, paths)
    queries.append(_start_recent(spark, stored_topic_stream(spark, base_dir), paths, 10))
    _drain(*queries)
    recent = latest_version(spark, paths.table("recent_events"))
    if recent is None:
        empty = message_events(read_event_messages(spark, base_dir)).limit(0)
        recent = empty.select("event_ts", "event_id", *RECENT_COLUMNS)
    snapshot = live.dashboard_from_summary(read_summary(spark, base_dir, paths), recent)
    snapshot.write.mode("overwrite").parquet(paths.table("snapshot"))
    return spark.read.parquet(paths.table("snapshot"))


def _with_progress(spark: SparkSession, paths: StreamPaths, start: Callable[[], list[StreamingQuery]]) -> DataFrame:
    """Drains the queries that ``start`` starts; returns all of their progress updates."""
    with ProgressLog(spark, paths.table("progress")) as log:
        queries = start()
        _drain(*queries)
        log.wait_for(queries)
    return log.table()


def _replayed(spark: SparkSession, base_dir: str, paths: StreamPaths, slices: int) -> DataFrame:
    slices_dir = paths.table("replay")
    write_replay_slices(read_event_messages(spark, base_dir), slices_dir, slices)
    return replay_stream(spark, slices_dir)


def late_event_drops(
    spark: SparkSession, base_dir: str, root: str | None = None, slices: int = 8
) -> DataFrame:
    """Replays the topic in arrival order and reports, per windowed aggregate and
    micro-batch, how many event contributions come too late for their window."""
    paths = _root(spark, "late_event_drops", root)
    decoded = decode_event_messages(_replayed(spark, base_dir, paths, slices))
    report = paths.table("late_contributions")
    _drain(start_late_counts(decoded, report, paths.table("watermarks"), paths.checkpoint("late"), DRAIN))
    return read_late_counts(spark, report)


def stream_throughput(
    spark: SparkSession, base_dir: str, root: str | None = None, slices: int = 8
) -> DataFrame:
    """Replays the topic through the raw landing and reports processed events per
    wall-clock second for each micro-batch."""
    paths = _root(spark, "stream_throughput", root)
    messages = _replayed(spark, base_dir, paths, slices)
    progress = _with_progress(
        spark, paths,
        lambda: [start_landing(messages, paths.table("raw_events"), paths.checkpoint("raw_events"), DRAIN)],
    )
    return progress.drop("rows_dropped_by_watermark")


def streaming_metrics_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Runs the three windowed aggregates and the landing together; returns one
    row per query with its batches, input rows and landed rows."""
    paths = _root(spark, "streaming_metrics_job", root)
    messages = stored_topic_stream(spark, base_dir)
    progress = _with_progress(spark, paths, lambda: start_streams(messages, paths, available_now=True))
    summary = progress.groupBy("query").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        F.sum("rows_dropped_by_watermark").alias("rows_dropped_by_watermark"),
    )
    return summary


def _in_arrival_order(spark: SparkSession, base_dir: str, paths: StreamPaths, files: int) -> DataFrame:
    """The stored topic as a stream with at most ``files`` files per micro-batch.

    Files of a stored topic may cover the same time.  If it has more than one micro-batch
    reads, it is first laid out in arrival order, as the watermark would pass all that the
    later files hold.  A run that resumes reads the same layout.
    """
    messages = read_event_messages(spark, base_dir)
    steps = -(-len(messages.inputFiles()) // files)
    if steps <= 1:
        return stored_topic_stream(spark, base_dir, files)
    slices = paths.table("replay")
    if read_if_present(spark, f"{slices}/slice_{steps - 1:05d}") is None:
        write_replay_slices(messages, slices, steps, files)
    return replay_stream(spark, slices, files)


def streaming_sessions(
    spark: SparkSession,
    base_dir: str,
    root: str | None = None,
    delay: str = "10 minutes",
    source: Callable[[], DataFrame] | None = None,
    files: int = SESSION_FILES,
) -> DataFrame:
    """Assigns sessions on the stream, buffering each user's events until the watermark passes.

    ``source`` makes the message stream (default: the stored topic of ``base_dir``,
    at most ``files`` files per micro-batch).
    """
    paths = _root(spark, "streaming_sessions", root)
    events = message_events(source() if source else _in_arrival_order(spark, base_dir, paths, files))
    q = (
        sessionize(events, delay=delay).writeStream.queryName("streaming_sessions")
        .format("parquet")
        .option("path", paths.table("sessions"))
        .option("checkpointLocation", paths.checkpoint("sessions"))
        .outputMode("append")
        .trigger(**DRAIN)
        .start()
    )
    _drain(q)
    return spark.read.parquet(paths.table("sessions"))


def live_song_daily_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Keeps the song-day mart current from the stream; returns the mart."""
    paths = _root(spark, "live_song_daily_upsert", root)
    mart = paths.table("song_daily_metrics")
    q = start_song_daily_upsert(
        stored_topic_stream(spark, base_dir), paths.table("song_daily_tallies"), mart,
        paths.checkpoint("upsert"), DRAIN,
    )
    _drain(q)
    columns = song_daily_metrics(
        stage_events(decode_event_messages(read_event_messages(spark, base_dir)))
    ).columns
    return spark.read.parquet(mart).select(*columns)


def _over_messages(sql: str) -> str:
    """Rebases reference SQL over ``play_events`` onto the topic's events."""
    return sql.replace("FROM play_events", f"FROM ({MESSAGE_EVENTS_SQL}) AS play_events")


def _over_decoded(sql: str) -> str:
    """Rebases reference SQL over ``play_events`` onto every decoded message."""
    return sql.replace("FROM play_events", f"FROM ({DECODE_EVENT_MESSAGES_SQL}) AS play_events")


# Reference SQL (DuckDB dialect, table ``event_messages``) for the drained
# streams whose result does not depend on micro-batch boundaries.
LIVE_OVERVIEW_STREAM_SQL = _over_messages(live_sql.OVERVIEW_TOTALS_SQL)
LIVE_SONG_LEADERBOARD_STREAM_SQL = _over_messages(live_sql.SONG_LEADERBOARD_SQL.replace("LIMIT 5", "LIMIT 10"))
LIVE_RECENT_EVENTS_STREAM_SQL = _over_messages(live_sql.RECENT_EVENTS_SQL)
LIVE_SONG_DAILY_UPSERT_SQL = _over_decoded(mart_sql.SONG_DAILY_METRICS_SQL)
