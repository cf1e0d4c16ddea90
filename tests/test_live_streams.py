"""Streams that run in steps: live rows, late contributions, progress and versions."""

import os
import random

from pyspark.sql import functions as F

from compare import data_dir, rows_of_spark
from encore.operators import live as live_ops
from encore.operators import sessions
from encore.plans import streams
from encore.sources.messages import decode_event_messages, message_events
from encore.streaming import lateness, live
from encore.streaming.job import StreamPaths
from encore.streaming.progress import ProgressLog
from encore.streaming.sessions import BUFFERS, streaming_sessions
from encore.streaming.sinks import latest_version, write_version
from encore.streaming.source import read_message_stream, stored_topic_stream

DRAIN = {"availableNow": True}


def add_messages(spark, folder, step, rows):
    """One file of made-up messages, (seconds of event time, action, seconds of arrival) each."""
    data = [
        (f'{{"event_id": "e{k}", "event_ts": {t}, "user_id": "user_{k % 3}", "song_id": "song_{k % 5}", "action": "{a}"}}', float(at), k)
        for k, (t, a, at) in enumerate(rows)
    ]
    frame = spark.createDataFrame(data, "value string, at double, offset long")
    frame.selectExpr(
        "cast(null as binary) as key", "cast(value as binary) as value", "'events' as topic", "0 as partition", "offset",
        "timestamp_micros(cast(at * 1e6 as long)) as timestamp", "0 as timestampType",
    ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/step_{step:03d}")


def topic(spark, folder, files=1):
    return read_message_stream(spark, f"{folder}/step_*", glob="*.parquet", max_files_per_trigger=files)


def test_rows_change_with_every_batch_and_use_arrival_times(spark, scratch):
    folder, paths = f"{scratch}/topic", StreamPaths(f"{scratch}/live")
    start = 1709600000
    # A clock error of 54 years must not stretch the rate's span.
    add_messages(spark, folder, 0, [(start, "play", start), (0, "play", start + 4)])
    seen = []
    for step in (1, 2):
        for q in streams.start_figure(
            spark, "", paths, "monitor", live.monitor_from_summary, source=lambda: topic(spark, folder)
        ):
            q.awaitTermination()
            assert q.exception() is None
        row = latest_version(spark, paths.table("monitor")).collect()
        seen += [(r.total_events, r.events_per_second, r.unique_users) for r in row]
        add_messages(spark, folder, step, [(start + 5, "skip", start + 8), (start, "play", start + 8), (start, "play", start + 8)])
    assert seen == [(2, 0.5, 2), (5, 0.63, 3)]


def test_figures_are_refreshed_inside_each_micro_batch(spark, scratch):
    folder, paths = f"{scratch}/topic", StreamPaths(f"{scratch}/live")
    for step in range(3):
        add_messages(spark, folder, step, [(1709600000 + step, "play", 1709600000 + step)] * (step + 1))
    totals = []

    def derive(summary):
        figure = live.overview_from_summary(summary)
        totals.append(figure.first().total_events)
        return figure

    for q in streams.start_figure(spark, "", paths, "overview", derive, source=lambda: topic(spark, folder)):
        q.awaitTermination()
    assert {1, 3, 6} <= set(totals)
    assert latest_version(spark, paths.table("overview")).first().total_events == 6


def test_versions_take_a_constant_number_of_folders(spark, scratch):
    for version in range(9):
        write_version(spark.range(version), f"{scratch}/t", version)
    assert latest_version(spark, f"{scratch}/t").count() == 8
    assert len([f for f in os.listdir(f"{scratch}/t") if f.startswith("slot=")]) == 4


def test_late_contributions_are_counted_one_by_one(spark):
    events = spark.createDataFrame([(5.0, "play")] * 50 + [(100.0, "skip"), (None, "play")], "t double, action string")
    events = events.selectExpr("timestamp_micros(cast(t * 1e6 as long)) as event_ts", "action")
    found = {r.query: r for r in lateness.late_contributions(events, 60_000_000).collect()}
    counts = found["windowed_action_counts"]
    assert (counts.input_rows, counts.late_rows, counts.contributions, counts.late_contributions) == (51, 50, 153, 150)
    assert found["windowed_song_plays"].late_contributions == 50
    assert lateness.late_contributions(events, None).agg(F.sum("late_contributions")).first()[0] == 0


def test_every_progress_update_is_kept(spark, scratch):
    add_messages(spark, f"{scratch}/topic", 0, [(1709600000, "play", 1709600000)])
    one = spark.read.parquet(f"{scratch}/topic/step_000")
    one.withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(149)))).repartitionByRange(150, "offset").write.parquet(
        f"{scratch}/many/step_0"
    )
    with ProgressLog(spark, f"{scratch}/progress", most_held=40) as log:
        q = topic(spark, f"{scratch}/many").writeStream.format("noop").queryName("many").option(
            "checkpointLocation", f"{scratch}/checkpoint"
        ).trigger(**DRAIN).start()
        q.awaitTermination()
        log.wait_for([q])
    assert len(q.recentProgress) <= 100
    found = log.table().where("input_rows > 0")
    assert found.count() == found.select("batch_id").distinct().count() >= 145 and found.agg(F.sum("input_rows")).first()[0] == 150


def test_stream_reports(spark, scratch):
    base = data_dir("sf0.001")
    messages = spark.read.parquet(f"{base}/event_messages.parquet")
    drops = streams.late_event_drops(spark, base, root=f"{scratch}/drops", slices=3)
    timed = decode_event_messages(messages).where("event_ts is not null").count()
    sums = {r.query: r for r in drops.groupBy("query").agg(F.sum("input_rows").alias("n"), F.sum("late_contributions").alias("late")).collect()}
    assert len(sums) == 3 and sums["windowed_user_activity"].n == timed and sums["windowed_user_activity"].late > 0
    speed = streams.stream_throughput(spark, base, root=f"{scratch}/speed", slices=3)
    assert speed.agg(F.sum("input_rows")).first()[0] == messages.count()
    job = {r["query"]: r.input_rows for r in streams.streaming_metrics_job(spark, base, root=f"{scratch}/job").collect()}
    assert len(job) == 4 and set(job.values()) == {messages.count()}
    snapshot = streams.dashboard_snapshot(spark, base, root=f"{scratch}/dashboard").first()
    assert snapshot.total_events == live_ops.overview(message_events(messages)).first().total_events


def test_stream_sessions_survive_a_broken_clock(spark, scratch):
    start, folder = 1709600000, f"{scratch}/topic"
    for step in range(6):
        times = [start + 1500 * step + 37 * k for k in range(20)]
        broken = [(1956528000, "play", times[0])] if step == 1 else []  # dated 2032
        add_messages(spark, folder, step, [(t, "play", t) for t in times] + broken)
    found = streams.streaming_sessions(spark, "", root=scratch, source=lambda: topic(spark, folder))
    everything = message_events(spark.read.parquet(f"{folder}/step_*"))
    last = start + 1500 * 5 + 37 * 19 - 600
    due = rows_of_spark(sessions.assign_sessions(everything).where(F.unix_seconds("event_ts") <= last))
    assert len(due) > 90 and rows_of_spark(found) == due


def test_stream_sessions_share_buffers_and_keep_rows_of_overlapping_files(spark, scratch):
    start = 1709600000
    messages = spark.range(6000).selectExpr(
        "cast(null as binary) as key",
        f"""cast(concat('{{"event_id": "e', id, '", "event_ts": ', {start} + 10 * id, ', "user_id": "user_', id % 1500, '"}}') as binary) as value""",
        "'events' as topic", "0 as partition", "id as offset", f"timestamp_seconds({start} + 10 * id) as timestamp", "0 as timestampType",
    )
    messages.repartition(4).write.parquet(f"{scratch}/event_messages.parquet")  # each file covers the whole time
    found = streams.streaming_sessions(spark, scratch, root=f"{scratch}/run", files=2)
    due = sessions.assign_sessions(message_events(messages)).where(F.unix_seconds("event_ts") <= start + 59990 - 600)
    assert rows_of_spark(found) == rows_of_spark(due)

    folded = streaming_sessions(message_events(stored_topic_stream(spark, scratch)))
    query = folded.writeStream.format("memory").queryName("shared_buffers").trigger(**DRAIN).start()
    query.awaitTermination()
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= BUFFERS < 1500
