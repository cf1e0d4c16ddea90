"""Streaming jobs: equal to their batch forms, restartable, idempotent, and
dropping late data only from closed windows."""

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from compare import data_dir, rows_of_spark
from pyspark.sql import functions as F

from encore.operators import live as live_ops
from encore.operators import sessions
from encore.plans import streams
from encore.sources.messages import decode_event_messages, message_events
from encore.streaming import live
from encore.streaming.source import read_message_stream

DRAIN = {"availableNow": True}
UTC = dt.timezone.utc


def small_base():
    return data_dir("sf0.001")


def test_landing_equals_decode(spark, scratch):
    base = small_base()
    got = streams.raw_event_landing(spark, base, root=scratch)
    want = decode_event_messages(spark.read.parquet(f"{base}/event_messages.parquet")).drop("is_corrupt")
    assert rows_of_spark(got) == rows_of_spark(want)


def _write_messages(path, table):
    pq.write_table(table, path)


def _event_payload(ts, action="play"):
    body = {"event_id": ts, "event_ts": ts, "user_id": "user_1", "song_id": "song_1",
            "artist_id": "artist_1", "action": action, "device": "web", "location": "x"}
    return json.dumps(body).encode()


def test_live_streams_equal_batch_figures(spark, scratch):
    base = small_base()
    ev = message_events(spark.read.parquet(f"{base}/event_messages.parquet"))
    got = streams.live_overview_stream(spark, base, root=os.path.join(scratch, "o"))
    assert rows_of_spark(got) == rows_of_spark(live_ops.overview(ev))
    got = streams.live_song_leaderboard_stream(spark, base, root=os.path.join(scratch, "l"))
    assert rows_of_spark(got) == rows_of_spark(live_ops.song_leaderboard(ev, 10))
    got = streams.live_recent_events_stream(spark, base, root=os.path.join(scratch, "r"))
    assert rows_of_spark(got) == rows_of_spark(live_ops.recent_events(ev, 10))
    approx = streams.approx_live_overview(spark, base, root=os.path.join(scratch, "a")).first()
    exact = live_ops.overview(ev).first()
    assert approx.total_events == exact.total_events
    for f in ("unique_users", "unique_songs", "unique_songs_played"):
        assert abs(approx[f] - exact[f]) <= 0.05 * exact[f]
    snap = streams.monitor_metrics_snapshot(spark, base, root=os.path.join(scratch, "m")).first()
    assert snap.total_events == exact.total_events and snap.unique_users == exact.unique_users
    top = live_ops.user_leaderboard(ev.filter(F.col("user_id").isNotNull()), 5).collect()
    assert [(u.user_id, u.total_events) for u in snap.top_users] == [(r.user_id, r.total_events) for r in top]


def test_summary_figures_on_a_table(spark):
    ev = message_events(spark.read.parquet(f"{data_dir('odd')}/event_messages.parquet"))
    s = live.summary_of(ev)
    assert rows_of_spark(live.overview_from_summary(s)) == rows_of_spark(live_ops.overview(ev))
    assert rows_of_spark(live.song_leaderboard_from_summary(s, 10)) == rows_of_spark(live_ops.song_leaderboard(ev, 10))


def test_summary_merges_batches_exactly(spark):
    ev = message_events(spark.read.parquet(f"{data_dir('odd')}/event_messages.parquet"))
    counts, tallied, seen = None, None, None
    for p in (0, 1, 2):
        part = ev.filter(F.col("partition") == p)
        before = seen
        seen = part if seen is None else seen.unionByName(part)
        # What a trigger hands over: keys never seen before, and the running
        # totals of the keys this part touched.
        fresh = live.new_keys(part)
        if before is not None:
            fresh = fresh.join(live.new_keys(before), ["kind", "value"], "left_anti")
        touched = live.tally(part).select("kind", "value")
        changed = live.tally(seen).join(touched, ["kind", "value"], "left_semi")
        counts = live.add_new_keys(counts, fresh)
        tallied = live.merge_tally(tallied, changed)
        # The summaries are a few rows; rebuilding them from their rows keeps
        # each step's plan small, as the versioned tables of a stream do.
        counts = spark.createDataFrame(counts.collect(), counts.schema)
        tallied = spark.createDataFrame(tallied.collect(), tallied.schema)
    merged = counts.unionByName(tallied)
    assert rows_of_spark(live.overview_from_summary(merged)) == rows_of_spark(live_ops.overview(ev))
    whole = live.monitor_from_summary(live.summary_of(ev))
    assert rows_of_spark(live.monitor_from_summary(merged)) == rows_of_spark(whole)


def test_stream_sessions_match_batch_for_released_events(spark, scratch):
    base = small_base()
    ev = message_events(spark.read.parquet(f"{base}/event_messages.parquet"))
    got = streams.streaming_sessions(spark, base, root=scratch)
    released = rows_of_spark(got)
    want = set(rows_of_spark(sessions.assign_sessions(ev)))
    assert released and all(r in want for r in released)


def test_live_summary_resumes_from_its_checkpoints(spark, scratch):
    from encore.streaming.job import StreamPaths

    base = small_base()
    source = pq.read_table(f"{base}/event_messages.parquet")
    folder = os.path.join(scratch, "topic")
    os.makedirs(folder)
    half = source.num_rows // 2
    _write_messages(os.path.join(folder, "part-0.parquet"), source.slice(0, half))
    paths = StreamPaths(os.path.join(scratch, "live"))

    def messages():
        return read_message_stream(spark, folder, glob="*.parquet")

    for q in streams.start_summary(spark, base, paths, source=messages):
        q.awaitTermination()
    time.sleep(1.1)
    _write_messages(os.path.join(folder, "part-1.parquet"), source.slice(half))
    for q in streams.start_summary(spark, base, paths, source=messages):
        q.awaitTermination()
    summary = streams.read_summary(spark, base, paths)
    ev = message_events(spark.read.parquet(f"{base}/event_messages.parquet"))
    assert rows_of_spark(live.overview_from_summary(summary)) == rows_of_spark(live_ops.overview(ev))
    assert rows_of_spark(live.song_leaderboard_from_summary(summary, 10)) == rows_of_spark(
        live_ops.song_leaderboard(ev, 10)
    )


def test_streams_read_a_topic_of_many_files(spark, scratch):
    base = data_dir("sf0.001")
    topic = spark.read.parquet(f"{base}/event_messages.parquet")
    topic.repartition(3).write.parquet(f"{scratch}/event_messages.parquet")
    one = streams.live_overview_stream(spark, base).collect()
    assert one[0][0] > 0 and streams.live_overview_stream(spark, scratch).collect() == one
    assert streams.live_song_leaderboard_stream(spark, scratch, k=20).count() == 20


def test_streaming_sessions_release_all_that_the_watermark_passed(spark):
    base = data_dir("sf0.001")
    released = streams.streaming_sessions(spark, base).select("event_id", "user_id", "event_ts").collect()
    last = max(r.event_ts for r in released)
    events = message_events(spark.read.parquet(f"{base}/event_messages.parquet"))
    due = events.where(F.col("user_id").isNotNull() & (F.col("event_ts") <= F.lit(last))).count()
    assert len(released) == due
