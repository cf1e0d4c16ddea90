"""Distributed session assignment equals a plain sequential fold."""

import datetime as dt

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from encore.operators import sessions
from encore.schema import EVENT_SCHEMA
from encore.streaming.sessions import fold_sessions

HOUR = 3_600_000_000


def brute_force(rows, length):
    """Sequential reference: per user, walk times in order and open a session
    when a time is more than ``length`` after the current start."""
    by_user = {}
    for user, t in rows:
        if user is not None and t is not None:
            by_user.setdefault(user, set()).add(t)
    out = {}
    for user, times in by_user.items():
        start, seq = None, 0
        for t in sorted(times):
            if start is None or t > start + length:
                start, seq = t, seq + 1
            out[(user, t)] = (start, seq)
    return out


def micros(value):
    return int(value.timestamp() * 1_000_000) if value.tzinfo else int(value.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sequential_fold(spark, scale):
    events = spark.read.parquet(f"{data_dir(scale)}/play_events.parquet")
    got = sessions.assign_sessions(events).select(
        "user_id", F.unix_micros("event_ts").alias("t"), F.unix_micros("session_start").alias("s"), "session_seq"
    ).collect()
    raw = events.select("user_id", F.unix_micros("event_ts").alias("t")).collect()
    want = brute_force([(r.user_id, r.t) for r in raw], 2 * HOUR)
    kept = [r for r in raw if r.user_id is not None and r.t is not None]
    assert len(got) == len(kept)
    for r in got:
        assert want[(r.user_id, r.t)] == (r.s, r.session_seq)


def test_odd_rows_and_ties(spark):
    # Made-up rows: equal times, a NULL user, a NULL time, far-apart clock errors.
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    offsets = [0, 0, 7200, 7200, 7201, 7201, 86400 * 400, -86400 * 20000]
    rows = [(f"e{i}", base + dt.timedelta(seconds=s), "u", "s", "a", "play", "web", "c") for i, s in enumerate(offsets)]
    rows += [("n1", base, None, "s", "a", "play", "web", "c"), ("n2", None, "u", "s", "a", "play", "web", "c")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sessions.assign_sessions(df).collect()
    assert len(got) == len(offsets)
    want = brute_force([("u", micros(base + dt.timedelta(seconds=s))) for s in offsets], 2 * HOUR)
    for r in got:
        assert want[("u", micros(r.event_ts))] == (micros(r.session_start), r.session_seq)


def test_long_and_short_segments_mixed(spark):
    # Made-up times: bursts, long unbroken listening, gaps of exactly two hours, and times before 1970.
    import random

    rng = random.Random(7)
    rows = [(None, 0), ("u0", None)]
    for user in range(12):
        t = rng.randrange(-20, 20) * HOUR
        for _ in range(150):
            t += rng.choice([0, 1, 5_000_000, 600_000_000, HOUR, 2 * HOUR, 2 * HOUR + 1][user % 4:])
            rows.append((f"u{user}", t))
    times = spark.createDataFrame(rows, "user_id string, t long")
    fields = [F.timestamp_micros("t").alias(c) if c == "event_ts" else F.col("user_id").alias(c) for c in EVENT_SCHEMA.names]
    got = sessions.assign_sessions(times.select(*fields)).select(
        "user_id", F.unix_micros("event_ts"), F.unix_micros("session_start"), "session_seq"
    ).collect()
    want = brute_force(rows, 2 * HOUR)
    assert len(got) == len(rows) - 2
    assert all(want[(user, t)] == (start, seq) for user, t, start, seq in got)


def test_segments_within_one_session_are_not_searched(spark):
    half = HOUR // 2
    rows = [("short", half * i) for i in range(5)] + [("long", half * i) for i in range(7)] + [("long", 40 * HOUR)]
    times = spark.createDataFrame(rows, "user_id string, _t long")
    buckets = sessions.gap_free_buckets(times, 2 * HOUR, 10_000_000)
    heads = {tuple(r) for r in sessions.segment_heads(buckets).collect()}
    assert heads == {("short", 0), ("long", 0), ("long", 40 * HOUR)}
    found = sorted(tuple(r) for r in sessions.possible_starts(times, buckets, 2 * HOUR, 10_000_000).collect())
    assert found == [("long", 0), ("long", 5 * half), ("long", 6 * half)]


def test_stream_fold_continues_carried_state():
    import numpy as np

    times = np.array([0, 3600, 7200, 7201, 14401, 14402], dtype=np.int64) * 1_000_000
    starts, seqs, start, seq = fold_sessions(times[:3], None, 0, 2 * HOUR)
    starts2, seqs2, _, _ = fold_sessions(times[3:], start, seq, 2 * HOUR)
    assert list(seqs) + list(seqs2) == [1, 1, 1, 2, 2, 3]
    assert list(starts2) == [7201_000_000, 7201_000_000, 14402_000_000]
