"""Start-anchored listening sessions on the unkeyed event stream.

Messages carry no key, so one listener's events can arrive in any order and
in any partition.  Recent events are buffered in Spark's state store
(``applyInPandasWithState``) until the watermark passes them; then each listener's
are sorted and folded into sessions with the carried state (current session start
and number), and emitted once, in append mode.  An event-time timeout flushes
a buffer when the watermark moves past it without new events.

Listeners share a fixed number of buffers, by the hash of their id.  A call per buffer
handles thousands of listeners at once, where a call per listener would spend
nearly all its time on starting.  Events wait as compressed Arrow data, since
Spark hands the whole state over with every few thousand new rows.

The watermark follows the earlier of event time and arrival, so an event dated
years ahead by a broken clock makes no later event late.  It waits itself until its
time comes.

State is two numbers per listener plus the events inside the lateness
allowance, so it is bounded by event rate times ``delay``, if each micro-batch
is: limit what a trigger reads (``maxOffsetsPerTrigger``, ``maxFilesPerTrigger``).  The fold jumps
from one session start to the next with a binary search over the sorted
times, so its cost is the number of sessions, not of events.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.calendar import epoch_micros
from encore.operators.sessions import interval_micros
from encore.schema import EVENT_FIELDS

_CARRIED = ("event_id", "song_id", "artist_id", "action", "device", "location")

# Fixed for the life of a checkpoint: a listener's buffer is found by it.
BUFFERS = 512

STATE_SCHEMA = "sessions binary, waiting binary"
_SESSIONS = pa.schema([("user_id", pa.string()), ("start", pa.int64()), ("seq", pa.int32())])
_WAITING = pa.schema([("user_id", pa.string()), ("_t", pa.int64()), *[(c, pa.string()) for c in _CARRIED]])

OUTPUT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("_t", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in _CARRIED]
    + [T.StructField("_start", T.LongType()), T.StructField("session_seq", T.IntegerType())]
)


def fold_sessions(times: np.ndarray, start, seq: int, length: int):
    """Session start and number for each of the sorted ``times``, continuing from
    the carried ``start`` and ``seq``; returns (starts, seqs, start, seq)."""
    n = len(times)
    starts = np.empty(n, dtype=np.int64)
    seqs = np.empty(n, dtype=np.int32)
    i = 0
    while i < n:
        if start is None or times[i] > start + length:
            start, seq = int(times[i]), seq + 1
        j = int(np.searchsorted(times, start + length, side="right"))
        j = max(j, i + 1)
        starts[i:j], seqs[i:j] = start, seq
        i = j
    return starts, seqs, start, seq


def _pack(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _fold_listeners(ready: pd.DataFrame, sessions: dict, length: int) -> pd.DataFrame:
    """``ready`` by listener and time, with session starts and numbers; updates ``sessions``,
    each listener's current start and number."""
    codes, users = pd.factorize(ready["user_id"])
    order = np.lexsort((ready["_t"].to_numpy(), codes))
    out = ready.iloc[order]
    times = out["_t"].to_numpy(np.int64)
    ends = np.cumsum(np.bincount(codes, minlength=len(users)))
    starts, seqs = np.empty(len(out), dtype=np.int64), np.empty(len(out), dtype=np.int32)
    begin = 0
    for user, end in zip(users, ends):
        start, seq = sessions.get(user, (None, 0))
        starts[begin:end], seqs[begin:end], *current = fold_sessions(times[begin:end], start, seq, length)
        sessions[user] = tuple(current)
        begin = end
    return out.assign(_start=starts, session_seq=seqs)


def _session_fold(length: int):
    def run(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        packed_sessions, parts = None, []
        if state.exists:
            packed_sessions, waiting = state.get
            parts.append(_unpack(waiting))
        for pdf in batches:
            parts.append(pa.Table.from_pandas(pdf[_WAITING.names], _WAITING, preserve_index=False))
        pending = pa.concat_tables(parts) if parts else _WAITING.empty_table()
        times = pending["_t"].to_numpy()
        due = times <= state.getCurrentWatermarkMs() * 1000
        if due.any():
            sessions = {}
            if packed_sessions is not None:
                users, starts, seqs = (c.to_pylist() for c in _unpack(packed_sessions).columns)
                sessions = dict(zip(users, zip(starts, seqs)))
            ready = pending.filter(pa.array(due)).to_pandas()
            yield _fold_listeners(ready, sessions, length)[[f.name for f in OUTPUT_SCHEMA.fields]]
            starts, seqs = zip(*sessions.values())
            packed_sessions = _pack(pa.table([list(sessions), starts, seqs], schema=_SESSIONS))
            pending, times = pending.filter(pa.array(~due)), times[~due]
        state.update((packed_sessions, _pack(pending)))
        if len(times):
            # Wake as soon as the watermark passes the earliest waiting event.
            state.setTimeoutTimestamp(int(times.min() // 1000) + 1)

    return run


def streaming_sessions(events: DataFrame, max_length="2 hours", delay: str = "10 minutes") -> DataFrame:
    """Events with a user and a time, with ``session_start`` and ``session_seq``,
    emitted once the watermark (``delay`` behind the latest time) passes them."""
    # Ship the fold's code with the task, so Python workers need not have
    # this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    length = interval_micros(max_length)
    keyed = (
        events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .withColumn("_seen", F.least("event_ts", "kafka_timestamp"))
        .withWatermark("_seen", delay)
        .select(
            F.pmod(F.xxhash64("user_id"), F.lit(BUFFERS)).alias("_buffer"),
            "user_id", "_seen", epoch_micros("event_ts").alias("_t"), *_CARRIED,
        )
    )
    folded = keyed.groupBy("_buffer").applyInPandasWithState(
        _session_fold(length),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return folded.select(
        "event_id",
        F.timestamp_micros("_t").alias("event_ts"),
        *[c for c in EVENT_FIELDS if c not in ("event_id", "event_ts")],
        F.timestamp_micros("_start").alias("session_start"),
        "session_seq",
    )
