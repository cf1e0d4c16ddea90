"""Listening sessions anchored at their first event.

A listener's first event opens a session.  Each later event joins the
current session unless it is strictly more than ``max_length`` after that
session's *start*, in which case it opens the next one.  Gaps of inactivity
do not matter, so this is not Spark's ``session_window`` (events at 0, 1 h,
2 h, 2 h 1 s, 4 h 1 s and 4 h 2 s give three sessions, not one).

Each boundary depends on the previous one, which looks inherently
sequential.  The job stays distributed, and never needs one listener's rows
in one task, by working on event times:

1. A time more than ``max_length`` after the user's previous time certainly
   opens a session (a *head*) and a gap-free segment.  Heads are found in a
   table of (user, time bucket) pairs.  A segment no longer than
   ``max_length`` is one session, so only longer ones need the next step.
2. ``next(t)`` is the first time strictly more than ``max_length`` after t.
   It is found with a window inside (user, time bucket) partitions plus a
   per-user table of bucket minima; buckets are a few seconds wide, so a
   heavy listener is spread over many small windows.  Session starts are the
   chain ``first, next(first), next(next(first))``.  Every chain passes
   through each head, so chains are followed only inside segments, from every
   head at once.  They are followed by pointer doubling: ``next`` composed
   with itself gives 2-, 4-, 8-step jumps (one self-join each, lineage cut
   with ``checkpoint()``), and the chains are rebuilt from the heads with those
   jumps.  The number of rounds is the logarithm of the most sessions in one
   segment, and each round only carries times that still have a successor.
3. Starts are more than ``max_length`` apart, so a ``max_length`` bucket
   holds at most one.  An event's start is the start in its own bucket if
   that is not later than the event, else the start in the previous bucket:
   an equi-join on (user, bucket) with a small start table, whose skewed
   keys adaptive execution splits.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_micros
from encore.functions.measures import half_up_decimal
from encore.schema import ENDING_ACTIONS, EVENT_FIELDS
from encore.session import ensure_checkpoint_dir

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def interval_micros(length) -> int:
    """``'2 hours'``, a ``timedelta`` or seconds as a number, in microseconds."""
    if isinstance(length, _dt.timedelta):
        return int(length / _dt.timedelta(microseconds=1))
    if isinstance(length, (int, float)):
        return int(length * 1_000_000)
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(length).lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"not a length of time: {length!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def _bucket(micros, width: int):
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def _cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and cuts its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def next_beyond(times: DataFrame, length: int, width: int = None) -> DataFrame:
    """For each distinct (user_id, _t): ``_n``, the first _t of the user strictly
    greater than ``_t + length``, or NULL.

    ``width`` is the search bucket: the answer is looked for inside the
    probe's (user, bucket) window first, then among later buckets' minima.
    Any width is exact; a narrow one keeps a heavy listener's window small.
    """
    width = width or length
    events = times.select(
        "user_id", F.col("_t").alias("_pos"), F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_src")
    )
    probes = times.select(
        "user_id", (F.col("_t") + F.lit(length)).alias("_pos"), F.lit(1).alias("_kind"), F.col("_t").alias("_src")
    )
    rows = events.unionByName(probes).withColumn("_b", _bucket(F.col("_pos"), width))
    # Newest first; a probe sorts before an event at the same time, so the
    # running minimum over earlier rows sees only events strictly after it.
    inside = Window.partitionBy("user_id", "_b").orderBy(
        F.col("_pos").desc(), F.col("_kind").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn(
        "_in", F.min(F.when(F.col("_kind") == 0, F.col("_pos"))).over(inside)
    ).filter(F.col("_kind") == 1)

    # Per user and bucket: the earliest event in any later bucket.
    minima = (
        rows.groupBy("user_id", "_b")
        .agg(F.min(F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_m"))
    )
    later = Window.partitionBy("user_id").orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    beyond = minima.select("user_id", "_b", F.min("_m").over(later).alias("_later"))
    return found.join(beyond, ["user_id", "_b"], "left").select(
        "user_id", F.col("_src").alias("_t"), F.coalesce("_in", "_later").alias("_n")
    )


def gap_free_buckets(times: DataFrame, length: int, width: int) -> DataFrame:
    """Active (user, bucket) pairs ``(user_id, _b, _first, _last, _head)``: the first and
    last time, and the time that opened the gap-free segment which the bucket lies in.

    A time opens a segment if it is the user's first or more than ``length``
    after the previous one.  Buckets are no wider than ``length``, so only the
    first time of a bucket can, and one row per active bucket is enough to tell.
    """
    if width > length:
        raise ValueError("buckets must not be wider than a session")
    buckets = times.groupBy("user_id", _bucket(F.col("_t"), width).alias("_b")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    by_time = Window.partitionBy("user_id").orderBy("_b")
    before = buckets.withColumn("_before", F.lag("_last").over(by_time))
    opens = F.col("_before").isNull() | (F.col("_first") - F.col("_before") > F.lit(length))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return before.withColumn("_head", F.max(F.when(opens, F.col("_first"))).over(so_far)).drop("_before")


def segment_heads(buckets: DataFrame) -> DataFrame:
    """Times that certainly open a session, as they open a gap-free segment: ``(user_id, _s)``."""
    return buckets.filter(F.col("_first") == F.col("_head")).select("user_id", F.col("_head").alias("_s"))


def possible_starts(times: DataFrame, buckets: DataFrame, length: int, width: int) -> DataFrame:
    """The distinct ``(user_id, _t)`` that chains inside of segments can visit.

    Up to ``length`` after its head, a segment has no further start.  So these
    are the times after that and the heads of their segments; a segment that is
    no longer than a session has none.
    """
    late = buckets.filter(F.col("_last") - F.col("_head") > F.lit(length)).select("user_id", "_b", "_head")
    inside = times.withColumn("_b", _bucket(F.col("_t"), width)).join(late, ["user_id", "_b"])
    after = inside.filter(F.col("_t") - F.col("_head") > F.lit(length)).select("user_id", "_t")
    return after.unionByName(late.select("user_id", F.col("_head").alias("_t")).distinct())


def chain_starts(heads: DataFrame, nxt: DataFrame) -> DataFrame:
    """Session starts ``(user_id, _s)``: the heads and the ``next`` chains from them.

    Every chain passes through each later head, so pointers into a head are
    cut and chains stay within one gap-free segment.  Only rows with a
    successor are kept; each doubling round keeps the rows that still have a
    2**k-th successor, so rounds shrink and their number is the logarithm of
    the most sessions in one segment.
    """
    marked = heads.select("user_id", F.col("_s").alias("_n"), F.lit(True).alias("_head"))
    level = _cut(
        nxt.filter(F.col("_n").isNotNull())
        .join(marked, ["user_id", "_n"], "left")
        .filter(F.col("_head").isNull())
        .select("user_id", "_t", "_n")
    )
    levels = []
    while not level.isEmpty():
        levels.append(level)
        a, b = level.alias("a"), level.alias("b")
        level = _cut(
            a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a._n") == F.col("b._t")))
            .select(F.col("a.user_id").alias("user_id"), F.col("a._t").alias("_t"), F.col("b._n").alias("_n"))
        )
    starts = heads
    for jump in reversed(levels):
        step = starts.join(jump.withColumnRenamed("_t", "_s"), ["user_id", "_s"], "inner").select(
            "user_id", F.col("_n").alias("_s")
        )
        starts = _cut(starts.unionByName(step))
    return _cut(starts) if not levels else starts


# Width of the search buckets of session assignment.  Windows run per
# (user, bucket), so this bounds the rows one task sorts for one listener:
# a listener sending a third of all events still has only seconds of them
# per bucket.  Per-user bucket tables have one row per active bucket.
SEARCH_WIDTH = "10 seconds"


def session_starts(events: DataFrame, max_length="2 hours", search_width=SEARCH_WIDTH) -> DataFrame:
    """``(user_id, session_start, session_seq)`` for every session."""
    length = interval_micros(max_length)
    width = min(interval_micros(search_width), length)
    times = (
        events.filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("user_id", epoch_micros("event_ts").alias("_t"))
        .distinct()
    )
    # All three are read more than once: kept, not cut (their lineage is one scan
    # and a few groupings); the doubling rounds below cut theirs.
    times = times.persist()
    buckets = gap_free_buckets(times, length, width).persist()
    possible = possible_starts(times, buckets, length, width).persist()
    try:
        starts = chain_starts(segment_heads(buckets), next_beyond(possible, length, width))
    finally:
        for kept in (possible, buckets, times):
            kept.unpersist()
    order = Window.partitionBy("user_id").orderBy("_s")
    return starts.select(
        "user_id",
        F.timestamp_micros("_s").alias("session_start"),
        F.row_number().over(order).cast("int").alias("session_seq"),
    )


def attach_sessions(
    events: DataFrame, starts: DataFrame, max_length="2 hours", keep_unmatched: bool = False
) -> DataFrame:
    """Adds ``session_start`` and ``session_seq`` from a table of session starts.

    With ``keep_unmatched`` rows without a user or a time are kept with NULL
    session columns; otherwise they are left out.
    """
    length = interval_micros(max_length)
    starts = starts.withColumn("_s", epoch_micros("session_start"))
    starts = starts.withColumn("_b", _bucket(F.col("_s"), length))
    own = starts.select(
        "user_id", "_b", F.col("_s").alias("_cur"), F.col("session_seq").alias("_cur_seq")
    )
    previous = starts.select(
        "user_id",
        (F.col("_b") + 1).alias("_b"),
        F.col("_s").alias("_prev"),
        F.col("session_seq").alias("_prev_seq"),
    )
    candidates = own.join(previous, ["user_id", "_b"], "full_outer")
    keyed = events if keep_unmatched else events.filter(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    )
    keyed = keyed.withColumn("_t", epoch_micros("event_ts")).withColumn(
        "_b", _bucket(F.col("_t"), length)
    )
    joined = keyed.join(candidates, ["user_id", "_b"], "left" if keep_unmatched else "inner")
    in_own = F.col("_cur").isNotNull() & (F.col("_cur") <= F.col("_t"))
    others = [c for c in events.columns if c not in EVENT_FIELDS]
    return joined.select(
        *EVENT_FIELDS,
        *others,
        F.timestamp_micros(F.when(in_own, F.col("_cur")).otherwise(F.col("_prev"))).alias(
            "session_start"
        ),
        F.when(in_own, F.col("_cur_seq")).otherwise(F.col("_prev_seq")).alias("session_seq"),
    )


def assign_sessions(events: DataFrame, max_length="2 hours") -> DataFrame:
    """Events with a user and a time, plus ``session_start`` and ``session_seq``."""
    starts = session_starts(events, max_length)
    sessioned = attach_sessions(events, starts, max_length)
    return sessioned.select(*EVENT_FIELDS, "session_start", "session_seq")


def listening_history(sessioned: DataFrame) -> DataFrame:
    """Per session: songs ended by a skip or complete, in order, and the song
    still playing at the end (NULL when the last event ended its song)."""
    ended = F.col("action").isin(*ENDING_ACTIONS)
    per_session = sessioned.groupBy("user_id", "session_start").agg(
        F.first("session_seq").alias("session_seq"),
        F.array_sort(
            F.collect_list(F.when(ended, F.struct("event_ts", "event_id", "song_id")))
        ).alias("_ended"),
        F.max(F.struct("event_ts", "event_id", "song_id", "action")).alias("_last"),
    )
    return per_session.select(
        "user_id",
        "session_start",
        "session_seq",
        F.transform("_ended", lambda e: e["song_id"]).alias("history"),
        F.when(F.col("_last.action").isin(*ENDING_ACTIONS), F.lit(None).cast("string"))
        .otherwise(F.col("_last.song_id"))
        .alias("current_song"),
    )


def session_summary(sessioned: DataFrame) -> DataFrame:
    """Per session: end, events, action counts, distinct songs, devices, minutes."""
    per_session = sessioned.groupBy("user_id", "session_start").agg(
        F.first("session_seq").alias("session_seq"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("action") == "play").alias("total_plays"),
        F.count_if(F.col("action") == "skip").alias("total_skips"),
        F.count_if(F.col("action") == "complete").alias("total_completes"),
        F.countDistinct("song_id").alias("unique_songs"),
        F.array_sort(F.collect_set("device")).alias("devices"),
    )
    span = epoch_micros("session_end") - epoch_micros("session_start")
    return per_session.select(
        "user_id",
        "session_start",
        "session_seq",
        "session_end",
        "total_events",
        "total_plays",
        "total_skips",
        "total_completes",
        "unique_songs",
        "devices",
        half_up_decimal(span, F.lit(60_000_000)).alias("duration_minutes"),
    )


# Reference SQL (DuckDB dialect, table ``play_events``): session starts by a
# recursive walk from each user's first time, two hours at a time.
SESSION_STARTS_SQL = """
WITH RECURSIVE t AS (
  SELECT DISTINCT user_id, epoch_us(event_ts) AS us FROM play_events
  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
starts(user_id, s, seq) AS (
  SELECT user_id, min(us), 1 FROM t GROUP BY user_id
  UNION ALL
  SELECT st.user_id,
         (SELECT min(t.us) FROM t WHERE t.user_id = st.user_id AND t.us > st.s + 7200000000),
         st.seq + 1
  FROM starts st
  WHERE EXISTS (SELECT 1 FROM t WHERE t.user_id = st.user_id AND t.us > st.s + 7200000000)
)
"""

ASSIGN_SESSIONS_SQL = SESSION_STARTS_SQL + """,
sessioned AS (
  SELECT e.event_id, e.event_ts, e.user_id, e.song_id, e.artist_id, e.action, e.device, e.location,
         make_timestamptz(st.s) AS session_start, st.seq::INTEGER AS session_seq
  FROM play_events e JOIN starts st
    ON e.user_id = st.user_id
   AND epoch_us(e.event_ts) BETWEEN st.s AND st.s + 7200000000
)
SELECT * FROM sessioned
"""

LISTENING_HISTORY_SQL = ASSIGN_SESSIONS_SQL.replace(
    "SELECT * FROM sessioned",
    """SELECT user_id, session_start, min(session_seq) AS session_seq,
       coalesce(list(song_id ORDER BY event_ts, event_id NULLS FIRST)
                FILTER (WHERE action IN ('skip', 'complete')), []) AS history,
       CASE WHEN last_event.action IN ('skip', 'complete') THEN NULL ELSE last_event.song_id END
         AS current_song
FROM (
  SELECT *, arg_max(struct_pack(song_id := song_id, action := action),
                    struct_pack(a := event_ts, b := event_id, c := song_id, d := action))
              OVER (PARTITION BY user_id, session_start) AS last_event
  FROM sessioned
) GROUP BY user_id, session_start, last_event""",
)

SESSION_SUMMARY_SQL = ASSIGN_SESSIONS_SQL.replace(
    "SELECT * FROM sessioned",
    """SELECT user_id, session_start, min(session_seq) AS session_seq, max(event_ts) AS session_end,
       count(*) AS total_events,
       count(*) FILTER (WHERE action = 'play') AS total_plays,
       count(*) FILTER (WHERE action = 'skip') AS total_skips,
       count(*) FILTER (WHERE action = 'complete') AS total_completes,
       count(DISTINCT song_id) AS unique_songs,
       list_sort(list_distinct(list(device))) AS devices,
       (((200 * (epoch_us(max(event_ts)) - epoch_us(session_start))::HUGEINT + 60000000)
          // 120000000) / 100)::DECIMAL(18,2) AS duration_minutes
FROM sessioned GROUP BY user_id, session_start""",
)
