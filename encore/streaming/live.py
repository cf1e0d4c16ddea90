"""Live figures kept current from the event stream.

Unwindowed distinct counts and leaderboards cannot be one global set or one
sorted list in the state store.  Two streaming queries feed a small
*summary* instead:

* **New keys**: the events are exploded into (kind, value) keys - user,
  song, played song - and ``dropDuplicates`` emits each key once, the first
  time it is seen.  Each trigger adds the new keys per kind to running
  counters, so distinct counts are exact and a trigger's work is its own
  new keys.
* **Tally**: a count with first and last arrival time per (kind, value) for
  every event (kind ``all``), per user, per played song and per category
  (action, device, location, hour label), in update mode: each trigger
  receives only the keys whose counts changed.  Counts only grow, so the
  top k of (previous top-k candidates plus changed keys) is the exact top k;
  categories are few and kept whole.

State grows with the number of distinct keys, never with events, and each
trigger's work is proportional to what changed.  The summary is written
under the batch id, so a replayed batch rewrites the same version.

:func:`approx_overview` keeps bounded state instead: one HyperLogLog sketch
per distinct count, whose size does not depend on the number of values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.calendar import hms_text, utc_hour
from encore.functions.measures import half_up_decimal
from encore.operators.live import RECENT_CAP, RECENT_COLUMNS, rate_from_span, recent_events

DISTINCT_KINDS = ("user", "song", "played")
TOP_KINDS = ("user", "played")
CATEGORY_KINDS = ("all", "action", "device", "location", "hour")
TALLY_KINDS = ("all", "user", "played", "action", "device", "location", "hour")

# Top candidates kept per kind: the largest k asked for (10), plus one so
# that a leaderboard excluding the NULL key still has k rows.
TOP_CANDIDATES = 11

SUMMARY_COLUMNS = ("section", "kind", "value", "n", "first_ts", "last_ts")


def _kind_value(kind: str) -> tuple[Column, Column]:
    """(value, include) of one key kind for an event row."""
    if kind == "all":
        return F.lit("*"), F.lit(True)
    if kind == "user":
        return F.col("user_id"), F.lit(True)
    if kind == "song":
        return F.col("song_id"), F.lit(True)
    if kind == "played":
        return F.col("song_id"), F.coalesce(F.col("action") == "play", F.lit(False))
    if kind == "hour":
        label = F.format_string("%02d:00", utc_hour("event_ts"))
        return label, F.col("event_ts").isNotNull()
    return F.col(kind), F.lit(True)


def keyed(events: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """``(kind, value, kafka_timestamp)`` rows: each event exploded into its keys."""
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("kind"), v.cast("string").alias("value"), inc.alias("inc"))
            for k in kinds
            for v, inc in [_kind_value(k)]
        ]
    )
    exploded = events.select(F.explode(entries).alias("e"), "kafka_timestamp").filter(F.col("e.inc"))
    return exploded.select(
        F.col("e.kind").alias("kind"), F.col("e.value").alias("value"), "kafka_timestamp"
    )


def tally(events: DataFrame, kinds: Sequence[str] = TALLY_KINDS) -> DataFrame:
    """Event count and first/last arrival per (kind, value); works on streams.

    Arrival times span the time that the monitor has watched; event times may
    hold clock errors of years.
    """
    return keyed(events, kinds).groupBy("kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("kafka_timestamp").alias("first_ts"),
        F.max("kafka_timestamp").alias("last_ts"),
    )


def new_keys(events: DataFrame, kinds: Sequence[str] = DISTINCT_KINDS) -> DataFrame:
    """Each (kind, value) key once; on a stream, emitted when first seen."""
    return keyed(events, kinds).select("kind", "value").dropDuplicates(["kind", "value"])


def _summary_rows(df: DataFrame, section: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        "kind",
        F.col("value").cast("string").alias("value"),
        F.col("n").cast("long").alias("n"),
        F.col("first_ts").cast("timestamp").alias("first_ts"),
        F.col("last_ts").cast("timestamp").alias("last_ts"),
    )


def add_new_keys(previous: DataFrame | None, keys: DataFrame) -> DataFrame:
    """Distinct-count rows (section ``count``): previous counts plus new non-NULL keys."""
    fresh = keys.filter(F.col("value").isNotNull()).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n")
    )
    fresh = _summary_rows(
        fresh.select("kind", F.lit(None).alias("value"), "n", F.lit(None).alias("first_ts"),
                     F.lit(None).alias("last_ts")),
        "count",
    )
    pool = fresh if previous is None else previous.unionByName(fresh)
    return _summary_rows(
        pool.groupBy("kind").agg(
            F.lit(None).alias("value"), F.sum("n").alias("n"),
            F.lit(None).alias("first_ts"), F.lit(None).alias("last_ts"),
        ),
        "count",
    )


def merge_tally(previous: DataFrame | None, changed: DataFrame, k: int = TOP_CANDIDATES) -> DataFrame:
    """Top-k candidates and category rows after a trigger's changed keys.

    A changed key replaces its earlier row.  Candidates of a top kind are the
    k best of the previous candidates and the changed keys (most first, ties
    by value, NULL last); category kinds keep every value.
    """
    changed = changed.select("kind", "value", "n", "first_ts", "last_ts")
    if previous is None:
        pool = changed
    else:
        kept = previous.filter(F.col("section").isin("top", "category")).select(
            "kind", "value", "n", "first_ts", "last_ts"
        )
        stale = kept.alias("p").join(
            changed.alias("c"),
            (F.col("p.kind") == F.col("c.kind")) & F.col("p.value").eqNullSafe(F.col("c.value")),
            "left_anti",
        )
        pool = stale.unionByName(changed)
    categories = _summary_rows(pool.filter(F.col("kind").isin(*CATEGORY_KINDS)), "category")
    tops = [
        _summary_rows(
            pool.filter(F.col("kind") == kind)
            .orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
            .limit(k),
            "top",
        )
        for kind in TOP_KINDS
    ]
    return reduce(DataFrame.unionByName, tops, categories)


def summary_of(events: DataFrame) -> DataFrame:
    """The summary of a whole table of events at once (no stream)."""
    return add_new_keys(None, new_keys(events)).unionByName(merge_tally(None, tally(events)))


def _is(section: str, kind: str) -> Column:
    return (F.col("section") == F.lit(section)) & (F.col("kind") == F.lit(kind))


def _count(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(_is("count", kind), F.col("n"))), F.lit(0)).cast("long")


def _total() -> Column:
    return F.coalesce(F.sum(F.when(_is("category", "all"), F.col("n"))), F.lit(0)).cast("long")


def _ranked(kind: str, k: int, name: str, count_name: str, include_null: bool) -> Column:
    """Top rows of a kind as an ordered array of (name, count)."""
    keep = _is("top", kind) if include_null else _is("top", kind) & F.col("value").isNotNull()
    picked = F.array_sort(
        F.collect_list(
            F.when(
                keep,
                F.struct(
                    (-F.col("n")).alias("k"),
                    F.col("value").isNull().alias("null_last"),
                    F.col("value"),
                    F.col("n"),
                ),
            )
        )
    )
    return F.transform(
        F.slice(picked, 1, k), lambda e: F.struct(e["value"].alias(name), e["n"].alias(count_name))
    )


def _distribution(kind: str) -> Column:
    entries = F.collect_list(
        F.when(_is("category", kind) & F.col("value").isNotNull(), F.struct(F.col("value"), F.col("n")))
    )
    return F.map_from_entries(entries)


def overview_from_summary(summary: DataFrame) -> DataFrame:
    """Headline totals from a summary."""
    totals = summary.agg(
        _total().alias("total_events"),
        _count("user").alias("unique_users"),
        _count("song").alias("unique_songs"),
        _count("played").alias("unique_songs_played"),
    )
    return totals.withColumn(
        "recent_events_count", F.least(F.col("total_events"), F.lit(RECENT_CAP)).cast("long")
    )


def monitor_from_summary(summary: DataFrame, k: int = 5) -> DataFrame:
    """The monitor's one-row snapshot from a summary."""
    snap = summary.agg(
        _total().alias("total_events"),
        F.min(F.when(_is("category", "all"), F.col("first_ts"))).alias("_first"),
        F.max(F.when(_is("category", "all"), F.col("last_ts"))).alias("_last"),
        _count("user").alias("unique_users"),
        _count("played").alias("unique_songs_played"),
        _ranked("user", k, "user_id", "total_events", False).alias("top_users"),
        _ranked("played", k, "song_id", "play_count", False).alias("top_songs"),
        _distribution("action").alias("action_distribution"),
        _distribution("device").alias("device_distribution"),
        _distribution("location").alias("location_distribution"),
    )
    _, rate = rate_from_span("total_events", "_first", "_last")
    return snap.select(
        "total_events",
        rate.alias("events_per_second"),
        "unique_users",
        "unique_songs_played",
        "top_users",
        "top_songs",
        "action_distribution",
        "device_distribution",
        "location_distribution",
        F.least(F.col("total_events"), F.lit(RECENT_CAP)).cast("long").alias("recent_events_count"),
    )


def song_leaderboard_from_summary(summary: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` songs by plays (NULL song its own group) from a summary."""
    top = summary.filter(_is("top", "played"))
    ranked = top.orderBy(F.col("n").desc(), F.col("value").asc_nulls_last()).limit(k)
    return ranked.select(F.col("value").alias("song_id"), F.col("n").alias("play_count"))


def dashboard_from_summary(summary: DataFrame, recent: DataFrame) -> DataFrame:
    """The dashboard's one-row snapshot: totals, shares, leaderboards, hourly
    profile and the latest events (``recent`` holds at most a few raw rows).

    The summary and the recent rows are unioned and reduced by one aggregate
    over bounded rows (counters, top candidates, categories, recent rows).
    """
    recent_row = F.struct(hms_text("event_ts").alias("time"), *RECENT_COLUMNS)
    # ``recent`` is a short list, so one ordering task is enough.
    newest_first = Window.orderBy(F.col("event_ts").desc(), F.col("event_id").desc_nulls_last())
    recent_rows = recent.select(
        F.lit("recent").alias("section"),
        F.lit("recent").alias("kind"),
        F.col("event_id").alias("value"),
        F.row_number().over(newest_first).cast("long").alias("n"),
        F.col("event_ts").alias("first_ts"),
        F.col("event_ts").alias("last_ts"),
        recent_row.alias("recent"),
    )
    no_recent = F.lit(None).cast(recent_rows.schema["recent"].dataType)
    rows = summary.withColumn("recent", no_recent).unionByName(recent_rows)

    def categories(kind: str) -> Column:
        picked = F.collect_list(
            F.when(
                _is("category", kind),
                F.struct((-F.col("n")).alias("k"), F.col("value").isNull().alias("z"), F.col("value"), F.col("n")),
            )
        )
        return F.array_sort(picked)

    snap = rows.agg(
        _total().alias("total_events"),
        _count("user").alias("unique_users"),
        _count("song").alias("unique_songs"),
        _count("played").alias("unique_songs_played"),
        categories("action").alias("_actions"),
        categories("device").alias("_devices"),
        categories("location").alias("_locations"),
        _ranked("user", 5, "user_id", "total_events", True).alias("top_users"),
        _ranked("played", 10, "song_id", "play_count", True).alias("top_songs"),
        F.array_sort(
            F.collect_list(
                F.when(
                    _is("category", "hour"),
                    F.struct(F.col("value").alias("hour_label"), F.col("n").alias("total_events")),
                )
            )
        ).alias("hourly_profile"),
        F.array_sort(
            F.collect_list(F.when(F.col("section") == "recent", F.struct(F.col("n"), F.col("recent"))))
        ).alias("_recent"),
    )

    def with_pct(name: str, label: str) -> Column:
        return F.transform(
            F.col(name),
            lambda e: F.struct(
                e["value"].alias(label),
                e["n"].alias("total_events"),
                F.when(
                    F.col("total_events") > 0,
                    half_up_decimal(e["n"] * 100, F.col("total_events"), 1, "decimal(38,1)"),
                ).otherwise(0).cast("double").alias("pct"),
            ),
        )

    return snap.select(
        "total_events",
        "unique_users",
        "unique_songs",
        "unique_songs_played",
        F.least(F.col("total_events"), F.lit(RECENT_CAP)).cast("long").alias("recent_events_count"),
        with_pct("_actions", "action").alias("action_share"),
        with_pct("_devices", "device").alias("device_share"),
        "top_songs",
        "top_users",
        F.transform(
            "_locations", lambda e: F.struct(e["value"].alias("location"), e["n"].alias("total_events"))
        ).alias("location_leaderboard"),
        "hourly_profile",
        F.transform("_recent", lambda e: e["recent"]).alias("recent_events"),
    )


def merge_recent(kept: DataFrame | None, batch: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest events of the kept list and a micro-batch together.

    Works on raw event rows (with ``event_ts`` and ``event_id``); only each
    side's own top ``n`` takes part, so the merge is bounded.
    """
    top_batch = (
        batch.filter(F.col("event_ts").isNotNull())
        .orderBy(F.col("event_ts").desc(), F.col("event_id").desc_nulls_last())
        .limit(n)
    )
    pool = top_batch if kept is None else kept.unionByName(top_batch)
    return pool.orderBy(F.col("event_ts").desc(), F.col("event_id").desc_nulls_last()).limit(n)


# Sketch size: 2**14 registers, about 0.8% relative standard error, so an
# estimate is off by 5% only at six standard errors.
SKETCH_LG_K = 14


def _estimate(column: Column, lg_k: int) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("long")


def approx_overview(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Headline totals with HyperLogLog distinct counts; one bounded state row.

    Each distinct count keeps a fixed-size sketch (``2**lg_k`` registers)
    whatever the number of values.  The sketches are object buffers, so the
    aggregate keeps whole-stage code generation small.
    """
    totals = events.agg(
        F.count(F.lit(1)).alias("total_events"),
        _estimate(F.col("user_id"), lg_k).alias("unique_users"),
        _estimate(F.col("song_id"), lg_k).alias("unique_songs"),
        _estimate(F.when(F.col("action") == "play", F.col("song_id")), lg_k).alias("unique_songs_played"),
    )
    return totals.withColumn(
        "recent_events_count", F.least(F.col("total_events"), F.lit(RECENT_CAP)).cast("long")
    )


__all__ = [
    "add_new_keys",
    "approx_overview",
    "dashboard_from_summary",
    "merge_recent",
    "merge_tally",
    "monitor_from_summary",
    "new_keys",
    "overview_from_summary",
    "recent_events",
    "song_leaderboard_from_summary",
    "summary_of",
    "tally",
]
