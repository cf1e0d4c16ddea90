"""Turns raw events into ones that pass the row checks, once each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.quality import RAW_NOT_NULL, event_suite, raw_model_tests, row_condition
from encore.schema import EVENT_FIELDS, RAW_FIELDS

REPAIRED = ("user_id", "song_id", "action", "device")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REUSED_ID = "event_id_of_another_event"


def _repaired(column: str) -> Column:
    return F.translate(F.btrim(F.col(column), F.lit(" \t\r\n")), _UPPER, _LOWER)


def _broken_rules() -> Column:
    """Names of the row rules that a row breaks."""
    checks = {c.test_name: c for c in event_suite() + raw_model_tests() if c.kind in ("not_null", "in_set", "matches", "between")}
    return F.filter(
        F.array(*[F.when(row_condition(c), F.lit(name)) for name, c in checks.items()]), lambda name: name.isNotNull()
    )


def judge_events(events: DataFrame) -> DataFrame:
    """Every event with repaired spellings, as ``received``, and the rules it ``breaks``.

    Blanks and line breaks around ids, actions and devices go, and A-Z become
    lower case.  What is still invalid then breaks a rule.
    """
    received = events.select(*RAW_FIELDS, F.struct(*RAW_FIELDS).alias("received"))
    repaired = received.withColumns({c: _repaired(c) for c in REPAIRED})
    return repaired.withColumn("breaks", _broken_rules())


def first_events(judged: DataFrame) -> DataFrame:
    """One valid event per id: the earliest arrival, ties by the other fields, NULL last."""
    order = [p for c in ("kafka_timestamp", *EVENT_FIELDS[1:]) for p in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    # The order names every field, so its least value is the event itself.  Invalid rows give NULL there;
    # a filter would be moved before the repairs and repeat them for every rule.
    valid = F.when(F.size("breaks") == 0, F.struct(*order))
    best = judged.groupBy("event_id").agg(F.min(valid).alias("best")).where(F.col("best").isNotNull())
    return best.select("event_id", *[F.col(f"best.{c}") for c in RAW_FIELDS[1:]])


def rejected_events(judged: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows as received, with the rules they break; also other events under the id of a kept one.

    Plain repeats of a kept event are not errors and are left out.
    """
    fields = F.struct(*EVENT_FIELDS[1:])
    chosen = kept.select(F.col("event_id").alias("kept_id"), fields.alias("kept_event"))
    valid = F.size("breaks") == 0
    # One pass over the events: invalid ones match nothing and stay, as this is an outer join.
    matched = judged.join(chosen, valid & (F.col("event_id") == F.col("kept_id")), "left")
    reused = F.col("kept_id").isNotNull() & ~fields.eqNullSafe(F.col("kept_event"))
    # Fields that are never repaired are as received.
    received = [F.col(f"received.{c}") if c in REPAIRED else F.col(c) for c in RAW_FIELDS]
    return matched.where(~valid | reused).select(
        *received, F.when(valid, F.array(F.lit(REUSED_ID))).otherwise(F.col("breaks")).alias("breaks")
    )


# Reference SQL (DuckDB dialect, table ``play_events``).
_REPAIR_SQL = ", ".join(
    f"translate(trim({c}, ' ' || chr(9) || chr(10) || chr(13)), '{_UPPER}', '{_LOWER}') AS {c}" for c in REPAIRED
)
CLEAN_EVENTS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({_REPAIR_SQL}) FROM play_events)
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in RAW_NOT_NULL)}
  AND action IN ('play', 'pause', 'skip', 'complete') AND device IN ('mobile', 'web', 'tv', 'desktop')
  AND regexp_full_match(user_id, 'user_[0-9]+') AND regexp_full_match(song_id, 'song_[0-9]+')
  AND event_ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2030-12-31 23:59:59+00'
QUALIFY row_number() OVER (
  PARTITION BY event_id ORDER BY kafka_timestamp NULLS LAST, event_ts, user_id, song_id, artist_id,
  action, device, location NULLS LAST) = 1
"""
