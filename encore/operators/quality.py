"""Data-quality checks on event tables.

A check is declared as data (:class:`Check`) and evaluated by
:func:`validate`, which computes every row-level check of a rule set in a
single aggregation pass over the table and each uniqueness check with one
grouping by its column.  Results come back as rows:

``check, column, row_count, failing_rows, failing_values, success``

``failing_rows`` counts offending rows, ``failing_values`` the distinct
offending values; NULL values are ignored by every check except
``not_null``.  A column missing from the table makes its checks fail with
NULL counts instead of stopping the run.  Two rule sets are provided: the
16-check event suite on the raw table and the 15 model tests on the raw and
staged tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schema import ACTIONS, DEVICES, RAW_FIELDS

RESULT_COLUMNS = ("check", "column", "row_count", "failing_rows", "failing_values", "success")
SUITE_COLUMNS = ("suite", "check", "column", "relation") + RESULT_COLUMNS[2:]


@dataclass(frozen=True)
class Check:
    """One check: its kind, the column it looks at and its arguments."""

    kind: str
    column: str | None = None
    values: tuple = field(default=())
    pattern: str | None = None
    low: object = None
    high: object = None

    @property
    def test_name(self) -> str:
        return f"{self.kind}_{self.column}" if self.column else self.kind


def row_count_between(low: int = 1, high: int = 1_000_000) -> Check:
    return Check("row_count_between", None, low=low, high=high)


def column_exists(column: str) -> Check:
    return Check("column_exists", column)


def not_null(column: str) -> Check:
    return Check("not_null", column)


def unique(column: str) -> Check:
    return Check("unique", column)


def in_set(column: str, values: Iterable) -> Check:
    return Check("in_set", column, values=tuple(values))


def matches(column: str, pattern: str) -> Check:
    return Check("matches", column, pattern=pattern)


def between(column: str, low, high) -> Check:
    return Check("between", column, low=low, high=high)


# Required id forms: a fixed prefix and ASCII digits, nothing else (\z also
# rejects a trailing newline).
USER_ID_PATTERN = r"^user_[0-9]+\z"
SONG_ID_PATTERN = r"^song_[0-9]+\z"

# Accepted event time range, both ends inclusive, UTC.
EVENT_TS_LOW = _dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)
EVENT_TS_HIGH = _dt.datetime(2030, 12, 31, 23, 59, 59, tzinfo=_dt.timezone.utc)

SUITE_COLUMNS_REQUIRED = ("event_id", "event_ts", "user_id", "song_id", "action")
SUITE_NOT_NULL = ("event_id", "event_ts", "user_id", "song_id")


def event_suite(max_rows: int = 1_000_000) -> list[Check]:
    """The 16 checks on the raw event table; ``max_rows`` is overridable at scale."""
    return (
        [row_count_between(1, max_rows)]
        + [column_exists(c) for c in SUITE_COLUMNS_REQUIRED]
        + [not_null(c) for c in SUITE_NOT_NULL]
        + [unique("event_id")]
        + [in_set("action", ACTIONS), in_set("device", DEVICES)]
        + [matches("user_id", USER_ID_PATTERN), matches("song_id", SONG_ID_PATTERN)]
        + [between("event_ts", EVENT_TS_LOW, EVENT_TS_HIGH)]
    )


RAW_NOT_NULL = ("event_id", "event_ts", "user_id", "song_id", "artist_id", "action", "device")


def raw_model_tests() -> list[Check]:
    """The 10 model tests on the raw event table."""
    return (
        [not_null(c) for c in RAW_NOT_NULL]
        + [unique("event_id")]
        + [in_set("action", ACTIONS), in_set("device", DEVICES)]
    )


def staged_model_tests() -> list[Check]:
    """The 5 model tests on the staged events."""
    return [
        not_null("event_id"),
        not_null("event_hour"),
        not_null("day_of_week"),
        unique("event_id"),
        in_set("is_play_event", (0, 1)),
    ]


def _ts_literal(value) -> Column:
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        micros = int(value.timestamp()) * 1_000_000 + value.microsecond
        return F.timestamp_micros(F.lit(micros))
    return F.lit(value)


def _offending(check: Check) -> Column:
    """Condition for a row that fails a value-level check (NULL never fails)."""
    c = F.col(check.column)
    if check.kind == "in_set":
        bad = ~c.isin(*check.values)
    elif check.kind == "matches":
        bad = ~c.rlike(check.pattern)
    elif check.kind == "between":
        bad = ~c.between(_ts_literal(check.low), _ts_literal(check.high))
    else:
        raise ValueError(f"not a value check: {check.kind}")
    return c.isNotNull() & bad


def row_condition(check: Check) -> Column:
    """Condition for a row that fails a check of single rows."""
    return F.col(check.column).isNull() if check.kind == "not_null" else _offending(check)


def offending_rows(df: DataFrame, check: Check) -> DataFrame:
    """The rows of ``df`` that fail ``check``; repeats kept."""
    if check.kind == "not_null":
        return df.filter(F.col(check.column).isNull())
    if check.kind == "unique":
        key = check.column
        repeated = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1)
            .select(key)
        )
        return df.join(repeated, on=key, how="left_semi")
    return df.filter(_offending(check))


def _result_row(
    order: int,
    check: Check,
    row_count: Column,
    failing_rows: Column,
    failing_values: Column,
    success: Column,
) -> Column:
    return F.struct(
        F.lit(order).alias("_order"),
        F.lit(check.kind).alias("check"),
        F.lit(check.column).cast("string").alias("column"),
        row_count.cast("long").alias("row_count"),
        failing_rows.cast("long").alias("failing_rows"),
        failing_values.cast("long").alias("failing_values"),
        success.cast("boolean").alias("success"),
    )


def _null_long() -> Column:
    return F.lit(None).cast("long")


def validate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluates ``checks`` on ``df``; one result row per check, in the given order.

    Row-level checks share one aggregation (partial per task, then a small
    merge); each uniqueness check adds one grouping by its column, with map-side
    partial counts.
    """
    present = set(df.columns)
    counts: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    values: dict[str, Column] = {}
    for i, check in enumerate(checks):
        if check.column is None or check.column not in present:
            continue
        if check.kind == "not_null":
            counts[f"_r{i}"] = F.count_if(F.col(check.column).isNull())
        elif check.kind in ("in_set", "matches", "between"):
            values[f"_v{i}"] = F.when(_offending(check), F.col(check.column))
    totals = _totals(df, counts, values)

    rows = F.col("_rows")
    structs = []
    unique_parts = []
    for i, check in enumerate(checks):
        missing = check.column is not None and check.column not in present
        if check.kind == "row_count_between":
            ok = rows.between(F.lit(check.low), F.lit(check.high))
            structs.append(_result_row(i, check, rows, _null_long(), _null_long(), ok))
        elif check.kind == "column_exists":
            structs.append(
                _result_row(i, check, _null_long(), _null_long(), _null_long(), F.lit(not missing))
            )
        elif missing:
            structs.append(_result_row(i, check, rows, _null_long(), _null_long(), F.lit(False)))
        elif check.kind == "not_null":
            failing = F.col(f"_r{i}")
            structs.append(_result_row(i, check, rows, failing, _null_long(), failing == 0))
        elif check.kind == "unique":
            unique_parts.append(_unique_result(df, i, check))
        else:
            failing = F.col(f"_r{i}")
            structs.append(
                _result_row(i, check, rows, failing, F.col(f"_v{i}"), failing == 0)
            )
    results = totals.select(F.inline(F.array(*structs))) if structs else None
    for part in unique_parts:
        results = part if results is None else results.unionByName(part)
    # A few dozen rows: one task orders them, with no sampling job.
    return results.coalesce(1).sortWithinPartitions("_order").drop("_order")


def _totals(df: DataFrame, counts: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    """One row with ``counts`` and, per offending value column ``_v<i>``, its distinct values and ``_r<i>`` rows.

    Rows are first grouped by their offending values.  All rows without any form
    one group, so the distinct counts see only what is left of the table.
    """
    if not values:
        return df.agg(*[expr.alias(name) for name, expr in counts.items()])
    groups = df.groupBy(*[expr.alias(name) for name, expr in values.items()]).agg(
        *[expr.alias(name) for name, expr in counts.items()]
    )
    return groups.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
        *[
            F.coalesce(F.sum(F.when(F.col(name).isNotNull(), F.col("_rows"))), F.lit(0)).alias(name.replace("_v", "_r"))
            for name in values
        ],
        *[F.countDistinct(name).alias(name) for name in values],
    )


def _unique_result(df: DataFrame, order: int, check: Check) -> DataFrame:
    key = F.col(check.column)
    counts = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.col("_key").isNotNull() & (F.col("_n") > 1)
    stats = counts.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).alias("_fr"),
        F.count_if(repeated).alias("_fv"),
    )
    row = _result_row(
        order, check, F.col("_rows"), F.col("_fr"), F.col("_fv"), F.col("_fv") == 0
    )
    return stats.select(F.inline(F.array(row)))


def validate_suite(
    df: DataFrame, checks: Sequence[Check], suite: str, relation: str, results: DataFrame | None = None
) -> DataFrame:
    """:func:`validate` with ``suite`` and ``relation`` labels on every row.

    ``results`` may hold what :func:`validate` found on ``df`` for these checks
    and others; the checks are then not run again.
    """
    results = validate(df, checks) if results is None else _results_of(results, checks)
    return results.select(
        F.lit(suite).alias("suite"),
        "check",
        "column",
        F.lit(relation).alias("relation"),
        *RESULT_COLUMNS[2:],
    )


def _results_of(results: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """The rows of ``checks`` in ``results``, in the given order."""
    place = F.coalesce(*[
        F.when((F.col("check") == c.kind) & F.col("column").eqNullSafe(F.lit(c.column)), i) for i, c in enumerate(checks)
    ])
    picked = results.withColumn("_order", place).where(F.col("_order").isNotNull())
    return picked.coalesce(1).sortWithinPartitions("_order").drop("_order")


def row_count_check(df: DataFrame, low: int = 1, high: int = 1_000_000) -> DataFrame:
    return validate(df, [row_count_between(low, high)])


def column_presence_check(
    df: DataFrame, columns: Sequence[str] = SUITE_COLUMNS_REQUIRED
) -> DataFrame:
    """Whether each required column exists; reads the schema only, never the data."""
    present = set(df.columns)
    rows = [
        F.struct(
            F.lit("column_exists").alias("check"),
            F.lit(c).alias("column"),
            _null_long().alias("row_count"),
            _null_long().alias("failing_rows"),
            _null_long().alias("failing_values"),
            F.lit(c in present).alias("success"),
        )
        for c in columns
    ]
    return df.sparkSession.range(1).select(F.inline(F.array(*rows)))


def not_null_check(df: DataFrame, columns: Sequence[str] = SUITE_NOT_NULL) -> DataFrame:
    return validate(df, [not_null(c) for c in columns])


def unique_check(df: DataFrame, column: str = "event_id") -> DataFrame:
    return validate(df, [unique(column)])


def accepted_values_check(df: DataFrame, accepted: dict | None = None) -> DataFrame:
    accepted = accepted or {"action": ACTIONS, "device": DEVICES}
    return validate(df, [in_set(c, v) for c, v in accepted.items()])


def pattern_check(df: DataFrame, patterns: dict | None = None) -> DataFrame:
    patterns = patterns or {"user_id": USER_ID_PATTERN, "song_id": SONG_ID_PATTERN}
    return validate(df, [matches(c, p) for c, p in patterns.items()])


def range_check(
    df: DataFrame, column: str = "event_ts", low=EVENT_TS_LOW, high=EVENT_TS_HIGH
) -> DataFrame:
    return validate(df, [between(column, low, high)])


def raw_results(raw: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Results on the raw table of every check of the event suite and the model tests, each run once."""
    return validate(raw, list(dict.fromkeys(event_suite(max_rows) + raw_model_tests())))


def event_suite_validation(raw: DataFrame, max_rows: int = 1_000_000, results: DataFrame | None = None) -> DataFrame:
    """The 16 event-suite results on the raw table, taken from its :func:`raw_results` if given."""
    return validate_suite(raw, event_suite(max_rows), "event_suite", "raw", results)


def model_tests_validation(raw: DataFrame, staged: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """The 15 model-test results: 10 on the raw table, 5 on its staged form.

    Those on the raw table are taken from its :func:`raw_results` if given.
    """
    on_raw = validate_suite(raw, raw_model_tests(), "model_tests", "raw", results)
    on_staged = validate_suite(staged, staged_model_tests(), "model_tests", "staged")
    return on_raw.unionByName(on_staged)


def failing_records(raw: DataFrame, checks: Sequence[Check] | None = None) -> DataFrame:
    """Offending raw rows of each failing model test, labelled with the test name.

    One pass tags every row with the row-level tests that it fails; only tests of
    uniqueness need passes of their own.
    """
    checks = [check for check in checks or raw_model_tests() if check.column in raw.columns]
    columns = [c for c in RAW_FIELDS if c in raw.columns]
    failed = [
        F.when(F.col(c.column).isNull() if c.kind == "not_null" else _offending(c), c.test_name)
        for c in checks
        if c.kind != "unique"
    ]
    parts = [
        offending_rows(raw, c).select(F.lit(c.test_name).alias("test"), *columns) for c in checks if c.kind == "unique"
    ]
    if failed:
        parts.insert(0, raw.select(F.explode(F.array_compact(F.array(*failed))).alias("test"), *columns))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect, table ``play_events``).
NOT_NULL_CHECK_SQL = """
SELECT 'not_null' AS "check", c AS "column", n AS row_count, f AS failing_rows,
       NULL::BIGINT AS failing_values, f = 0 AS success
FROM (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_id IS NULL) AS f1, count(*) FILTER (WHERE event_ts IS NULL) AS f2,
         count(*) FILTER (WHERE user_id IS NULL) AS f3, count(*) FILTER (WHERE song_id IS NULL) AS f4
  FROM play_events
) t,
LATERAL (VALUES ('event_id', f1), ('event_ts', f2), ('user_id', f3), ('song_id', f4)) v(c, f)
"""

UNIQUE_CHECK_SQL = """
WITH g AS (SELECT event_id, count(*) AS n FROM play_events GROUP BY event_id)
SELECT 'unique' AS "check", 'event_id' AS "column", sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (WHERE event_id IS NOT NULL AND n > 1), 0)::BIGINT AS failing_rows,
       count(*) FILTER (WHERE event_id IS NOT NULL AND n > 1) AS failing_values,
       count(*) FILTER (WHERE event_id IS NOT NULL AND n > 1) = 0 AS success
FROM g
"""

ACCEPTED_VALUES_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n FROM play_events),
a AS (
  SELECT count(*) AS f, count(DISTINCT action) AS v FROM play_events
  WHERE action IS NOT NULL AND action NOT IN ('play', 'pause', 'skip', 'complete')
),
d AS (
  SELECT count(*) AS f, count(DISTINCT device) AS v FROM play_events
  WHERE device IS NOT NULL AND device NOT IN ('mobile', 'web', 'tv', 'desktop')
)
SELECT 'in_set' AS "check", 'action' AS "column", t.n AS row_count, a.f AS failing_rows,
       a.v AS failing_values, a.f = 0 AS success FROM t, a
UNION ALL
SELECT 'in_set', 'device', t.n, d.f, d.v, d.f = 0 FROM t, d
"""

PATTERN_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n FROM play_events),
u AS (
  SELECT count(*) AS f, count(DISTINCT user_id) AS v FROM play_events
  WHERE user_id IS NOT NULL AND NOT regexp_full_match(user_id, 'user_[0-9]+')
),
s AS (
  SELECT count(*) AS f, count(DISTINCT song_id) AS v FROM play_events
  WHERE song_id IS NOT NULL AND NOT regexp_full_match(song_id, 'song_[0-9]+')
)
SELECT 'matches' AS "check", 'user_id' AS "column", t.n AS row_count, u.f AS failing_rows,
       u.v AS failing_values, u.f = 0 AS success FROM t, u
UNION ALL
SELECT 'matches', 'song_id', t.n, s.f, s.v, s.f = 0 FROM t, s
"""

RANGE_CHECK_SQL = """
WITH t AS (SELECT count(*) AS n FROM play_events),
r AS (
  SELECT count(*) AS f, count(DISTINCT event_ts) AS v FROM play_events
  WHERE event_ts IS NOT NULL
    AND NOT (epoch_us(event_ts) BETWEEN 1704067200000000 AND 1924991999000000)
)
SELECT 'between' AS "check", 'event_ts' AS "column", t.n AS row_count, r.f AS failing_rows,
       r.v AS failing_values, r.f = 0 AS success FROM t, r
"""

ROW_COUNT_CHECK_SQL = """
SELECT 'row_count_between' AS "check", NULL::VARCHAR AS "column", count(*) AS row_count,
       NULL::BIGINT AS failing_rows, NULL::BIGINT AS failing_values,
       count(*) BETWEEN 1 AND 1000000 AS success
FROM play_events
"""
