"""Operators on small hand-built rows with known answers, including odd rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rows import TEN_EVENTS, events

from encore.functions import measures
from encore.operators import live, quality, report, sessions


@pytest.fixture()
def ten(spark):
    return events(spark, TEN_EVENTS)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_action_summary(ten):
    assert as_dict(report.action_summary(ten), "action", "count") == {
        "play": 5, "skip": 3, "complete": 1, "pause": 1,
    }


def test_top_songs_group_by_pair(ten):
    got = [tuple(r) for r in report.top_songs(ten).collect()]
    assert got == [("song_1", "artist_1", 3), ("song_1", "artist_2", 1), ("song_2", "artist_2", 1)]


def test_device_usage_events_per_user(ten):
    assert as_dict(report.device_usage(ten), "device", "avg_events_per_user") == {
        "mobile": 2.5, "desktop": 2.0, "web": 2.0, "tv": 1.0,
    }


def test_hourly_activity(ten):
    assert as_dict(report.hourly_activity(ten), "hour", "count") == {0: 1, 9: 7, 12: 1, 23: 1}


def test_longest_spans_truncate_to_seconds(ten):
    got = as_dict(report.longest_user_spans(ten), "user_id", "session_duration_minutes")
    assert got == {"user_2": 150.0, "user_1": 4.17, "user_3": 0.02}


def test_skip_rates_drop_unplayed_songs(ten):
    got = {(r.song_id, r.artist_id): r.skip_rate for r in report.song_skip_rates(ten).collect()}
    assert got == {("song_2", "artist_2"): 100.0, ("song_1", "artist_1"): 33.33, ("song_1", "artist_2"): 0.0}


def test_overview_counts_played_songs_separately(ten):
    r = live.overview(ten).first()
    assert (r.total_events, r.unique_users, r.unique_songs, r.unique_songs_played) == (10, 3, 3, 2)


def test_song_leaderboard_ignores_artist(ten):
    assert [tuple(r) for r in live.song_leaderboard(ten).collect()] == [("song_1", 4), ("song_2", 1)]


@pytest.mark.parametrize(
    "plays,tier", [(4, "New"), (5, "Emerging"), (19, "Emerging"), (20, "Trending"), (49, "Trending"),
                   (50, "Popular"), (99, "Popular"), (100, "Viral")],
)
def test_popularity_tier(spark, plays, tier):
    assert spark.range(1).select(measures.popularity_tier(F.lit(plays))).first()[0] == tier


@pytest.mark.parametrize("n,level", [(4, "Minimal"), (5, "Low"), (19, "Low"), (20, "Medium"), (49, "Medium"), (50, "High")])
def test_activity_level(spark, n, level):
    assert spark.range(1).select(measures.activity_level(F.lit(n))).first()[0] == level


def test_time_period_off_peak_hours(spark):
    labels = spark.range(24).select(F.col("id").cast("int").alias("h"), measures.time_period("h").alias("p")).collect()
    off = sorted(r.h for r in labels if r.p == "Off Peak")
    assert off == [0, 1, 2, 3, 4, 5, 10, 11, 15, 16]


def test_device_usage_pattern(spark):
    row = spark.range(1).select(
        measures.device_usage_pattern(F.lit("mobile"), F.lit(10)),
        measures.device_usage_pattern(F.lit("mobile"), F.lit(11)),
        measures.device_usage_pattern(F.lit("desktop"), F.lit(11)),
    ).first()
    assert tuple(row) == ("Standard", "Mobile Heavy", "Standard")


def test_rates_round_half_up_and_never_cap(spark):
    row = spark.range(1).select(
        measures.rate_pct(F.lit(23), F.lit(160)),
        measures.rate_pct(F.lit(10), F.lit(1)),
        measures.rate_pct(F.lit(3), F.lit(0)),
        measures.engagement_score(F.lit(0), F.lit(0), F.lit(1), F.lit(4)),
        measures.half_up_double(F.lit(41), F.lit(40)),
    ).first()
    assert tuple(row) == (Decimal("14.38"), Decimal("1000.00"), Decimal("0.00"), Decimal("-0.50"), 1.03)


def test_report_rate_rounds_the_double(spark):
    df = spark.createDataFrame(
        [("s", "a", "play")] * 160 + [("s", "a", "skip")] * 23, "song_id string, artist_id string, action string"
    )
    assert report.song_rates(df).first().skip_rate == 14.37


def dirty(spark):
    # Made-up faults planted into the ten events.
    changed = []
    for r in TEN_EVENTS:
        r = list(r)
        if r[0] in ("e02", "e03"):
            r[0] = "e01"
        if r[0] in ("e04", "e05"):
            r[5] = "rewind"
        if r[0] == "e06":
            r[6] = None
        if r[0] == "e07":
            r[2] = None
        if r[0] == "e08":
            r[3] = "track_1"
        if r[0] == "e09":
            r[1] = "2023-12-31T23:59:59"
        changed.append(tuple(r))
    return events(spark, changed)


def results(df):
    return {(r.check, r.column): r for r in df.collect()}


def test_rows_with_several_faults_count_for_each_check(spark):
    df = events(spark, [
        ("a", "2024-01-01T00:00:00", "u1", "song_1", "a", "jump", "fax", "c"),
        ("a", "2024-01-01T00:00:00", "u1", "song_1", "a", "jump", "radio", "c"),
        ("b", "2024-01-01T00:00:00", "u1", None, "a", "hop", None, "c"),
        (None, None, None, None, None, None, None, None),
        (None, "2024-01-01T00:00:00", "user_1", "song_1", "a", "play", "web", "c"),
    ])
    got = results(quality.event_suite_validation(df))
    counts = {k: (r.row_count, r.failing_rows, r.failing_values) for k, r in got.items()}
    assert counts[("in_set", "action")] == (5, 3, 2) and counts[("in_set", "device")] == (5, 2, 2)
    assert counts[("matches", "user_id")] == (5, 3, 1) and counts[("matches", "song_id")] == (5, 0, 0)
    assert counts[("not_null", "song_id")] == (5, 2, None) and counts[("unique", "event_id")] == (5, 2, 1)


def test_empty_table_and_missing_column(spark, ten):
    empty = ten.limit(0)
    assert not quality.row_count_check(empty).first().success
    nothing = results(quality.accepted_values_check(empty))[("in_set", "action")]
    assert (nothing.row_count, nothing.failing_rows, nothing.failing_values, nothing.success) == (0, 0, 0, True)
    no_action = ten.drop("action")
    presence = results(quality.column_presence_check(no_action))
    assert not presence[("column_exists", "action")].success
    accepted = results(quality.accepted_values_check(no_action))
    assert not accepted[("in_set", "action")].success and accepted[("in_set", "action")].failing_rows is None


def test_pattern_rejects_trailing_newline(spark):
    df = events(spark, [("x", "2024-01-01T00:00:00", "user_12\n", "song_1", "a", "play", "web", "c"),
                        ("y", "2024-01-01T00:00:00", "user-12", "song_", "a", "play", "web", "c")])
    got = results(quality.pattern_check(df))
    assert got[("matches", "user_id")].failing_rows == 2
    assert got[("matches", "song_id")].failing_rows == 1


def test_failing_records_keep_each_offending_row(spark):
    from rows import with_kafka_time

    bad = with_kafka_time(dirty(spark))
    rows = quality.failing_records(bad).collect()
    by_test = {}
    for r in rows:
        by_test.setdefault(r.test, []).append(r.event_id)
    assert sorted(by_test["unique_event_id"]) == ["e01", "e01", "e01"]
    assert sorted(by_test["in_set_action"]) == ["e04", "e05"]
    assert by_test["not_null_user_id"] == ["e07"]


def session_rows(spark, seconds, user="u"):
    base = 1_704_067_200
    import datetime as dt

    data = [
        (f"e{i}", dt.datetime.fromtimestamp(base + s, dt.timezone.utc), user, "song_1", "a", "play", "web", "c")
        for i, s in enumerate(seconds)
    ]
    from encore.schema import EVENT_SCHEMA

    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_sessions_are_anchored_at_their_start(spark):
    df = session_rows(spark, [0, 3600, 7200, 7201, 14401, 14402])
    got = sessions.assign_sessions(df).groupBy("session_seq").count().orderBy("session_seq").collect()
    assert [(r.session_seq, r[1]) for r in got] == [(1, 3), (2, 2), (3, 1)]


def test_sessions_on_ten_events(ten):
    per_user = sessions.assign_sessions(ten).groupBy("user_id").agg(F.countDistinct("session_start").alias("n"))
    assert as_dict(per_user, "user_id", "n") == {"user_1": 1, "user_2": 2, "user_3": 1}
    history = {r.user_id: r for r in sessions.listening_history(sessions.assign_sessions(ten)).collect() if r.user_id != "user_2"}
    assert history["user_1"].history == ["song_1", "song_2"] and history["user_1"].current_song is None
    assert history["user_3"].history == ["song_3"] and history["user_3"].current_song == "song_1"


def test_session_summary(ten):
    rows = {(r.user_id, r.session_seq): r for r in sessions.session_summary(sessions.assign_sessions(ten)).collect()}
    r = rows[("user_1", 1)]
    assert (r.total_events, r.total_plays, r.total_skips, r.total_completes, r.unique_songs) == (6, 3, 1, 1, 2)
    assert r.devices == ["mobile", "web"] and r.duration_minutes == Decimal("4.15")
