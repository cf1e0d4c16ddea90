"""Cleaning of hand-made events: repairs, rejected rows and repeats (all rows are made up for the tests)."""

from rows import events, with_kafka_time

from encore.operators import cleaning
from encore.schema import RAW_FIELDS

ROWS = [
    ("e1", "2024-01-07T09:00:00", " User_1\n", "song_1", "artist_1", "\tSKIP ", "Web", None),
    ("e1", "2024-01-07T09:00:00", "user_1", "song_1", "artist_1", "skip", "web", None),
    ("e1", "2024-01-07T09:30:00", "user_2", "song_1", "artist_1", "play", "web", "Austin"),
    ("e2", "2024-01-07T09:00:00", "user_2", "song_1", None, "jump", "web", "Austin"),
    ("e3", "2019-01-07T09:00:00", "user_2", "song_x", "artist_1", "play", "web", "Austin"),
    (None, None, None, None, None, None, None, None),
]


def test_rejected_rows_keep_repeats_and_rows_without_an_id(spark):
    rows = [
        ("e1", "2024-01-07T09:00:00", "user_1", "song_1", "artist_1", "play", "web", None),
        ("e1", "2024-01-07T09:00:00", "user_1", "song_1", "artist_1", "play", "web", "Austin"),
        ("e1", "2024-01-07T09:00:00", "USER_1", "song_1", "artist_1", "play", "web", "Austin"),
        ("e1", "2024-01-07T09:00:00", "user_1", "song_1", "artist_1", "jump", "web", "Austin"),
        (None, "2024-01-07T09:00:00", "User_1", "song_1", "artist_1", "play", "web", "Austin"),
        ("e2", None, "user_1", "song_1", "artist_1", "play", "web", "Austin"),
    ]
    judged = cleaning.judge_events(with_kafka_time(events(spark, rows * 2)))
    kept = cleaning.first_events(judged)
    assert [(r.event_id, r.user_id, r.location) for r in kept.collect()] == [("e1", "user_1", "Austin")]
    rejected = cleaning.rejected_events(judged, kept)
    assert rejected.columns == [*RAW_FIELDS, "breaks"]
    found = sorted((str(r.event_id), r.user_id, str(r.location), *r.breaks) for r in rejected.collect())
    assert found == sorted(2 * [
        ("None", "User_1", "Austin", "not_null_event_id"),
        ("e1", "user_1", "Austin", "in_set_action"),
        ("e1", "user_1", "None", cleaning.REUSED_ID),
        ("e2", "user_1", "Austin", "not_null_event_ts"),
    ])
