"""Physical plans: no Python in batch operators, bounded top-k, pushed filters,
pruned columns."""

import pytest
from compare import data_dir

from encore.operators import cleaning, live, quality, report, sessions
from encore.sources.messages import decode_event_messages, message_events
from encore.sources.tables import read_event_messages, read_play_events


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def events(spark):
    return read_play_events(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("op", [report.top_songs, report.top_users, report.song_skip_rates, live.recent_events,
                                 live.user_leaderboard])
def test_top_k_has_no_global_sort(events, op):
    text = plan_text(op(events))
    assert "TakeOrderedAndProject" in text


def test_filters_reach_the_scan(events):
    text = plan_text(report.top_songs(events))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,play)]" in text


def test_columns_are_pruned(events):
    text = plan_text(report.action_summary(events))
    assert "ReadSchema: struct<action:string>" in text


def test_session_assignment_has_no_python(events):
    assert "Python" not in plan_text(sessions.assign_sessions(events))


def test_filters_do_not_repeat_the_decoding(spark):
    messages = read_event_messages(spark, data_dir("sf0.001"))
    decoded = decode_event_messages(messages)
    once = plan_text(decoded).count("from_json")
    assert plan_text(decoded.where("event_ts is not null and action = 'play'")).count("from_json") == once
    assert plan_text(message_events(messages)).count("from_json") == once


def test_cleaning_reads_the_events_once_per_table(events):
    judged = cleaning.judge_events(events)
    kept = cleaning.first_events(judged)
    assert plan_text(kept).count("FileScan") == 1
    assert plan_text(cleaning.rejected_events(judged, kept)).count("FileScan") == 2  # the events, and again for kept


def test_checks_group_rows_before_counting_distinct_values(events):
    below = plan_text(quality.event_suite_validation(events)).split("Expand")[-1].split("FileScan")[0]
    assert "Exchange" in below
