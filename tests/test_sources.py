"""Decoding topic payloads, conforming text times and the encode/decode round trip."""

import datetime as dt
import glob
import json
import os

from compare import data_dir
from pyspark.sql import functions as F
from rows import TEN_EVENTS, events, with_kafka_time

from encore.schema import MESSAGE_SCHEMA
from encore.sources import messages, records
from encore.sources.encode import encode_events

UTC = dt.timezone.utc
VALID = {
    "event_id": "e1", "event_ts": "2024-01-01T00:00:01", "user_id": "user_1", "song_id": "song_1",
    "artist_id": "artist_1", "action": "play", "device": "web", "location": "Chicago",
    "song_duration": 200, "session_id": "s",
}


def topic(spark, payloads):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        (None, None if p is None else p.encode(), "events", 0, i, base, 0) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def variant(**changes):
    body = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_payload_cases(spark):
    # Made-up payloads, one change each against a valid event.
    payloads = [
        variant(),
        variant(event_ts="2024-01-01T00:00:01Z"),
        variant(event_ts="2024-01-01T02:00:01+02:00"),
        variant(event_ts="bad"),
        variant(device=...),
        variant(user_id=7),
        "{oops",
        "",
        None,
        variant(event_ts=1704067201),
        variant(extra_field="x"),
        "[1, 2]",
    ]
    got = messages.decode_event_messages(topic(spark, payloads)).orderBy("offset").collect()
    instant = dt.datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC)
    assert got[0].event_ts.astimezone(UTC) == instant and not got[0].is_corrupt
    assert got[1].event_ts.astimezone(UTC) == instant and got[2].event_ts.astimezone(UTC) == instant
    assert got[3].event_ts is None and got[3].user_id == "user_1" and got[3].is_corrupt
    assert got[4].device is None and not got[4].is_corrupt
    assert got[5].user_id == "7"
    assert got[6].event_id is None and got[6].is_corrupt
    assert all(getattr(got[i], f) is None for i in (7, 8) for f in ("event_id", "event_ts")) and not got[7].is_corrupt and not got[8].is_corrupt
    assert got[9].event_ts.astimezone(UTC) == instant and not got[9].is_corrupt
    assert not got[10].is_corrupt
    assert got[11].is_corrupt
    reasons = {r.offset: r.reason for r in messages.quarantine(topic(spark, payloads)).collect()}
    assert reasons == {3: "bad_event_ts", 6: "malformed_json", 11: "malformed_json"}
    kept = messages.message_events(topic(spark, payloads)).select("offset").collect()
    assert sorted(r.offset for r in kept) == [0, 1, 2, 3, 4, 5, 9, 10]


def test_conform_records(spark):
    texts = [
        "2024-03-17 10:04:39.462233", "2024-03-12T11:31:04.667997Z", "2024-03-19T01:27:55.330004+02:00",
        "2024-03-08", "31/03/2024 10:00", "2024-02-30T25:61:00", "NaN", "", None, "2024-03-14T11:14:40.865",
        "2024-03-14T11:14:40.1234567",
    ]
    rows = [(f"event_{i}", t, " User_1 ", "song_1", "a", "Play", "web", "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "event_id string, event_ts string, user_id string, song_id string, "
                                     "artist_id string, action string, device string, location string")
    got = {r.event_id: r for r in records.conform_event_records(df).collect()}
    micros = lambda r: None if r.event_ts is None else r.event_ts.astimezone(UTC).isoformat()
    assert micros(got["event_0"]) == "2024-03-17T10:04:39.462233+00:00"
    assert micros(got["event_1"]) == "2024-03-12T11:31:04.667997+00:00"
    assert micros(got["event_2"]) == "2024-03-18T23:27:55.330004+00:00"
    assert micros(got["event_3"]) == "2024-03-08T00:00:00+00:00"
    assert all(got[f"event_{i}"].event_ts is None for i in (4, 5, 6, 7, 8, 10))
    assert micros(got["event_9"]) == "2024-03-14T11:14:40.865000+00:00"
    assert got["event_0"].user_id == " User_1 " and got["event_0"].action == "Play"
    assert len(got) == len(texts)


def _as_topic(encoded):
    return encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("events").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def test_encode_then_decode_gives_events_back(spark):
    odd = list(TEN_EVENTS) + [
        # Made-up odd rows: NULL fields, an id with a newline, a non-ASCII city.
        ("e11", None, "user_4", "song_9", None, "Play", "web", "Łomna Wieś"),
        (None, "2024-01-09T10:00:00.000001", None, "song_9\n", "artist_3", None, None, None),
    ]
    ev = with_kafka_time(events(spark, odd))
    catalog = spark.createDataFrame([("song_1", "t", 200), ("song_2", "t", None)], "song_id string, title string, duration int")
    encoded = encode_events(ev, catalog)
    assert encoded.count() == len(odd)
    decoded = messages.decode_event_messages(_as_topic(encoded))
    fields = ["event_id", "event_ts", "user_id", "song_id", "artist_id", "action", "device", "location"]
    back = sorted((tuple(r) for r in decoded.select(*fields).collect()), key=repr)
    want = sorted((tuple(r) for r in ev.select(*fields).collect()), key=repr)
    assert back == want
    values = [json.loads(r.value) for r in encoded.collect()]
    durations = {v["song_id"]: v["song_duration"] for v in values}
    assert durations["song_1"] == 200 and durations["song_2"] == 180 and durations["song_3"] == 180
    by_id = {v["event_id"]: v for v in values}
    assert by_id["e01"]["session_id"] == by_id["e06"]["session_id"]
    assert by_id["e07"]["session_id"] != by_id["e08"]["session_id"]
    assert by_id["e11"]["session_id"] is None and by_id["e11"]["event_ts"] is None


def test_decode_whole_topic_keeps_every_message(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/event_messages.parquet")
    decoded = messages.decode_event_messages(raw)
    assert decoded.count() == raw.count()
    assert decoded.select("partition", "offset").distinct().count() == raw.select("partition", "offset").distinct().count()


def test_decode_flags_everything_that_is_not_one_json_object(spark):
    good = ['{"event_id": "a", "event_ts": 1704067200}', '{"event_id": "a", "event_ts": 1704067200000}', "{}"]
    # Made-up payloads, damaged on purpose.
    bad = ['{"event_id": "a"} trailing', '{"a": 1} {"b": 2}', "{'event_id': 'a'}", '{"event_id": NaN}', '{"event_id": "a"}}', "[1]", "5",
           '{"event_id": "a"},"x":1', '{"event_id": "a"},"payload":{"event_id": "b"}', '{"event_id": "a"},{"event_id": "b"}',
           '{"event_id": "a"}],[{"event_id": "b"}', "{", '"a"']
    rows = [(p.encode(), k) for k, p in enumerate(good + bad)]
    raw = spark.createDataFrame(rows, "value binary, offset long").selectExpr(
        "value", "offset", "0 as partition", "timestamp_seconds(0) as timestamp"
    )
    decoded = messages.decode_event_messages(raw).selectExpr("offset", "is_corrupt", "unix_seconds(event_ts) as s").collect()
    assert [r.is_corrupt for r in sorted(decoded)] == [False] * len(good) + [True] * len(bad)
    assert [r.s for r in sorted(decoded)][:3] == [1704067200, 1704067200000, None]


def test_payload_times_keep_microseconds_of_longer_fractions(spark):
    # Made-up payloads.
    times = ["2024-03-05T10:00:00.1234567Z", "2024-03-05 10:00:00.123456789+02:00", "2024-03-05T10:00:00.5"]
    rows = [(f'{{"event_ts": "{t}"}}'.encode(), k) for k, t in enumerate(times)]
    raw = spark.createDataFrame(rows, "value binary, offset long").selectExpr(
        "value", "offset", "0 as partition", "timestamp_seconds(0) as timestamp"
    )
    decoded = messages.decode_event_messages(raw).selectExpr("offset", "is_corrupt", "unix_micros(event_ts) as us").collect()
    start = 1709632800_000000
    assert [tuple(r) for r in sorted(decoded)] == [
        (0, False, start + 123456), (1, False, start - 7200_000000 + 123456), (2, False, start + 500000),
    ]
