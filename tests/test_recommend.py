"""Song recommendations: complete, new to the listener, and following their taste."""

import random

from compare import data_dir

from encore.operators.recommend import recommend_songs
from encore.plans.recommend import song_recommendations


def check(found, plays, k=10):
    played, lists = {}, {}
    for user, song in plays:
        played.setdefault(user, set()).add(song)
    for r in found:
        lists.setdefault(r.user_id, []).append((r["rank"], r.song_id, r.score))
    songs = {song for _, song in plays}
    assert set(lists) == {user for user in played if songs - played[user]}
    for user, offers in lists.items():
        offers.sort()
        assert [rank for rank, _, _ in offers] == list(range(1, min(k, len(songs - played[user])) + 1))
        offered = {song for _, song, _ in offers}
        assert len(offered) == len(offers) and offered <= songs - played[user]
        assert all(a[2] >= b[2] for a, b in zip(offers, offers[1:]))
    return lists


def test_offers_follow_the_taste_of_each_listener(spark):
    pick, rows = random.Random(2), []
    for user in range(60):
        style = "ab"[user % 2]
        rows += [(f"u{user}", f"{style}{pick.randrange(30)}", "play") for _ in range(25)]
    rows += [("u0", "b1", "skip"), (None, "a1", "play"), ("u1", None, "play"), ("quiet", "a1", "Play")]
    rows += [("all", f"{s}{k}", "play") for s in "ab" for k in range(30)]
    table = spark.createDataFrame(rows, "user_id string, song_id string, action string")
    plays = {(u, s) for u, s, a in rows if a == "play" and u and s}
    for block in (200_000, 17):
        lists = check(recommend_songs(table, block=block).collect(), plays)
        fitting = [song[0] == "ab"[int(user[1:]) % 2] for user, offers in lists.items() if user != "all" for _, song, _ in offers[:5]]
        assert sum(fitting) > 0.9 * len(fitting)
    assert recommend_songs(table.limit(0)).count() == 0


def test_every_listener_of_the_odd_tables_gets_offers(spark):
    base = data_dir("odd")
    plays = spark.read.parquet(f"{base}/play_events.parquet").where("action = 'play' and user_id is not null and song_id is not null")
    check(song_recommendations(spark, base).collect(), {tuple(r) for r in plays.select("user_id", "song_id").distinct().collect()})
