"""Songs to offer each listener next, learned from what all listeners play.

Implicit-feedback matrix factorisation gives every listener and every song a
short vector; their product says how well they match.  How often a song is played
at all is added to it, since most of what people play next is popular.  Songs that
a listener already played are left out.

Vectors are fitted by Spark's ALS.  Scoring takes the songs in blocks of bounded
size, so a task holds one block of song vectors and a few listeners at a time,
and keeps the best songs only.  The work is one product per listener and song.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir, run_dir

SONG_BLOCK = 200_000
_LISTENERS = 64


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(df.sparkSession, 'recommendations')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """The distinct values with numbers from 0 without gaps, in order.

    Rows are numbered inside each sorted partition, and each partition starts where
    the one before ends, so no task sees all values.
    """
    place = F.monotonically_increasing_id()
    rows = values.select(column).distinct().orderBy(column)
    rows = _stored(rows.select(column, F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("at")), name)
    sizes = rows.groupBy("part").count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    # One row per partition of the sort.
    return rows.join(F.broadcast(starts), "part").select(column, (F.col("start") + F.col("at")).cast("int").alias(name))


def _best_of_block(songs: np.ndarray, vectors: np.ndarray, base: np.ndarray, k: int):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = int(songs[0])
        place = np.full(int(songs.max()) - first + 1, -1)
        place[songs - first] = np.arange(len(songs))
        for batch in batches:
            for at in range(0, len(batch), _LISTENERS):
                part = batch.iloc[at : at + _LISTENERS]
                scores = np.stack(part["features"].to_numpy()).astype(np.float32) @ vectors + base
                for row, played in zip(scores, part["played"]):
                    known = np.asarray(played) - first
                    known = place[known[(known >= 0) & (known < len(place))]]
                    row[known[known >= 0]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({
                    "user": np.repeat(part["user"].to_numpy(), best.shape[1]),
                    "song": songs[best].ravel(),
                    "score": np.take_along_axis(scores, best, 1).ravel().astype(float),
                })
                yield found[np.isfinite(found["score"])]

    return score


def recommend_songs(
    events: DataFrame, k: int = 10, rank: int = 16, rounds: int = 8, popularity: float = 0.3, block: int = SONG_BLOCK
) -> DataFrame:
    """user_id, rank (from 1), song_id and score: the ``k`` best new songs of every listener.

    Learns from plays with a listener and a song.  Songs that a listener played before are not
    offered; who has fewer than ``k`` others gets them all.  ``popularity`` is the weight
    of the logarithm of a song's listeners against the match of the vectors.
    """
    ensure_checkpoint_dir(events.sparkSession)
    plays = events.where("action = 'play' and user_id is not null and song_id is not null")
    plays = _stored(plays.groupBy("user_id", "song_id").agg(F.count("*").alias("n")), "plays")
    users, songs = _stored(numbered(plays, "user_id", "user"), "users"), _stored(numbered(plays, "song_id", "song"), "songs")
    pairs = plays.join(users, "user_id").join(songs, "song_id").select("user", "song", F.log1p("n").alias("weight"))
    pairs = _stored(pairs, "pairs")
    total = songs.count()
    columns = "user int, song int, score double"
    if not total:
        return events.sparkSession.createDataFrame([], "user_id string, rank int, song_id string, score double")
    model = ALS(
        rank=rank, maxIter=rounds, regParam=0.05, alpha=20.0, implicitPrefs=True, seed=11,
        userCol="user", itemCol="song", ratingCol="weight",
    ).fit(pairs)
    played = pairs.groupBy("user").agg(F.collect_list("song").alias("played"))
    listeners = _stored(model.userFactors.withColumnRenamed("id", "user").join(played, "user"), "listeners")
    known = _stored(
        model.itemFactors.join(pairs.groupBy(F.col("song").alias("id")).agg(F.count("*").alias("listeners")), "id"), "vectors"
    )
    parts = []
    for start in range(0, total, block):
        rows = known.where((F.col("id") >= start) & (F.col("id") < start + block)).orderBy("id").toPandas()
        vectors = np.stack(rows["features"].to_numpy()).astype(np.float32).T
        base = (popularity * np.log1p(rows["listeners"].to_numpy())).astype(np.float32)
        parts.append(listeners.mapInPandas(_best_of_block(rows["id"].to_numpy(), vectors, base, k), columns))
    best = reduce(DataFrame.union, parts)
    order = Window.partitionBy("user").orderBy(F.desc("score"), "song")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(users, "user").join(songs, "song").select("user_id", "rank", "song_id", "score")
