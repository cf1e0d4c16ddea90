"""Removes long passages that occur more than once in a corpus.

Runs of 35 words are the edges of a De Bruijn graph, and texts are walks over
them.  Neighbouring edges that share their anchor, the 12-word run with the
smallest hash among those inside, form a path.  Equal edges have equal anchors,
so three cases cover all edges:

* An anchor that occurs once: no edge of its path repeats.
* An anchor that always lies in one and the same path: the path does not branch
  there, and all its edges repeat.
* An anchor with different paths: they branch, and their edges are compared one
  by one.

Only anchors, about one for every twelve words, and the edges of branching paths
are shuffled.  What repeats goes back to the texts by source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table, stored
from encore.llm.words import run_hashes, word_hashes

WINDOW, ANCHOR = 35, 12


def paths(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The paths of a text: first edge, number of edges, anchor and a hash of all words."""
    n = len(words) - WINDOW + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    at = np.arange(len(words) - ANCHOR + 1)
    runs = run_hashes(words, at, at + ANCHOR)
    inside = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1)
    place = inside.argmin(1) + np.arange(n)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    ends = np.append(starts[1:], n)
    whole = run_hashes(words, starts, ends + WINDOW - 1)
    return starts, ends - starts, runs[place[starts]].view(np.int64), whole.view(np.int64)


def _all_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "mark", "at", "anchor", "path"]
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            found = [paths(word_hashes(t.as_py())) for t in part.column(2)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            starts, counts, anchors, whole = (np.concatenate(x) for x in zip(*found))
            columns = [part.column(0).take(row), part.column(1).take(row), starts * 64 + counts, anchors, whole]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _branching_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            words = word_hashes(batch.column(2)[k].as_py())
            ranges = np.array(batch.column(3)[k].as_py(), np.int64)
            first, count = ranges >> 6, ranges & 63
            at = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            edges = run_hashes(words, at, at + WINDOW).view(np.int64)
            ids = [pa.array([batch.column(i)[k].as_py()] * len(at), batch.column(i).type) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(at), pa.array(edges)], ["id", "mark", "at", "edge"]
            )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop all words that the listed ranges of edges cover."""
    for batch in batches:
        for k in range(batch.num_rows):
            words = (batch.column(2)[k].as_py() or b"").split()
            ranges = np.array(batch.column(3)[k].as_py() or [], np.int64)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, ranges >> 6, 1)
            np.add.at(change, (ranges >> 6) + (ranges & 63) + WINDOW - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = b" ".join(compress(words, keep.tolist())).decode(errors="replace")
            removed = len(words) - int(keep.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(k, 1), pa.array([len(words)]), pa.array([removed]), pa.array([kept])],
                ["id", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the words that lie in a repeated run of 35 words.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one
    blank).  A run repeats if its words also stand anywhere else in the corpus,
    in the same text too, and every copy goes.  Words are runs without white
    space, compared as they are by 64-bit hashes.

    Null and empty texts have no words; shorter texts have no runs.  Repeated
    rows are copies of each other.  Ids are integers and may be null or repeat.  Bytes that
    are not valid UTF-8 stay as U+FFFD.  Other columns are not read.
    """
    key = ["id", "mark"]
    texts = documents.select(
        F.col(doc_id).cast("long").alias("id"),
        F.hash(F.col(doc_id), F.col(text)).alias("mark"),
        F.col(text).cast("binary").alias("text"),
    )
    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["mark"] == b["mark"])
    found = texts.mapInArrow(_all_paths, "id long, mark int, at long, anchor long, path long")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("path") != F.max("path")).alias("branching")
    )
    repeated = found.drop("path").join(anchors.where("n > 1").drop("n"), "anchor")
    repeated = stored(repeated.select(*key, "at", "branching"), "repeated-paths")

    branching = repeated.where("branching").groupBy(*key).agg(F.collect_set("at").alias("ranges"))
    walks = texts.join(branching, same(texts, branching)).select(texts["*"], "ranges")
    edges = walks.mapInArrow(_branching_edges, "id long, mark int, at long, edge long")
    edges = stored(edges, "branching-edges")
    again = edges.groupBy("edge").count().where("count > 1").select("edge")
    single = edges.join(again, "edge").select(*key, (F.col("at") * 64 + 1).alias("at"))

    ranges = repeated.where("not branching").select(*key, "at").union(single)
    ranges = stored(ranges.groupBy(*key).agg(F.collect_set("at").alias("ranges")), "repeated-ranges")
    whole = texts.join(ranges, same(texts, ranges), "left").select(texts["*"], "ranges")
    result = whole.mapInArrow(_without, "id long, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to repeated passages, and a digest of the rest."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
