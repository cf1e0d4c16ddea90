"""Groups near-duplicate texts with SetSketch registers.

A text is the set of its shingles, runs of a few words.  Its sketch has 240 registers; each holds
the smallest of exponentially distributed hashes over the set, on a logarithmic
scale cut off at both ends.  Sketches of parts merge by taking the larger
register, and two registers agree about as often as the sets overlap.

Texts that agree in all six registers of any of forty bands are candidates.
Their similarity is first estimated from both sketches by maximum likelihood,
given the set sizes.  What may reach the threshold is confirmed on full sets.

Texts with equal sets are one class from the start.  Each band bucket has a few
pivots, and every text is first compared with those that it shares most buckets
with.  Most of a large group is then connected, and only pairs that are not
connected yet are compared further, so a large group of copies never becomes all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.tables import hinted, map_texts, read_table, stored
from encore.llm.words import mix, word_hashes

BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
PERCENT = 80
SHINGLE = 5  # words
_BASE = 1.001
_HIGHEST = 65_535
_MULTIPLIERS = np.random.default_rng(8).integers(1, 2**63, (REGISTERS, 1), dtype=np.uint64) | np.uint64(1)
# Pivots that a text is compared with first; all that they leave apart is compared later.
_NEAREST = 4
# A pair is dropped unread if an estimate this far below the threshold would be
# a deviation of more than five standard errors.
_SLACK = 5 * np.sqrt(PERCENT / 100 * (1 - PERCENT / 100) / REGISTERS)
# A set's parity map tells for each of 1024 cells whether an odd number of its hashes lie
# there.  Shared hashes cancel out, so two maps never differ in more cells than the
# sets have hashes that are not shared: a bound that drops pairs for certain.
_CELL_BITS = 10


def shingles(text: bytes | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z lower-cased.

    A shorter text that has words is one run.
    """
    words = word_hashes(text.lower() if text else b"")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = words[: len(words) - size + 1]
    for k in range(1, size):
        runs = mix(runs * np.uint64(3) + words[k : len(words) - size + 1 + k])
    return np.unique(runs)


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes; empty sets have zeros."""
    least = np.full(REGISTERS, 2**32, np.uint64)
    for at in range(0, len(found), 1024):
        values = (found[at : at + 1024] * _MULTIPLIERS) >> np.uint64(32)
        np.minimum(least, values.min(1), out=least)
    times = -np.log1p(-np.minimum((least + 0.5) / 2**32, 1 - 1e-12))
    levels = np.floor(1 - np.log(times) / np.log(_BASE))
    return np.clip(levels, 0, _HIGHEST).astype("<u2") if len(found) else np.zeros(REGISTERS, "<u2")


def parity_map(found: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the hashes, as 64-bit numbers."""
    cells = np.bincount((found >> np.uint64(64 - _CELL_BITS)).astype(np.int64), minlength=1 << _CELL_BITS)
    return np.packbits((cells & 1).astype(bool)).view("<i8")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sets from their registers and sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - above - below
    size_a, size_b = size_a[:, None].astype(float), size_b[:, None].astype(float)
    similar = np.linspace(0.005, 0.995, 199)[None, :]
    shared = similar * (size_a + size_b) / (1 + similar)
    only_a, only_b = np.maximum(size_a - shared, 1e-9), np.maximum(size_b - shared, 1e-9)
    union = size_a + size_b - shared
    fit = above * np.log(only_a / union) + below * np.log(only_b / union) + equal * np.log(similar)
    return similar[0, fit.argmax(1)]


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, size_a, size_b, one, other = batch.columns
        if batch.num_rows:
            registers = [
                np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(-1, REGISTERS) for x in (one, other)
            ]
            likely = estimate(*registers, size_a.to_numpy(), size_b.to_numpy())
            keep = pa.array(likely >= PERCENT / 100 - _SLACK)
            yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, one, other = batch.columns
        keep = []
        for x, y in zip(one, other):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        keep = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], ["a", "b"])


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    side = lambda df, key, *columns: df.select(
        F.col("id").alias(key), *[F.col(c).alias(f"{c} {key}") for c in columns]
    )
    known = (
        pairs.join(side(classes, "a", "size", "registers"), "a")
        .join(side(classes, "b", "size", "registers"), "b")
        .select("a", "b", "size a", "size b", "registers a", "registers b")
    )
    near = stored(known.mapInArrow(_hopeful, "a long, b long"), "near-pairs")
    needed = near.select(F.col("a").alias("id")).union(near.select(F.col("b").alias("id"))).distinct()
    needed = texts.join(hinted(stored(needed, "near-ids")), "id")
    sets = map_texts(needed, ["id"], "text", lambda t: (shingles(t, shingle).tobytes(),), "shingles binary")
    sets = stored(sets.dropDuplicates(["id"]), "near-sets")
    full = near.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b")
    full = full.select("a", "b", "shingles a", "shingles b")
    return stored(full.mapInArrow(_confirmed, "a long, b long"), "near-links")


def group_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE
) -> DataFrame:
    """The group of each text: doc_id, n_shingles and component_id, the group's smallest id.

    Two texts are linked if their sets of runs of ``shingle`` words have a Jaccard
    similarity of at least 0.8, and a group is all that links connect.  Null texts and
    texts without words have no shingles and are groups of their own.  Ids are
    integers.  Rows that repeat an id share a group; rows without an id are in
    the group that their text belongs to, or in none (null) if no row of it has
    an id.  Other columns are not read.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(value: bytes | None) -> tuple:
        found = shingles(value, shingle)
        mark = [int(mix(found ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
        registers = sketch(found)
        return len(found), *mark, parity_map(found).tolist(), registers.tobytes() if len(found) else None

    fields = "size long, mark_1 long, mark_2 long, bits array<long>, registers binary"
    rows = stored(map_texts(texts, ["id"], "text", describe, fields), "near-sketches")
    marks = ["size", "mark_1", "mark_2"]
    classes = rows.where("size > 0 and id is not null").groupBy(*marks)
    classes = classes.agg(
        F.min("id").alias("id"), F.first("bits").alias("bits"), F.first("registers").alias("registers")
    )
    classes = stored(classes, "near-classes")

    band = "xxhash64(k, substring(registers, k * {0} + 1, {0}))".format(2 * ROWS)
    keys = F.expr(f"transform(sequence(0, {BANDS - 1}), k -> {band})")
    buckets = classes.select(F.explode(keys).alias("key"), "id")
    chosen = [F.min("id")] + [F.min_by("id", F.xxhash64("id", F.lit(k))) for k in (1, 2, 3)]
    shared = buckets.groupBy("key").agg(F.array(*chosen).alias("pivots"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select("key", "pivots")
    buckets = stored(buckets.join(shared, "key"), "near-buckets")

    # The more buckets a text shares with a pivot, the more alike they are.
    pairs = buckets.select(F.explode("pivots").alias("pivot"), "id").where("id != pivot")
    pairs = pairs.groupBy("id", "pivot").agg(F.count("*").alias("n")).groupBy("id")
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("n", "pivot")), asc=False), 1, _NEAREST)
    pairs = pairs.agg(nearest.alias("nearest")).select("id", F.explode("nearest.pivot").alias("pivot"))
    pairs = pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    links = _links(pairs, classes, texts, shingle)
    groups = connected_components(links)

    # What the pivots left apart: all that is outside of its bucket's first pivot's group, against the bucket.
    first = groups.select(F.col("id").alias("pivot"), F.col("component").alias("main"))
    parts = (
        buckets.select("key", "id", F.col("pivots")[0].alias("pivot"))
        .join(groups, "id", "left")
        .join(first, "pivot", "left")
        .join(classes.select("id", "size", "bits"), "id")
        .select(
            "key", "id", "size", "bits",
            F.coalesce("component", "id").alias("part"),
            F.coalesce("main", "pivot").alias("main"),
        )
    )
    parts = stored(parts.withColumn("apart", F.col("part") != F.col("main")), "near-parts")
    left = parts.where("apart").select(*[F.col(c).alias(f"{c}_a") for c in ("key", "id", "size", "bits", "part")])
    words = range((1 << _CELL_BITS) // 64)
    differing = sum(F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits")[k])) for k in words)
    rest = left.withColumnRenamed("id_a", "a").join(
        parts,
        (F.col("key_a") == F.col("key"))
        & (F.col("part_a") != F.col("part"))
        & (100 * F.least("size_a", "size") >= PERCENT * F.greatest("size_a", "size"))
        & ((100 + PERCENT) * differing <= (100 - PERCENT) * (F.col("size_a") + F.col("size")))
        & (~F.col("apart") | (F.col("a") < F.col("id"))),
    )
    rest = rest.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    links = links.union(_links(rest, classes, texts, shingle))
    groups = connected_components(links)

    whole = classes.select(*marks, F.col("id").alias("first")).join(
        groups.select(F.col("id").alias("first"), "component"), "first", "left"
    )
    whole = whole.select(*marks, F.coalesce("component", "first").alias("component"))
    return rows.join(whole, marks, "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE
) -> DataFrame:
    """The rows whose id is the smallest of their group, with all their columns.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    groups = group_near_duplicates(documents, doc_id, text, shingle)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("id to drop")).distinct()
    gone = hinted(stored(gone, "near-dropped"))
    return documents.join(gone, documents[doc_id] == gone["id to drop"], "left_anti")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document by its word pairs, and whether it stays for its group."""
    found = group_near_duplicates(read_table(spark, folder, "documents"), shingle=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
