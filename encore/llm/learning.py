"""Labelled samples and logistic regression for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PARTS = 64


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label, chosen by a hash of the key.

    Returns key, label and weight: how many rows of the label each chosen one
    stands for.  Null labels are left out.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label is not null")
    counts = rows.groupBy("label").count()
    # The first of each label are among the first of its parts, so no task ranks a whole label.
    chosen = rows.withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(_PARTS)))
    for group in (["label", "part"], ["label"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("key"), "key"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    weight = F.col("count") / F.least("count", F.lit(per_label))
    return chosen.join(counts, "label").select("key", "label", weight.alias("weight"))


def sampled_texts(
    documents: DataFrame, sample: DataFrame, doc_id: str, text: str, most_bytes: int
) -> DataFrame:
    """The sample with its texts.  Null texts drop out.

    Of a text longer than ``most_bytes``, a stretch of a quarter as many characters is
    taken, from a place that depends on its key.
    """
    texts = documents.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).where("text is not null")
    size = most_bytes // 4  # characters have at most four bytes
    start = 1 + F.pmod(F.xxhash64("key"), F.greatest(F.lit(1), F.length("text") - size))
    part = F.substring("text", start.cast("int"), F.lit(size))
    texts = texts.withColumn("text", F.when(F.octet_length("text") <= most_bytes, F.col("text")).otherwise(part))
    return texts.join(F.broadcast(sample), "key")  # at most per_label rows of each label


def fold(doc_id: Column, parts: int) -> Column:
    """The part, from 0, that a row belongs to by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-4, steps: int = 500
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression, by accelerated gradient steps."""
    share = (weight / weight.sum()).astype(np.float32)
    x = x.astype(np.float32)
    # Power iteration gives the largest curvature, and so a safe step size.
    v = np.ones(x.shape[1] + 1, np.float32)
    for _ in range(20):
        z = share * (x @ v[:-1] + v[-1])
        v = np.append(z @ x, z.sum())
        size = float(np.linalg.norm(v)) or 1.0
        v /= size
    rate = 1.0 / (0.25 * 1.1 * size + ridge)
    now = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(steps):
        wrong = share * (probability(x @ ahead[:-1] + ahead[-1]) - y)
        slope = np.append(wrong @ x + ridge * ahead[:-1], wrong.sum())
        before, now = now, (ahead - rate * slope).astype(np.float32)
        ahead = now + np.float32(k / (k + 3)) * (now - before)
    return now[:-1], float(now[-1])


def probability(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -30, 30)))
