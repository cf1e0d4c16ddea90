"""Keeps or drops texts by quality.

Two plain rules drop texts that are too short or repeat themselves.  A logistic
regression judges the rest.  Its features are hashed words, word pairs and
character runs; it learns from labelled rows, and rows that it has not learned
from set its probabilities.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.learning import fit_logistic, labelled_sample, probability, sampled_texts
from encore.llm.tables import map_texts, read_table
from encore.llm.words import mix, run_hashes, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 0.5
LEAST_QUALITY = 0.5
# Training rows per label, and the longest text among them, in bytes.
PER_LABEL = 1500
MOST_BYTES = 100_000

_BITS = 12
_SYMBOLS = b"#*$%&|<>"
_NOT_IN_WORDS = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])


def text_features(text: bytes, words: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed character runs, words and word pairs."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = codes[:-2] * np.uint32(66049) + codes[1:-1] * np.uint32(257) + codes[2:]
    places = [(runs * np.uint32(2654435761)) >> np.uint32(32 - _BITS)]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    places += [x >> np.uint64(65 - _BITS) for x in (words, pairs)]
    parts = [
        np.bincount(p.astype(np.int64), minlength=1 << bits) / max(1, len(p))
        for p, bits in zip(places, (_BITS, _BITS - 1, _BITS - 1))
    ]
    return np.sqrt(np.concatenate(parts)).astype(np.float32)


def text_counts(text: bytes | None, words: np.ndarray) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines, and words in repeated runs of three."""
    text = text or b""
    chars = len(text.translate(None, _NOT_IN_WORDS))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    repeated = np.zeros(len(words), bool)
    if len(words) > 3:
        starts = np.arange(len(words) - 2)
        _, kind, count = np.unique(run_hashes(words, starts, starts + 3), return_inverse=True, return_counts=True)
        again = count[kind] > 1
        for k in range(3):
            repeated[k : len(words) - 2 + k] |= again
    return chars, symbols, len(lines) - len(set(lines)), int(repeated.sum())


def train(rows: list[tuple[bytes, int, float]]) -> tuple[np.ndarray, float]:
    """Weights and intercept from (text, good, weight); every third row calibrates them."""
    if not rows:
        return np.zeros(1 << (_BITS + 1), np.float32), 0.0
    x = np.stack([text_features(text, word_hashes(text)) for text, _, _ in rows])
    y, weight = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    held = np.arange(len(rows)) % 3 == 0
    weights, start = fit_logistic(x[~held], y[~held], weight[~held], ridge=1e-5)
    margin = x[held] @ weights + start
    slope, shift = fit_logistic(margin[:, None], y[held], weight[held], ridge=1e-3)
    return weights * max(slope[0], 0.0), start * max(slope[0], 0.0) + shift


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_label: int = PER_LABEL,
) -> DataFrame:
    """Counts, rule results and the probability of good quality of each whole text.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, quality (0 to 1) and kept.  ``base_failed`` marks texts with
    under ``LEAST_WORDS`` words or with over half of their words in repeated
    runs of three.

    ``labels`` has doc_id and a label of 0 or 1 for some texts.  At most
    ``per_label`` rows of each label train the model, none with a text of over
    ``MOST_BYTES`` bytes.  Labels of absent texts and null labels are ignored.
    Null and empty texts have no words and fail.  Repeated rows get equal
    results, and other columns are not read.
    """
    sample = labelled_sample(labels, doc_id, label, per_label)
    rows = sampled_texts(documents, sample, doc_id, text, MOST_BYTES)
    rows = rows.orderBy(F.xxhash64("key", "text"), "text", "label").collect()
    weights, start = train([(r["text"].encode(), int(r["label"]), r["weight"]) for r in rows])

    def judge(value: bytes | None) -> tuple:
        words = word_hashes(value)
        counts = text_counts(value, words)
        failed = len(words) < LEAST_WORDS or counts[3] > MOST_REPEATED * len(words)
        good = float(probability(np.dot(text_features(value or b"", words), weights) + start))
        return len(words), *counts, failed, good, not failed and good >= LEAST_QUALITY

    return map_texts(
        documents,
        [doc_id],
        text,
        judge,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, quality double, kept boolean",
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to keep, learned from all quality labels."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
