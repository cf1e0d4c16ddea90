"""Tells the language of texts with string kernels.

Two texts are alike as far as they hold the same character runs of one to four
bytes: K(x, z) = |X and Z| / sqrt(|X| |Z|), where X and Z are the sets of runs
present (runs share 2**14 hashed places).  A few hundred landmark texts stand
for the training rows (Nystroem's approximation), and kernel ridge regression
learns one score per language against the rest.  As K is an inner product,
landmarks and coefficients fold into one matrix, and a batch of texts is scored
by one matrix product.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.learning import fold, labelled_sample, sampled_texts
from encore.llm.tables import map_slices, read_table

PLACES = 1 << 14
# Training rows in all, landmarks among them, and the longest text of one, in bytes.
MOST_ROWS = 3000
LANDMARKS = 300
MOST_BYTES = 100_000
UNKNOWN = "und"

_SHARP = 12.0


def _presence(text: str) -> np.ndarray:
    """A unit vector over hashed runs of one to four bytes, equal weight for each run present."""
    codes = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    found = np.zeros(PLACES, np.float32)
    run = np.zeros(len(codes), np.uint32)
    for n in range(4):
        if n >= len(codes):
            break
        run = run[: len(codes) - n] * np.uint32(257) + codes[n:] + np.uint32(1)
        found[(run * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return found / np.sqrt(max(1.0, found.sum()))


def train(rows: list[tuple[str, str]], ridge: float = 1e-3) -> tuple[list[str], np.ndarray]:
    """The languages and the matrix that scores them, from (text, language) rows."""
    languages = sorted({label for _, label in rows})
    if not rows:
        return languages, np.zeros((PLACES, 0), np.float32)
    x = np.stack([_presence(text) for text, _ in rows])
    y = np.array([[label == one for one in languages] for _, label in rows], np.float64)
    marks = x[:: max(1, -(-len(x) // LANDMARKS))]
    near = (x @ marks.T).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    # Every language counts alike, however many rows it has.
    weight = (y / y.sum(0)).sum(1)[:, None]
    left = near.T @ (weight * near) + ridge * among + 1e-8 * np.eye(len(marks))
    return languages, (marks.T @ np.linalg.solve(left, near.T @ (weight * y))).astype(np.float32)


def identify_languages(
    documents: DataFrame,
    examples: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    most_rows: int = MOST_ROWS,
) -> DataFrame:
    """The language of each whole text: doc_id, lang_pred and score (0 to 1).

    ``examples`` has texts with their languages.  At most ``most_rows`` of them
    train the model, equally many per language, none with a text of over
    ``MOST_BYTES`` bytes; rows with a null text or language are left out.
    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts when there are no examples.  Repeated rows get equal results, and
    other columns are not read.
    """
    kinds = examples.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    each = max(1, most_rows // max(1, kinds.select(language).distinct().count()))
    sample = labelled_sample(kinds, doc_id, language, each)
    rows = sampled_texts(kinds.select(doc_id, text), sample, doc_id, text, MOST_BYTES)
    rows = rows.orderBy(F.xxhash64("key", "text"), "text", "label").collect()
    languages, matrix = train([(r["text"], r["label"]) for r in rows])

    def score(texts: list[bytes | None]) -> list[tuple]:
        whole = [(t or b"").decode("utf-8", "replace") for t in texts]
        if not languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        found = np.stack([_presence(t) for t in whole]) @ matrix
        share = np.exp(_SHARP * (found - found.max(1, keepdims=True)))
        best, top = found.argmax(1), 1.0 / share.sum(1)
        return [
            (languages[k], float(p)) if any(map(str.isalpha, t)) else (UNKNOWN, 0.0)
            for t, k, p in zip(whole, best, top)
        ]

    return map_slices(documents, [doc_id], text, score, "lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
