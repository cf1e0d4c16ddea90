"""Scores texts for toxicity by how well they compress.

Two zstandard dictionaries are trained: one on ordinary text, one on what is
typical of toxic text: words, and phrases of otherwise ordinary words.  They
share an ordinary background and have equal size.  A word, or a window of several
words, that compresses clearly better with the toxic dictionary than with the
ordinary one holds toxic wording.  How often and how strongly that
happens in a text is turned into a probability by a regression on labelled rows
that the dictionaries have not seen.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.learning import fit_logistic, fold, labelled_sample, probability, sampled_texts
from encore.llm.tables import map_texts, read_table
from encore.llm.words import folded_text, mix, word_hashes

# Words in a window that is searched for phrases, and in the longest phrase.
WINDOW = 6
LONGEST = 3
# Training rows per label, and the longest text among them, in bytes.
PER_LABEL = 2000
MOST_BYTES = 100_000
_BACKGROUND = 12_000
_MARGINS = (2, 3, 4, 5, 6)
_LEAD = 100
_KNOWN = 200_000  # words whose result a task remembers


class CompressionDistance:
    """Compares windows of words under a toxic and an ordinary dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes, phrases: bool = False):
        self.dictionaries = toxic, ordinary
        self.phrases = phrases

    def __getstate__(self):
        return {"dictionaries": self.dictionaries, "phrases": self.phrases}

    @cached_property
    def _compressors(self):
        settings = zstandard.ZstdCompressionParameters(
            window_log=16, hash_log=15, chain_log=15, search_log=5, min_match=5, target_length=32,
            strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_dict_id=False, write_checksum=False,
        )
        made = []
        for content in self.dictionaries:
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
        return made

    @cached_property
    def _known(self) -> dict[bytes, int]:
        return {}

    def _saving(self, window: bytes) -> int:
        """Bytes saved by the toxic dictionary.

        Stretches that both dictionaries hold stand around every window.  They
        keep the block above the gain under which zstandard stores it raw, and
        the window away from the last bytes, where it looks for no matches.
        """
        toxic, ordinary = self._compressors
        shared = self.dictionaries[0][-2 * _LEAD :]
        window = b"%s %s %s" % (shared[:_LEAD], window, shared[_LEAD:])
        return len(ordinary.compress(window)) - len(toxic.compress(window))

    def features(self, text: bytes | None) -> list[float]:
        """How many bytes words and windows save with the toxic dictionary: shares above margins, most, mean.

        Windows overlap by all but one word of the longest phrase, so none is
        cut.  Without toxic phrases to look for, they count as saving nothing.
        """
        words = folded_text(text).split()
        known, saving = self._known, self._saving
        saved = np.zeros(max(1, len(words)))
        for k, word in enumerate(words):
            if word not in known:
                if len(known) >= _KNOWN:
                    known.clear()
                known[word] = saving(word)
            saved[k] = known[word]
        starts = range(0, max(1, len(words) - LONGEST + 1), WINDOW - LONGEST + 1) if self.phrases else [0]
        windows = np.zeros(len(starts))
        if self.phrases:
            windows[:] = [saving(b" ".join(words[k : k + WINDOW])) for k in starts]
        return [*_summary(saved), *_summary(windows), 10 / (10 + len(saved))]


def _summary(saved: np.ndarray) -> list[float]:
    shares = [float(np.mean(saved >= m)) for m in _MARGINS]
    return [*np.sqrt(shares), *shares, saved.max() / 10, saved.mean() / 10]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    runs = words[: max(0, len(words) - size + 1)]
    for k in range(1, size):
        runs = mix(runs * np.uint64(3) + words[k : k + len(runs)])
    return runs


def _contexts(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, with the number of different words that it follows.

    Copies of a text repeat contexts, so wording that spread by copying does not
    count as typical.
    """
    pairs = []
    for words in texts:
        runs = _runs(words, size)[1:]
        pairs.append(np.stack([runs, mix(words[: len(runs)]) ^ runs]))
    if not pairs:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs, both = np.concatenate(pairs, axis=1)
    _, firsts = np.unique(both, return_index=True)
    return np.unique(runs[firsts], return_counts=True)


def _typical(toxic: list[bytes], ordinary: list[bytes], odds: float = 20.0) -> list[list[bytes]]:
    """Words, then phrases of other words, with many toxic contexts and hardly any ordinary ones.

    There is one list for the words and one for each length of phrase, longest
    first, with the most telling last.
    """
    texts = [folded_text(t) for t in toxic]
    hashes, others = [word_hashes(t) for t in texts], [word_hashes(folded_text(t)) for t in ordinary]
    covered = [np.zeros(len(h) + 1, np.int64) for h in hashes]
    result = []
    for size in (1, *range(LONGEST, 1, -1)):
        runs, counts = _contexts(hashes, size)
        there = dict(zip(*(x.tolist() for x in _contexts(others, size))))
        many = counts >= max(5, 0.02 * len(toxic))
        wanted = {
            run: count
            for run, count in zip(runs[many].tolist(), counts[many].tolist())
            if (count + 0.1) * max(1, len(ordinary)) >= odds * (there.get(run, 0) + 0.1) * max(1, len(toxic))
        }
        found: dict[bytes, int] = {}
        keys = np.array(list(wanted), np.uint64)
        for text, h, cover in zip(texts, hashes, covered):
            here = _runs(h, size)
            before = np.concatenate([[0], np.cumsum(cover[:-1] > 0)])
            free = before[size:][: len(here)] == before[: len(here)]
            places = np.flatnonzero(np.isin(here, keys) & free)
            words = text.split() if len(places) else []
            for at in places.tolist():
                found[b" ".join(words[at : at + size])] = wanted[int(here[at])]
                cover[at : at + size] = 1
        result.append(sorted(found, key=lambda w: (found[w], w)))
    return result


def _trained(texts: list[bytes], size: int) -> bytes:
    """Dictionary content for the texts; for too few texts, the texts themselves."""
    samples = [b" ".join(folded_text(t).split()) for t in texts]
    try:
        content = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        content = b" ".join(samples)
    return content[-size:].rjust(size)


def train(rows: list[tuple[bytes, int, float]]) -> tuple[CompressionDistance, np.ndarray, float]:
    """Dictionaries from two thirds of the rows (text, toxic, weight), thresholds from the rest."""
    fit = [r for k, r in enumerate(rows) if k % 3]
    toxic = [t for t, y, _ in fit if y]
    ordinary = [t for t, y, _ in fit if not y]
    words, *phrases = _typical(toxic, ordinary)
    phrases = [p for of_size in phrases for p in of_size]
    typical = b" " + b" ".join(phrases + words)[-_BACKGROUND:] + b" "
    content = _trained(ordinary, _BACKGROUND + len(typical))
    shared = content[len(typical) :]
    distance = CompressionDistance(typical + shared, content, bool(phrases))
    held = rows[::3]
    if not held:
        return distance, np.zeros(len(distance.features(b""))), -1.0
    x = np.array([distance.features(t) for t, _, _ in held])
    y, weight = np.array([y for _, y, _ in held]), np.array([w for _, _, w in held])
    return distance, *fit_logistic(x, y, weight, ridge=1e-5, steps=3000)


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_label: int = PER_LABEL,
) -> DataFrame:
    """The probability that each whole text is toxic: doc_id and score.

    ``labels`` has doc_id and a label of 0 or 1 for some texts.  At most
    ``per_label`` rows of each label train the model, none with a text of over
    ``MOST_BYTES`` bytes.  Labels of absent texts and null labels are ignored.
    Null and empty texts get the score of a text without toxic windows.
    Without usable labels every score is below one half.  Repeated rows get
    equal scores, and other columns are not read.
    """
    score = _scorer(documents, labels, doc_id, text, label, per_label)
    return map_texts(documents, [doc_id], text, score, "score double")


def _scorer(documents: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_label: int):
    sample = labelled_sample(labels, doc_id, label, per_label)
    rows = sampled_texts(documents, sample, doc_id, text, MOST_BYTES)
    rows = rows.orderBy(F.xxhash64("key", "text"), "text", "label").collect()
    distance, weights, start = train([(r["text"].encode(), int(r["label"]), r["weight"]) for r in rows])

    def score(value: bytes | None) -> tuple:
        return (float(probability(np.dot(distance.features(value), weights) + start)),)

    return score


def drop_toxic(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """The rows whose text scores below one half, with all their columns."""
    score = _scorer(documents, labels, doc_id, text, label, PER_LABEL)
    scored = map_texts(documents, documents.columns, text, score, "`toxicity of text` double")
    return scored.where(F.col("toxicity of text") < 0.5).select(*documents.columns)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = score_toxicity(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out)
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
