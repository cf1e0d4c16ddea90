"""Rearranges texts so that a model learns to fill in a missing middle.

Every text is cut into units: runs of A-Z and a-z, and all other characters one
by one.  Two cuts between units, drawn from a hash of the text's id, part it into
prefix, middle and suffix, and marks tell the parts apart in their new order.

The bytes of a few hundred texts form one wavelet matrix over character classes:
letters inside and at the end of a run, single characters, and the first, inner
and last bytes of longer characters.  Ranks of three classes add up to the units
that end before a place, so bisection on ranks finds the place of any cut, and
ranks of two others give the characters before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"
_INSIDE, _RUN_END, _SINGLE, _FIRST, _INNER, _LAST = range(6)
_BITS = 3
_MOST_BYTES = 4 << 20


class WaveletMatrix:
    """Counts of a symbol before any place, for a sequence of small numbers."""

    def __init__(self, symbols: np.ndarray, bits: int = _BITS):
        self.bits, self.levels = bits, []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(packed) // 8 + 1, np.uint64)
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often the symbol stands before each of the places ``ends``."""
        start = np.zeros(1, np.int64)
        for depth, (words, before, zeros) in enumerate(self.levels):
            ones = lambda at: before[at >> 6] + np.bitwise_count(
                words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            )
            if symbol >> (self.bits - 1 - depth) & 1:
                start, ends = zeros + ones(start), zeros + ones(ends)
            else:
                start, ends = start - ones(start), ends - ones(ends)
        return ends - start


def classes(codes: np.ndarray) -> np.ndarray:
    """The character class of each UTF-8 byte."""
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    inner = (codes & 0xC0) == 0x80
    found = np.full(len(codes), _SINGLE, np.uint8)
    found[letter] = _INSIDE
    found[letter & ~np.append(letter[1:], False)] = _RUN_END
    follows = np.append(inner[1:], False)
    found[follows & ~inner] = _FIRST
    found[follows & inner] = _INNER
    found[~follows & inner] = _LAST
    return found


def cut_texts(texts: list[bytes], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where to cut each text: units, byte offsets (two per text), and characters before them.

    Each of the two ``draws`` of a text, modulo its units + 1, gives the units before a cut.
    """
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    matrix = WaveletMatrix(classes(joined))
    units = lambda at: sum(matrix.rank(symbol, at) for symbol in (_RUN_END, _SINGLE, _LAST))
    characters = lambda at: at - matrix.rank(_INNER, at) - matrix.rank(_LAST, at)
    first = units(starts)
    count = units(ends) - first
    wanted = np.sort(draws % (count[:, None] + 1), axis=1) + first[:, None]
    low, high = np.repeat(starts[:, None], 2, 1), np.repeat(ends[:, None], 2, 1)
    while (low < high).any():
        middle = (low + high) // 2
        enough = units(middle.ravel()).reshape(middle.shape) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    before = characters(low.ravel()).reshape(low.shape) - characters(starts)[:, None]
    return count, low - starts[:, None], before


def _groups(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold few megabytes, or one long text."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and (size + len(text) > _MOST_BYTES or k - start == 512):
            yield start, k
            start, size = k, 0
        size += len(text) + 1
    if texts:
        yield start, len(texts)


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).to_pylist()
        draws = np.stack([batch.column(k).to_numpy() for k in (1, 2)], 1)
        forms = batch.column(3).to_pylist()
        for start, end in _groups(texts):
            rows = []
            count, cuts, before = cut_texts(texts[start:end], draws[start:end])
            for text, form, n, (a, b), (p, m) in zip(
                texts[start:end], forms[start:end], count.tolist(), cuts.tolist(), before.tolist()
            ):
                if not text or any(mark in text for mark in marks):
                    form = "plain"
                parts = [marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]]
                if form == "plain":
                    rows.append((n, form, None, None, text))
                else:
                    order = (1, 0, 2) if form == "spm" else (0, 1, 2)
                    rows.append((n, form, p, m - p, b"".join(parts[k] for k in order)))
            columns = zip(*rows)
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, end - start), *map(pa.array, columns, types)],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def rearrange_texts(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain: int = 10,
    suffix_first: int = 20,
) -> DataFrame:
    """Each text with its middle moved to the end.

    Returns doc_id, n (units), form, prefix_chars, middle_chars and output.
    ``plain`` percent of the texts stay as they are (form plain), and so do empty texts and
    texts that hold a mark themselves; their last two counts are null.  Of the others,
    ``suffix_first`` percent start with the suffix (spm), the rest with the
    prefix (psm).  The choice depends on the id and the seed alone.

    Null texts are empty.  Rows that repeat an id are cut at the same draws.  A
    null id is drawn like an empty one.  Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    form = F.when(draw(2) % 100 >= 100 - plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = documents.select(F.col(doc_id).alias("id"), digest.alias("digest"), body.alias("body"))
    rows = rows.select("id", draw(0).alias("first"), draw(1).alias("second"), form.alias("form"), "body")
    fields = "n long, form string, prefix_chars long, middle_chars long, output binary"
    found = rows.mapInArrow(_rearranged, f"id {rows.schema['id'].dataType.simpleString()}, {fields}")
    return found.withColumn("output", F.col("output").cast("string")).withColumnRenamed("id", "doc_id")


def restored_text(output: Column, form: Column) -> Column:
    """The text that was rearranged into ``output``."""
    parts = F.split(output, MARK, -1)
    prefix, suffix = F.when(form == "spm", 2).otherwise(1), F.when(form == "spm", 1).otherwise(2)
    moved = F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix))
    return F.when(form == "plain", output).otherwise(moved)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of its new form and of the text restored from it."""
    found = rearrange_texts(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
