"""Finds benchmark passages in training texts.

Every run of ten words of a benchmark item is a pattern, and one Aho-Corasick
automaton holds them all.  Each text is normalised to single-spaced folded words
and read once.  Word positions of the hits lead back to character offsets of the
original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import map_texts, read_table
from encore.llm.words import folded_words

WINDOW = 10
# Patterns of one automaton: about 55 characters each, under 200 MB in a task.
PATTERNS = 50_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def item_windows(item: bytes | None, window: int = WINDOW) -> list[str]:
    """The item's runs of ``window`` words, or the whole of a shorter item."""
    words = [w.decode("latin-1") for w in folded_words(item)]
    last = max(1, len(words) - window + 1) if words else 0
    return [f" {' '.join(words[i : i + window])} " for i in range(last)]


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[dict]:
    """Patterns with their items, in blocks of bounded size."""
    patterns: dict[str, set[str | None]] = defaultdict(set)
    rows = benchmark.select(
        F.col(item_id).cast("string"), F.col(text).cast("binary")
    ).toLocalIterator()
    for item, value in rows:
        for pattern in item_windows(value and bytes(value), window):
            patterns[pattern].add(item)
            if len(patterns) == PATTERNS:
                yield patterns
                patterns = defaultdict(set)
    if patterns:
        yield patterns


def _scanner(patterns: dict[str, set[str | None]]):
    automaton = ahocorasick.Automaton()

    def scan(value: bytes | None) -> tuple:
        if automaton.kind == ahocorasick.EMPTY and patterns:  # built in the task, once
            for pattern, items in patterns.items():
                automaton.add_word(pattern, (pattern.count(" ") - 1, items))
            automaton.make_automaton()
        words = folded_words(value)
        text = f" {b' '.join(words).decode('latin-1')} "
        spans: list[list[int]] = []
        found: set[str | None] = set()
        at = word = 0
        for end, (n_words, items) in automaton.iter(text) if patterns else ():
            word += text.count(" ", at, end)  # words that end before this blank
            at = end
            start = word - n_words
            while spans and start <= spans[-1][1]:
                start = min(start, spans.pop()[0])
            spans.append([start, word])
            found |= items
        offsets = []
        if spans:
            places = [m.span() for m in _WORD.finditer(value)]
            offsets = [(places[s][0], places[e - 1][1]) for s, e in spans]
        hits = [
            {"start": s, "end": e, "from_byte": f, "to_byte": t}
            for (s, e), (f, t) in zip(spans, offsets)
        ]
        return len(words), hits, sorted(x for x in found if x is not None)

    return scan


_FIELDS = (
    "n_words long, "
    "hits array<struct<start: long, end: long, from_byte: long, to_byte: long>>, "
    "items array<string>"
)
_MORE = (
    "`words again` long, "
    "`more hits` array<struct<start: long, end: long, from_byte: long, to_byte: long>>, "
    "`more items` array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Benchmark passages in every whole text, one row per row of ``documents``.

    ``hits`` lists covered stretches: first word, word after the last, and the
    same as byte offsets of the original UTF-8 text.  ``items`` lists the ids,
    as strings, of all items with a window in the text.

    A benchmark of more than ``PATTERNS`` windows is scanned in blocks, one
    after another, with the same result; hits of different blocks may overlap.
    Null and empty texts have no words.  Items without words match nothing, and
    items without an id give hits but stay out of ``items``.  Repeated items
    count once.  Other columns are not read.
    """
    blocks = list(_blocks(benchmark, item_id, item_text, window)) or [{}]
    chosen = documents.select(F.col(doc_id), F.col(text).alias("text in scan"))
    found = None
    for left, patterns in zip(range(len(blocks) - 1, -1, -1), blocks):
        source = chosen if found is None else found
        keep = [c for c in source.columns if left or c != "text in scan"]
        if found is None:
            found = map_texts(source, keep, "text in scan", _scanner(patterns), _FIELDS)
            continue
        more = map_texts(source, keep, "text in scan", _scanner(patterns), _MORE)
        found = more.select(
            *[c for c in keep if c not in ("hits", "items")],
            F.concat("hits", "more hits").alias("hits"),
            F.array_union("items", "more items").alias("items"),
        )
    return found


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns."""
    kept = documents
    for patterns in _blocks(benchmark, item_id, item_text, window):
        scan = _scanner(patterns)
        clean = lambda value, scan=scan: (not scan(value)[1],)
        kept = map_texts(kept, documents.columns, text, clean, "`text is clean` boolean")
        kept = kept.where("`text is clean`").select(*documents.columns)
    return kept


def words_hit(hits: Column) -> Column:
    """How many words the stretches cover together, overlaps counted once."""
    step = lambda done, hit: F.struct(
        (done["n"] + F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["at"]))).alias("n"),
        F.greatest(done["at"], hit["end"]).alias("at"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(F.array_sort(hits), zero, step, lambda done: done["n"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark windows, and the items."""
    found = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_hit = words_hit(F.col("hits"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
