"""Removes lines that nearly repeat an earlier line of the corpus.

A line is the set of its words, and two lines match at a Jaccard similarity of
at least 0.8.  The join is exact.  Words are ordered by rarity over the whole
corpus, and matching lines must share one of their first, rarest words (the
prefix).  Lines of too different length, or whose shared word stands too late to
leave enough in common, are passed over.  So are lines whose parity maps differ
in more bits than similar lines can have differing words.  The rest is verified
word by word.

Equal lines are one set from the start.  Each set is first compared with the
earliest set under each of four of its prefix words.  Only sets without a match
go on to be compared with all earlier ones under all prefix words, so that a
much-copied line hardly ever meets all its copies.  Each step's shuffle files are
deleted at its end.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import hinted, read_table, shuffles_freed, stored

_PLACES = 1 << 16
_HEADS = 4
_SPACES = "[\\x20\\x09-\\x0D]+"


def _pieces(line: Column) -> Column:
    """The words of a line, and empty strings.  Splitting at blanks alone needs no pattern, which is faster."""
    other = line.contains("\t") | line.contains("\v") | line.contains("\f") | line.contains("\r")
    return F.when(other, F.split(line, _SPACES)).otherwise(F.split(line, " "))


def _words(line: Column) -> Column:
    return F.array_distinct(F.array_remove(_pieces(line), ""))


def _lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(
        F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("line", "content")
    )


def _parity_map(words: str, chosen: Callable[[Column], Column]) -> Column:
    """64 bits: whether an odd number of the hashes of all chosen words fall on each.

    Shared words cancel out, so two maps never differ in more bits than the
    lines have words that are not shared.
    """
    bit = lambda h: F.call_function("shiftleft", chosen(h), h.bitwiseAND(63).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))


def _rarity(lines: DataFrame) -> Column:
    """An array that gives each of 2**16 hashed word places the magnitude of its count.

    Any order of words makes the join exact; this one is short enough to stand
    in the plan, and it puts all frequent words last.
    """
    place = F.xxhash64("word").bitwiseAND(_PLACES - 1).cast("int")
    words = lines.select(F.explode(_pieces(F.col("content"))).alias("word"))
    counts = dict(words.groupBy(place.alias("place")).count().collect())
    sizes = ",".join(str(min((counts.get(k, 0) ** 3).bit_length(), 127)) for k in range(_PLACES))
    return F.split(F.lit(sizes), ",").cast("array<int>")


def find_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines that match an earlier one: doc_id, line (from 0) and exact.

    Earlier means a smaller (doc_id, line).  ``exact`` tells lines whose words
    all stand in an earlier line and the other way round from merely similar ones.

    Null and empty texts and lines without words match nothing.  Rows that
    repeat an id share their places: equal lines there are one, and different
    ones are told apart by a hash.
    A null id is smaller than all others.  Other columns are not read.
    """
    with shuffles_freed(documents.sparkSession):
        return _find(documents, doc_id, text)


def _find(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    lines = _lines(documents, doc_id, text)
    rarity = _rarity(lines)
    # Never null, so that Spark sorts plain numbers.
    rank = lambda h: F.coalesce(F.get(rarity, h.bitwiseAND(_PLACES - 1).cast("int")), F.lit(0)).cast("long")
    ranked = lambda h: F.shiftleft(rank(h), 56).bitwiseOR(h.bitwiseAND((1 << 56) - 1))
    # Hashed before repeats are removed: Spark compares numbers faster than strings.
    hashed = F.transform(_pieces(F.col("content")), lambda w: F.xxhash64(w))
    ordered = F.array_distinct(F.sort_array(F.transform(hashed, ranked)))
    size = F.size("ordered")
    # One map of all words and one of half of them: together they tell as much as a map of 128 bits.
    half = _parity_map("ordered", lambda h: F.shiftright(h, 6).bitwiseAND(1))
    sets = (
        lines.where(F.col("content").rlike("[^\\x20\\x09-\\x0D]"))
        .select(
            F.struct("doc_id", "line").alias("at"),
            F.array_remove(ordered, ranked(F.xxhash64(F.lit("")))).alias("ordered"),
        )
        .select(
            "at",
            size.alias("size"),
            F.xxhash64("ordered").alias("key"),
            _parity_map("ordered", lambda h: F.lit(1).cast("long")).alias("bits"),
            half.alias("more"),
            F.transform(F.slice("ordered", 1, F.floor(size / 5).cast("int") + 1), lambda h: F.hash(h)).alias("prefix"),
        )
    )
    rows = stored(sets, "line-sets")
    same = ["key", "size", "bits", "more"]
    first = rows.groupBy(*same).agg(F.min("at").alias("at"), F.first("prefix").alias("prefix"), F.count("*").alias("n"))
    # Numbers that rise with the place: short, so that the joins below move little.
    first = stored(first.orderBy("at", "key").withColumn("number", F.monotonically_increasing_id()), "line-firsts")
    copied = first.where("n > 1").select(*same, F.col("at").alias("first"))
    copies = rows.select("at", *same).join(copied, same).where("at > first").select("at")

    # Those of the smallest hashes: the rarest words of a near copy are often the ones that were changed.
    few = F.slice(F.sort_array("prefix"), 1, _HEADS)
    some = first.select("number", "size", "bits", "more", "prefix", F.lit(1).alias("open"), F.explode(few).alias("word"))
    some = _entries(some, (F.array_position("prefix", F.col("word")) - 1).cast("int").alias("place"), F.col("word"))
    matches = _verified(_candidates(_heads(some), some), first, documents, doc_id, text)
    met = hinted(matches.withColumn("met", F.lit(1)), 1_000_000)
    rest = first.join(met, "number", "left").withColumn("open", F.when(F.col("met").isNull(), 1).otherwise(0))
    entries = _entries(rest, F.posexplode("prefix").alias("place", "word"))
    matches = matches.union(_verified(_candidates(entries, entries), first, documents, doc_id, text))
    similar = first.join(hinted(matches, 1_000_000), "number", "left_semi").select("at", F.lit(False))
    return copies.select("at", F.lit(True).alias("exact")).union(similar).select("at.doc_id", "at.line", "exact")


def _entries(lines: DataFrame, *places: Column) -> DataFrame:
    """A row for each chosen word of each line that can be similar to another: fewer than four words allow no difference.

    ``turn`` rises with the line's number and is odd if the line is open, that is, still without a match.
    """
    turn = (2 * F.col("number") + F.col("open")).alias("turn")
    return lines.where("size >= 4").select(turn, "size", "bits", "more", *places)


def _heads(entries: DataFrame) -> DataFrame:
    """The earliest entry of each word that stands in several lines."""
    heads = entries.groupBy("word").agg(
        F.min(F.struct("turn", "size", "bits", "more", "place")).alias("head"), F.count("*").alias("n")
    )
    return heads.where("n > 1").select("head.*", "word")


def _candidates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs (number_a, number) of a line and an open later one under a shared prefix word that pass all filters."""
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    common = F.least(a("size") - a("place"), b("size") - b("place")) + F.least(a("place"), b("place"))
    total = a("size") + b("size")
    bits, more = a("bits").bitwiseXOR(b("bits")), a("more").bitwiseXOR(b("more"))
    differing = F.bit_count(more) + F.bit_count(bits.bitwiseXOR(more))
    # One condition on both turns: a filter on the later side alone would keep Spark from shuffling equal sides once.
    pairs = earlier.alias("a").join(
        later.alias("b"),
        (a("word") == b("word"))
        & (a("turn") < b("turn") * b("turn").bitwiseAND(1))
        & (5 * F.least(a("size"), b("size")) >= 4 * F.greatest(a("size"), b("size")))
        & (9 * common >= 4 * total)
        & (9 * differing <= total),
    )
    number = lambda turn: F.shiftright(turn, 1)
    return stored(
        pairs.select(number(a("turn")).alias("number_a"), number(b("turn")).alias("number")).distinct(), "line-pairs"
    )


def _verified(pairs: DataFrame, first: DataFrame, documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The later lines of those pairs whose full word sets are similar enough."""
    needed = pairs.select("number").union(pairs.select("number_a")).distinct()
    needed = first.select("number", "at.*").join(hinted(needed, 1_000_000), "number").groupBy("doc_id")
    needed = stored(needed.agg(F.collect_list(F.struct("line", "number")).alias("wanted")), "line-needed")
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = texts.join(hinted(needed, 200_000), F.col("id").eqNullSafe(F.col("doc_id")))
    found = found.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("one"))
    found = found.select("one.number", _words(F.get("lines", F.col("one.line"))).alias("words"))
    found = stored(found, "line-words")
    both = pairs.join(found, "number").join(
        found.select(F.col("number").alias("number_a"), F.col("words").alias("words_a")), "number_a"
    )
    shared = F.size(F.array_intersect("words", "words_a"))
    similar = 9 * shared >= 4 * (F.size("words") + F.size("words_a"))
    return stored(both.where(similar).select("number").distinct(), "line-matches")


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The table with repeated lines cut out of its texts; all rows and columns stay.

    A text of which every line goes becomes empty, and null texts stay null.
    """
    gone = find_repeated_lines(documents, doc_id, text)
    gone = gone.groupBy(F.col("doc_id").alias("id of lines")).agg(F.collect_set("line").alias("lines to cut"))
    joined = documents.join(gone, documents[doc_id].eqNullSafe(gone["id of lines"]), "left")
    kept = F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("lines to cut", k))
    cut = F.when(F.col("lines to cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text, cut).select(*documents.columns)


def documents_by_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, those that repeat an earlier line, and which they are."""
    documents = read_table(spark, folder, "documents")
    gone = find_repeated_lines(documents).groupBy("doc_id").agg(
        F.count("*").alias("n_removed"),
        F.count_if(~F.col("exact")).alias("n_similar"),
        F.array_sort(F.collect_set("line")).alias("removed_lines"),
    )
    every = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    every = every.withColumn("n_lines", F.greatest("n_lines", F.lit(0)).cast("long"))
    return every.join(gone.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left").select(
        "doc_id",
        "n_lines",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_similar", F.lit(0)).alias("n_similar"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )
