"""Mixes the sources of a corpus to target weights.

The texts of each source are shuffled, laid end to end and cut into blocks of
equally many words.  A schedule of slots says which source comes next: slot
number i goes to the source whose stretch of the cumulative weights holds the
i-th van der Corput point.  These points fill the unit interval evenly, so every
stretch of the schedule holds the sources near their weights.  The k-th slot of
a source takes its k-th block, and starts over when the blocks run out.

All steps are DataFrame functions.  Running sums over a source go level by
level over ranges of a hash, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import hinted, read_table, stored

WORD = "[^\\x20\\x09-\\x0D]+"
_SPACED_WORD = "[\\x20\\x09-\\x0D]*" + WORD
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK = 1024
_BITS = 48
_FAN = 8


def count_words(text: Column) -> Column:
    """Runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS
) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has source and size (long).  Sources take the weights in turn, by
    code point, null last.  Together they give ``share`` times all words.  No
    source gives more than ``most`` times its size; what it can't give goes to
    the others by weight.

    The sources are one row each, so they are ordered in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((turn - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("turn", turn).withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("full", F.col("source_size") * float(most))
    # By rising full-to-weight ratio, all sources up to some place give all they can and
    # the rest share alike, at the level of the first source that is not exhausted.
    ratio = F.col("full") / F.col("weight")
    order, whole = Window.orderBy(ratio, "turn"), Window.partitionBy()
    given = F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("source_size").over(whole) * share - F.coalesce(given, F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", F.when(ratio > level, F.struct(ratio, "turn", level.alias("level"))))
    shared = F.min("level").over(whole)["level"] * F.col("weight")
    return sources.select("source", "turn", "source_size", F.least("full", shared).alias("target"))


def running_sum(rows: DataFrame, group: str, order: str, value: str, count: int) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over earlier rows of the group.

    ``order`` holds numbers below 2**48, evenly spread.  The rows are summed in
    ranges of about 256, the ranges in ranges of 256 ranges, and so on, and each
    level hands its running sums down.
    """
    bits = max(0, (max(count, 1) - 1).bit_length() - _FAN)
    bucket = F.shiftright(order, _BITS - bits)
    rows = rows.withColumn("bucket", bucket)
    earlier = lambda *by: Window.partitionBy(group, "bucket").orderBy(*by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ties = [c for c in rows.columns if c not in (group, "bucket", order)]
    inside = F.coalesce(F.sum(value).over(earlier(order, *ties)), F.lit(0))
    if not bits:
        return rows.withColumn("before", inside).drop("bucket")
    sums = rows.groupBy(group, "bucket").agg(F.sum(value).alias("sum"))
    above = running_sum(
        sums.select(group, "bucket", "sum", F.shiftleft("bucket", _BITS - bits).alias("place")),
        group, "place", "sum", 1 << bits,
    ).select(group, F.shiftright("place", _BITS - bits).alias("bucket"), F.col("before").alias("base"))
    return (
        rows.withColumn("inside", inside)
        .join(above.hint("merge"), [group, "bucket"])
        .withColumn("before", F.col("inside") + F.col("base"))
        .drop("bucket", "inside", "base")
    )


def _reversed_bits(number: Column, bits: int) -> Column:
    """The lowest ``bits`` bits in reverse order: the van der Corput sequence."""
    text = F.lpad(F.bin(number), bits, "0")
    return F.conv(F.reverse(text), 2, 10).cast("long") if bits else F.lit(0).cast("long")


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """The slots of the mix: slot, turn (of the source), block, and words to take from its start.

    ``sources`` is the result of ``source_targets``.  Every source gets as many
    slots as its target needs; the last one of each takes what is left.
    """
    blocks = F.ceil(F.col("source_size") / block)
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = words - passes * F.col("source_size")
    plan = sources.select(
        "turn",
        "source_size",
        blocks.alias("blocks"),
        (passes * blocks).alias("full_slots"),
        rest.alias("rest"),
        (passes * blocks + F.ceil(rest / block)).alias("slots"),
    )
    upto = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("first", F.coalesce(F.sum("slots").over(upto), F.lit(0)))
    plan = stored(plan, "mix-plan")
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(0, total - 1).bit_length()
    some = 4096
    cells = (
        plan.where("slots > 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / some))))
        .repartition(F.col("turn"), F.col("part"))
        .withColumn("cell", F.explode(F.sequence(
            F.col("part") * some, F.least(F.col("part") * some + some, F.col("slots")) - 1
        )))
    )
    slot = _reversed_bits(F.col("first") + F.col("cell"), bits)
    slots = cells.select(
        "turn", "blocks", "source_size", "full_slots", "rest",
        slot.alias("slot"),
        F.shiftleft(slot, _BITS - bits).alias("place"),
        F.lit(1).alias("one"),
    )
    ranked = running_sum(slots, "turn", "place", "one", total)
    number = F.col("before") % F.col("blocks")
    end = F.when(F.col("before") < F.col("full_slots"), F.col("source_size")).otherwise(F.col("rest"))
    return ranked.select(
        "slot", "turn", number.alias("block"),
        F.least(F.lit(block), end - number * block).alias("words"),
    )


def mix_sources(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_REPEATS,
    block: int = BLOCK,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Which words of which text each slot of the mix takes.

    Returns two tables.  The texts: row (its number), doc_id, size, source_size
    and target.  The pieces: slot, row, from_word and words.  Read by slot, the
    pieces are the mix.

    Equal input gives an equal mix, however it is partitioned; only rows with
    equal id, source and size may change places.  Null and empty texts have no
    words and no pieces.  A null source is a source of its own.  Repeated rows
    are texts of their own.  An empty table gives empty tables.  Other columns
    are not read.
    """
    sized = stored(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size")
        ),
        "mix-sizes",
    )
    sources = stored(source_targets(sized, weights, share, most), "mix-sources")
    order = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << _BITS) - 1)
    texts = sized.join(hinted(sources), sized["source"].eqNullSafe(sources["source"])).select(
        "turn", order.alias("order"), "doc_id", "size", "source_size", "target",
        F.monotonically_increasing_id().alias("row"),
    )
    texts = stored(texts, "mix-texts")
    placed = running_sum(
        texts.where("size > 0").select("turn", "order", "doc_id", "size", "row"),
        "turn", "order", "size", texts.count(),
    )
    end = F.col("before") + F.col("size")
    parts = placed.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("before") / block), F.floor((end - 1) / block)))
    ).select(
        "turn", "block", "row", "before",
        F.greatest("before", F.col("block") * block).alias("start"),
        F.least(end, (F.col("block") + 1) * block).alias("end"),
    )
    taken = F.least("end", F.col("block") * block + F.col("words")) - F.col("start")
    pieces = (
        parts.join(schedule(sources, block).hint("merge"), ["turn", "block"])
        .select("slot", "row", (F.col("start") - F.col("before")).alias("from_word"), taken.alias("words"))
        .where("words > 0")
    )
    return texts.select("row", "doc_id", "size", "source_size", "target"), pieces


def mix_documents(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings
) -> DataFrame:
    """The texts of the mix: a row for each time that a text is taken.

    All columns stay, and ``mix_slot`` (where the text starts in the schedule),
    ``mix_pass`` (0 for the first time) and ``mix_words`` are added.  A text that
    the mix takes in part is cut behind its last word taken.  Texts that the mix
    doesn't take go.  Columns of the table that have these names are replaced.  Rows with equal id and size share what they take evenly.
    """
    texts, pieces = mix_sources(documents, doc_id, text, source, **settings)
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("slot"))
    taken = texts.join(taken, "row").groupBy(F.col("doc_id").alias("id in mix"), F.col("size").alias("size in mix"))
    taken = taken.agg(F.round(F.avg("taken")).cast("long").alias("words in mix"), F.min("slot").alias("slot in mix"))
    sized = documents.withColumn("size of text", count_words(F.col(text)))
    rows = sized.join(
        taken.where(F.col("words in mix") > 0),
        sized[doc_id].eqNullSafe(F.col("id in mix")) & (F.col("size of text") == F.col("size in mix")),
    )
    size, pass_ = F.col("size in mix"), F.col("pass in mix")
    passes = F.ceil(F.col("words in mix") / size).cast("int")
    rows = rows.withColumn("pass in mix", F.explode(F.sequence(F.lit(0), passes - 1)))
    words = F.least(size, F.col("words in mix") - pass_ * size)
    # Words with the white space before them, so that what is taken keeps its lines.
    part = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(_SPACED_WORD), F.lit(0)), 1, words.cast("int")), "")
    rows = rows.withColumn(text, F.when(words < size, part).otherwise(F.col(text)))
    added = {"mix_slot": F.col("slot in mix"), "mix_pass": pass_, "mix_words": words}
    kept = [c for c in documents.columns if c not in added]
    return rows.select(*[rows[f"`{c}`"] for c in kept], *[value.alias(name) for name, value in added.items()])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    texts, pieces = mix_sources(read_table(spark, folder, "documents"))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return texts.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
