"""WARC archives: writes pages as records and reads records back from any split.

Writing.  Every page is one record.  Pages with equal payloads are stored once:
the one with the smallest id is the response, the others are revisits that name
it.  Spark's text writer stores the records, so archives may lie in any store
that Spark reaches.

Reading.  Files are split at the record magic, wherever it occurs, so large
archives are read by many tasks.  A payload may hold the magic itself.  Every
candidate therefore tells, from its own header, where the next record must
start.  Only candidates on the chain that begins at the file's first byte are
records; pointer jumping finds them in a logarithmic number of joins.

Almost all candidates point to the very next one.  Such stretches are one link
of the chain, so that the jumps run over a short table.  Payloads stay in their files: a second
read takes every record from the place where it stands, and only payloads that
hold the magic are put together from their pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import hinted, read_table, stored
from encore.session import run_dir

MAGIC = "WARC/1.1\r\n"
LEAST_SHARED = 100


def page_records(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Record type, payload and digest per page.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id is a response and the others are revisits of it.
    Smaller payloads are always responses.  A null page is an empty payload.
    Rows that repeat the smallest id are all responses.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    shared = F.octet_length("payload") >= LEAST_SHARED
    firsts = (
        rows.where(shared)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    firsts = hinted(stored(firsts, "warc-copies"))
    revisit = F.col("page_id") != F.col("first_id")
    return rows.join(firsts, "digest", "left").select(
        "page_id",
        "url",
        "payload",
        "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first_id")).alias("refers_to"),
    )


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as WARC files; revisits carry no payload."""
    body = F.when(F.col("record_type") == "revisit", "").otherwise(F.col("payload"))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    one_line = F.regexp_replace("url", "[\\r\\n]+", " ")
    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        field("WARC-Target-URI", one_line),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
        field("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
        # The writer ends every value with the line separator, the record's last byte.
        F.lit("\r\n\r"),
    )
    records.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", f"(?im)^{name}: *([^\\r\\n]*)", 1), F.lit(""))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Every stretch between two magics, with its file, split, and row number in reading order.

    The rows of two reads have the same numbers, since both plan the same files alike.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").cast("binary").alias("data"),
            F.substring_index("value", "\r\n\r\n", 1).alias("header"),
        )
    )
    length = F.expr("try_cast(length_text as bigint)")
    pieces = pieces.withColumn("length_text", _header("Content-Length"))
    return pieces.withColumn("length", F.when(length >= 0, length)).drop("length_text")


def _earlier(value: Column, *within: str, order: str) -> Column:
    """The running value over earlier rows of the group."""
    return value.over(
        Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )


def _places(pieces: DataFrame) -> DataFrame:
    """Where each candidate record starts, where it says the next one starts, and whether it is whole.

    Offsets are sums of sizes: first over the splits of a file, then inside a
    split, so that no task sorts more than one split.
    """
    held = F.octet_length("data") - F.octet_length("header") - 4
    sizes = stored(
        pieces.select(
            "file",
            "split",
            "row",
            (F.octet_length("data") + len(MAGIC)).alias("size"),
            (len(MAGIC) + F.octet_length("header") + 4 + F.col("length") + 4).alias("claim"),
            F.coalesce(held >= F.col("length"), F.lit(False)).alias("whole"),
        ),
        "warc-sizes",
    )
    splits = sizes.groupBy("file", "split").agg(F.sum("size").alias("size"))
    splits = splits.select(
        "file",
        "split",
        F.coalesce(_earlier(F.sum("size"), "file", order="split"), F.lit(0)).alias("before"),
    )
    inside = F.coalesce(_earlier(F.sum("size"), "file", "split", order="row"), F.lit(0))
    # Data follow their magic; what stands before a file's first magic is no candidate.
    places = (
        sizes.withColumn("inside", inside)
        .join(hinted(stored(splits, "warc-splits")), ["file", "split"])
        .withColumn("start", F.col("before") + F.col("inside") - len(MAGIC))
        .where("start >= 0")
        .select("file", "split", "row", "start", (F.col("start") + F.col("claim")).alias("next"), "whole")
    )
    return stored(places, "warc-places")


def _with_records(places: DataFrame) -> DataFrame:
    """Adds ``record``: the start of candidates on the chain from the file's first byte, else null."""
    order = Window.partitionBy("file", "split").orderBy("row")
    linked = F.coalesce(F.col("next") == F.lead("start").over(order), F.lit(False))
    places = places.withColumn("linked", linked)
    # All that is pointed to from elsewhere than its neighbour starts a stretch of its own.
    targets = places.where("not linked and next is not null").select("file", F.col("next").alias("start"))
    targets = targets.distinct().withColumn("target", F.lit(True))
    places = places.join(hinted(stored(targets, "warc-targets")), ["file", "start"], "left")
    first = F.col("target").isNotNull() | ~F.coalesce(F.lag("linked").over(order), F.lit(False))
    places = places.withColumn("head", F.last(F.when(first, F.col("start")), ignorenulls=True).over(order))
    places = stored(places.select("file", "split", "row", "start", "next", "whole", "head"), "warc-stretches")
    stretches = places.groupBy("file", "head").agg(F.max_by("next", "start").alias("next"))
    known = _reachable(stored(stretches.withColumnRenamed("head", "start"), "warc-chain"))
    known = hinted(known.select("file", F.col("start").alias("head"), F.lit(True).alias("known")))
    return places.join(known, ["file", "head"], "left").select(
        "file", "split", "row", "start", F.when(F.col("known"), F.col("start")).alias("record"), "whole"
    )


def _reachable(places: DataFrame) -> DataFrame:
    """The (file, start) of links on the chain that begins at each file's first byte.

    After k rounds the first 2**k links of every file are known and jumps
    are 2**k links long, so n links take about log2(n) rounds.
    """
    known = stored(places.where("start = 0").select("file", "start"), "warc-known")
    targets = places.select("file", F.col("start").alias("next"))
    jumps = stored(places.select("file", "start", "next").join(targets, ["file", "next"]), "warc-jumps")
    while not jumps.isEmpty():
        ahead = known.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        known = stored(known.union(ahead), "warc-known")
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = jumps.join(further, ["file", "next"]).select(
            "file", "start", F.col("beyond").alias("next")
        )
        jumps = stored(jumps, "warc-jumps")
    return known


def _owners(places: DataFrame) -> DataFrame:
    """Each row with the last record that starts at or before it, where there is one."""
    last = places.groupBy("file", "split").agg(F.max("record").alias("last"))
    carried = last.select("file", "split", _earlier(F.max("last"), "file", order="split").alias("carried"))
    within = Window.partitionBy("file", "split").orderBy("row")
    return (
        places.withColumn("own", F.max("record").over(within))
        .join(carried, ["file", "split"])
        .withColumn("owner", F.coalesce("own", "carried"))
        .where("owner is not null")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all uncompressed WARC files under ``path``.

    Returns record_id, record_type, url, digest and refers_to as the headers
    give them (null where absent) and the payload as bytes.  Magic inside a
    payload starts no record.  Reading stops at a damaged record: what follows
    it in the file can't be told from payload.  An empty file has no records.
    """
    pieces = _pieces(spark, path)
    places = stored(_with_records(_places(pieces)), "warc-records")
    odd = places.where("record is null or not whole")
    whole = pieces.join(hinted(stored(odd.select("row"), "warc-odd")), "row", "left_anti")
    whole = whole.where(F.col("length").isNotNull())
    # Payloads in pieces: their files are looked at again, the others are not.
    files = hinted(stored(odd.select("file").distinct(), "warc-odd-files"))
    owned = _owners(places.join(files, "file", "left_semi"))
    cut = owned.where("record is not null and not whole").select("file", F.col("record").alias("owner"))
    parts = owned.join(cut, ["file", "owner"], "left_semi").select("row", "start", "owner")
    parts = pieces.join(hinted(stored(parts, "warc-parts")), "row")
    joined = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("start", "data"))), lambda p: p["data"].cast("string")),
        MAGIC,
    )
    head = F.col("start") == F.col("owner")
    rebuilt = parts.groupBy("file", "owner").agg(
        joined.cast("binary").alias("data"),
        F.max(F.when(head, F.col("header"))).alias("header"),
        F.max(F.when(head, F.col("length"))).alias("length"),
    )
    # A damaged record has no length, or its file ends too early.
    rebuilt = rebuilt.where(F.octet_length("data") - F.octet_length("header") - 4 >= F.col("length"))
    columns = ["header", "length", "data"]
    return whole.select(columns).union(rebuilt.select(columns)).select(
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Target-URI").alias("url"),
        _header("WARC-Payload-Digest").alias("digest"),
        _header("WARC-Refers-To").alias("refers_to"),
        F.expr("substring(data, octet_length(header) + 5, cast(length as int))").alias("payload"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and describe each record.

    A revisit's size and digest are those of the payload that it refers to.
    """
    path = run_dir(spark, "archives")
    write_archives(page_records(read_table(spark, folder, "pages")), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?\\d+)>", 1).cast("long")
    records = read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("size"),
        F.sha2("payload", 256).alias("digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
    records = stored(records, "archived-pages")
    targets = records.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"),
        F.col("size").alias("full_size"),
        F.col("digest").alias("full_digest"),
    )
    return records.join(targets.dropDuplicates(["refers_to"]), "refers_to", "left").select(
        "page_id",
        F.coalesce("full_size", "size").alias("payload_bytes"),
        F.coalesce("full_digest", "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
