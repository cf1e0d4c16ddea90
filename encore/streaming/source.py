"""Streaming sources for the event topic.

In production the topic is read with Spark's Kafka source (``fmt='kafka'``
plus ``kafka.bootstrap.servers``, ``subscribe`` and ``startingOffsets``),
whose rows have the broker envelope of :data:`encore.schema.MESSAGE_SCHEMA`.
A stored copy of the topic in Parquet, with the same columns, can be
streamed with the file source instead; :func:`write_replay_slices` lays such
a copy out as arrival-ordered slices so that a replay runs as several
micro-batches in arrival order, as a live topic would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schema import MESSAGE_SCHEMA


def read_message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """A streaming DataFrame of topic messages.

    ``fmt='kafka'`` subscribes with the given options (``subscribe``,
    ``startingOffsets='earliest'`` ...).  Any file format reads ``path`` with
    the message schema; ``glob`` picks files inside it.
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**options).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stored_topic_stream(spark: SparkSession, base_dir: str, files: int | None = None) -> DataFrame:
    """The stored ``event_messages`` table of ``base_dir`` as a stream.

    The table may be one file or a folder of part files.  The braces make the
    path a pattern, which matches either; a plain path must be a folder.
    ``files`` limits what a micro-batch reads.
    """
    return read_message_stream(spark, f"{base_dir}/{{event_messages.parquet}}", max_files_per_trigger=files)


def write_replay_slices(messages: DataFrame, out_dir: str, slices: int = 8, files: int = 4) -> int:
    """Writes a stored topic in arrival order for replay, in ``slices`` steps of ``files`` files each.

    Slices split the broker-time span evenly.  Each is written in parallel, after the one
    before, so file modification times follow arrival order and a file
    stream with ``files`` files per trigger replays them in order.  Returns the
    number of slices written.
    """
    bounds = messages.agg(
        F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")
    ).first()
    if bounds is None or bounds.lo is None:
        return 0
    width = max((bounds.hi - bounds.lo) // slices + 1, 1)
    for i in range(slices):
        start = F.timestamp_micros(F.lit(bounds.lo + i * width))
        end = F.timestamp_micros(F.lit(bounds.lo + (i + 1) * width))
        part = messages.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        part.repartition(files).write.mode("overwrite").parquet(f"{out_dir}/slice_{i:05d}")
    return slices


def replay_stream(spark: SparkSession, slices_dir: str, files: int = 4) -> DataFrame:
    """Streams slices written by :func:`write_replay_slices`, about one per micro-batch."""
    return read_message_stream(
        spark, f"{slices_dir}/slice_*", glob="*.parquet", max_files_per_trigger=files
    )
