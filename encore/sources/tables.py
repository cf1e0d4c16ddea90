"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller.  Reads declare no projection: Spark prunes columns and
pushes filters into the scan from whatever the caller does next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_play_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw warehouse table: eight event fields plus ``kafka_timestamp``."""
    return read_table(spark, base_dir, "play_events")


def read_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event topic as stored: broker envelope with a binary JSON ``value``."""
    return read_table(spark, base_dir, "event_messages")


def read_event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch records whose ``event_ts`` is text."""
    return read_table(spark, base_dir, "event_records")


def read_song_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs with title and duration in seconds."""
    return read_table(spark, base_dir, "song_catalog")


def read_events(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw event table from any Spark source.

    ``fmt='parquet'`` (or another file format) reads the path ``source``;
    ``fmt='table'`` reads a catalog table; ``fmt='jdbc'`` reads the database
    table ``source`` with the given options (``url``, and for parallel reads
    ``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``).
    """
    if fmt == "table":
        return spark.read.table(source)
    if fmt == "jdbc":
        return spark.read.format("jdbc").option("dbtable", source).options(**options).load()
    return spark.read.format(fmt).options(**options).load(source)
