"""The batch analysis job and its parts, over the raw event table.

Every function takes a session and the folder holding the tables and returns
a DataFrame.  Parts are declared independently; each one's scan reads only
the columns it uses, so re-reading the columnar table per part is cheaper
at scale than persisting a copy of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import report as ops
from encore.session import run_dir
from encore.sources.sinks import export
from encore.sources.tables import read_play_events


def action_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.action_summary(read_play_events(spark, base_dir))


def top_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_songs(read_play_events(spark, base_dir))


def top_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.top_users(read_play_events(spark, base_dir))


def device_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.device_usage(read_play_events(spark, base_dir))


def geo_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.geo_distribution(read_play_events(spark, base_dir))


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hourly_activity(read_play_events(spark, base_dir))


def longest_user_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.longest_user_spans(read_play_events(spark, base_dir))


def song_skip_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.song_skip_rates(read_play_events(spark, base_dir))


def song_play_counts_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes play counts of every played pair to ``path`` and reads them back."""
    path = path or f"{run_dir(spark, 'song_play_counts')}/export"
    export(ops.song_play_counts(read_play_events(spark, base_dir)), path)
    return spark.read.parquet(path)


def user_totals_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes every user's totals to ``path`` and reads them back."""
    path = path or f"{run_dir(spark, 'user_totals')}/export"
    export(ops.user_totals(read_play_events(spark, base_dir)), path)
    return spark.read.parquet(path)


def batch_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Row count, schema, the eight report parts and the two exports.

    Returns the report as one table: ``part``, ``row`` (a JSON object per
    result row, in the part's presentation order as ``position``).  The
    exports land under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "batch_report")
    events = read_play_events(spark, base_dir)
    export(ops.song_play_counts(events), f"{out_dir}/song_play_counts")
    export(ops.user_totals(events), f"{out_dir}/user_totals")

    parts = []
    count = events.agg(F.count(F.lit(1)).alias("row_count"))
    parts.append(_as_rows("row_count", count, []))
    schema_rows = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.nullable) for f in events.schema.fields],
        "column string, type string, nullable boolean",
    )
    parts.append(_as_rows("schema", schema_rows, []))
    orders = {
        "action_summary": [F.col("count").desc(), F.col("action").asc_nulls_last()],
        "top_songs": [F.col("play_count").desc(), *_last("song_id", "artist_id")],
        "top_users": [F.col("total_events").desc(), *_last("user_id")],
        "device_usage": [F.col("total_events").desc(), F.col("device").asc_nulls_last()],
        "geo_distribution": [F.col("total_events").desc(), F.col("location").asc_nulls_last()],
        "hourly_activity": [F.col("hour").asc_nulls_last()],
        "longest_user_spans": [F.col("session_duration_minutes").desc(), *_last("user_id")],
        "song_skip_rates": [F.col("skip_rate").desc(), *_last("song_id", "artist_id")],
    }
    for name, part in ops.report(events).items():
        parts.append(_as_rows(name, part, orders[name]))
    return reduce(DataFrame.unionByName, parts)


def _last(*columns: str) -> list:
    """Ascending order with NULL keys last, as the report parts present them."""
    return [F.col(c).asc_nulls_last() for c in columns]


def _as_rows(name: str, part: DataFrame, order) -> DataFrame:
    columns = part.columns
    position = (
        F.row_number().over(Window.orderBy(*order)) if order else F.monotonically_increasing_id() + 1
    )
    return part.select(
        F.lit(name).alias("part"),
        position.cast("long").alias("position"),
        F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"),
    )
