"""Jobs that clean the raw event table and watch how it fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import cleaning, monitoring
from encore.schema import RAW_FIELDS
from encore.session import run_dir
from encore.sources.tables import read_play_events


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.data_freshness(read_play_events(spark, base_dir))


def volume_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.volume_alerts(read_play_events(spark, base_dir))


def clean_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the clean events and, as received, the rejected ones; returns the clean events.

    The tables are ``clean`` and ``quarantine`` under ``out_dir``; a rerun replaces both.
    """
    out_dir = out_dir or run_dir(spark, "clean_events")
    judged = cleaning.judge_events(read_play_events(spark, base_dir))
    kept = cleaning.first_events(judged).select(*RAW_FIELDS)
    kept.write.mode("overwrite").parquet(f"{out_dir}/clean")
    kept = spark.read.schema(kept.schema).parquet(f"{out_dir}/clean")
    cleaning.rejected_events(judged, kept).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return kept
