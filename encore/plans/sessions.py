"""Listening-session jobs over the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import sessions as ops
from encore.sources.tables import read_play_events


def assign_sessions(spark: SparkSession, base_dir: str, max_length="2 hours") -> DataFrame:
    return ops.assign_sessions(read_play_events(spark, base_dir), max_length)


def listening_history(spark: SparkSession, base_dir: str, max_length="2 hours") -> DataFrame:
    return ops.listening_history(ops.assign_sessions(read_play_events(spark, base_dir), max_length))


def session_summary(spark: SparkSession, base_dir: str, max_length="2 hours") -> DataFrame:
    return ops.session_summary(ops.assign_sessions(read_play_events(spark, base_dir), max_length))
