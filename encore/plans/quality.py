"""Data-quality jobs over the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality as ops
from encore.operators.marts import stage_events
from encore.session import run_dir
from encore.sources.sinks import append_run
from encore.sources.tables import read_play_events


def row_count_check(spark: SparkSession, base_dir: str, low: int = 1, high: int = 1_000_000) -> DataFrame:
    return ops.row_count_check(read_play_events(spark, base_dir), low, high)


def column_presence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.column_presence_check(read_play_events(spark, base_dir))


def not_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.not_null_check(read_play_events(spark, base_dir))


def unique_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.unique_check(read_play_events(spark, base_dir))


def accepted_values_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.accepted_values_check(read_play_events(spark, base_dir))


def pattern_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.pattern_check(read_play_events(spark, base_dir))


def range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.range_check(read_play_events(spark, base_dir))


def event_suite_validation(
    spark: SparkSession, base_dir: str, results_path: str | None = None, max_rows: int = 1_000_000
) -> DataFrame:
    """Runs the event suite, appends the results under a timestamped run name
    and returns this run's 16 rows."""
    results_path = results_path or f"{run_dir(spark, 'event_suite')}/results"
    results = ops.event_suite_validation(read_play_events(spark, base_dir), max_rows)
    name = append_run(results, results_path)
    stored = spark.read.parquet(results_path).filter(F.col("run_name") == name)
    return stored.select(*ops.SUITE_COLUMNS)


def model_tests_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_play_events(spark, base_dir)
    return ops.model_tests_validation(raw, stage_events(raw))


def failing_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores each raw-table test's offending rows as a table of its own,
    ``<out_dir>/test=<name>``, in one write, and returns them all, labelled by test."""
    out_dir = out_dir or run_dir(spark, "failing_records")
    rows = ops.failing_records(read_play_events(spark, base_dir))
    rows.write.mode("overwrite").partitionBy("test").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir).select(*rows.columns)
