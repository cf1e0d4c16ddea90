"""Live dashboard figures over the stored raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import live as ops
from encore.sources.tables import read_play_events


def overview_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.overview(read_play_events(spark, base_dir))


def event_rate(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return ops.event_rate(read_play_events(spark, base_dir), start, end)


def user_leaderboard(spark: SparkSession, base_dir: str, k: int | None = 5) -> DataFrame:
    return ops.user_leaderboard(read_play_events(spark, base_dir), k)


def song_leaderboard(spark: SparkSession, base_dir: str, k: int | None = 5) -> DataFrame:
    return ops.song_leaderboard(read_play_events(spark, base_dir), k)


def location_leaderboard(spark: SparkSession, base_dir: str, k: int | None = 5) -> DataFrame:
    return ops.location_leaderboard(read_play_events(spark, base_dir), k)


def action_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.action_share(read_play_events(spark, base_dir))


def device_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.device_share(read_play_events(spark, base_dir))


def hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hourly_profile(read_play_events(spark, base_dir))


def recent_events(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return ops.recent_events(read_play_events(spark, base_dir), n)
