"""The recommendation job over the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.recommend import recommend_songs
from encore.sources.tables import read_play_events


def song_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten songs for every listener who played anything, best first, none of which they played."""
    return recommend_songs(read_play_events(spark, base_dir))
