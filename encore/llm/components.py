"""Connected components of large link tables, with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is its smallest id.

    Each round hangs every component under its smallest neighbour, shortens the
    chains that this makes, and keeps only links between different components.
    Links shrink fast, so few rounds are needed.
    """
    links = stored(links.select("a", "b").where("a != b"), "links")
    ends = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id")))
    found = ends.distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy("a").agg(F.min("b").alias("b"))
        parents = parents.select(F.col("a").alias("child"), F.least("a", "b").alias("parent"))
        parents = stored(parents, "parents")
        above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
        for _ in range(2):
            parents = parents.join(above, "parent").select("child", F.col("above").alias("parent"))
        parents = stored(parents, "parents")
        moved = lambda df, column: (
            df.join(parents, df[column] == parents["child"], "left")
            .withColumn(column, F.coalesce("parent", column))
            .drop("child", "parent")
        )
        found = stored(moved(found, "component"), "components")
        links = moved(moved(links, "a"), "b").where("a != b").distinct()
        links = stored(links, "links")
    return found
