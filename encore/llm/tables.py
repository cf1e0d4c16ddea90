"""Reading tables, storing steps and running a function over every text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.session import run_dir

_SLICE = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step into the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a step
    that is used more than once runs once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside as soon as it has ended.

    Otherwise they stay on the executors' disks until Spark's driver happens to
    collect its garbage.  For jobs that store every step.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def hinted(df: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """Broadcast a stored table of short rows if it is small; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def map_texts(
    df: DataFrame,
    keep: list[str],
    text: str,
    function: Callable[[bytes | None], tuple],
    fields: str,
) -> DataFrame:
    """One row per row of ``df``: the ``keep`` columns, then the function's results.

    The function gets each whole text as UTF-8 bytes (None for null).
    """
    return map_slices(df, keep, text, lambda texts: [function(t) for t in texts], fields)


def map_slices(
    df: DataFrame,
    keep: list[str],
    text: str,
    function: Callable[[list[bytes | None]], list[tuple]],
    fields: str,
) -> DataFrame:
    """Like ``map_texts``, for a function that takes a few hundred texts at once."""
    chosen = df.select(*keep, df[text].cast("binary").alias("text in bytes"))
    schema = StructType(chosen.schema.fields[:-1] + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                rows = function(part.column(len(keep)).to_pylist())
                found = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), list(arrow)[len(keep) :])
                ]
                kept = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + found, schema=arrow)

    return chosen.mapInArrow(run, schema)
