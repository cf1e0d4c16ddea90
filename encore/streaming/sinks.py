"""Idempotent table sinks for streaming queries.

``foreachBatch`` may run a micro-batch again after a failure.  Every sink
here writes a batch's output under that batch's id with overwrite, so a
replayed batch replaces its own earlier attempt and never lands twice.

Small tables that every batch replaces as a whole keep their last few versions
only, in as many folders, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


VERSIONS = 4


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stores each micro-batch's rows under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last emitted row of every key in an update-mode batch log.

    A window per key over its few emitted versions; the key columns spread
    the work over all tasks.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    ranked = log.withColumn("_rank", F.row_number().over(newest))
    return ranked.filter(F.col("_rank") == 1).drop("_rank", "batch_id")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Any other failure to read stops the caller.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_version(df: DataFrame, path: str, version: int, keep: int = VERSIONS) -> None:
    """Writes ``df`` as one version of the table, in place of the one ``keep`` versions older."""
    stamped = df.withColumn("batch_id", F.lit(version).cast("long"))
    stamped.write.mode("overwrite").parquet(f"{path}/slot={version % keep}")


def _newest(stored: DataFrame | None) -> DataFrame | None:
    newest = stored.agg(F.max("batch_id")).first()[0] if stored is not None else None
    if newest is None:
        return None
    return stored.filter(F.col("batch_id") == newest).drop("batch_id", "slot")


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest version with rows in a versioned table, or None."""
    return _newest(read_if_present(spark, path))


def version_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of the newest version written by a batch earlier than ``batch_id``."""
    stored = read_if_present(spark, path)
    return None if stored is None else _newest(stored.filter(F.col("batch_id") < batch_id))


class LiveTable:
    """A small table that the queries of one process refresh after each of their micro-batches.

    Every refresh is a new version, which appears as a whole; read it with
    :func:`latest_version`.
    """

    def __init__(self, path: str):
        self.path, self._lock, self._version = path, Lock(), None

    def refresh(self, spark: SparkSession, make: Callable[[], DataFrame]) -> None:
        with self._lock:  # the queries' batches run in threads of their own
            if self._version is None:
                stored = read_if_present(spark, self.path)
                newest = stored.agg(F.max("batch_id")).first()[0] if stored is not None else None
                self._version = -1 if newest is None else newest
            self._version += 1
            write_version(make().coalesce(1), self.path, self._version)


def start_stream(
    df: DataFrame,
    name: str,
    mode: str = "append",
    trigger: dict | None = None,
    sink: str = "console",
    path: str | None = None,
    checkpoint: str | None = None,
    **options,
):
    """Starts a named streaming query.

    ``sink`` is ``console`` (rows shown untruncated), ``memory`` (an
    in-session table named ``name``), a file format such as ``parquet``
    (needs ``path``), or a ``foreachBatch`` function.  Give ``checkpoint`` for
    any query that must resume after a stop.
    """
    writer = df.writeStream.queryName(name).outputMode(mode)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    elif sink == "console":
        writer = writer.format("console").option("truncate", "false")
    elif sink == "memory":
        writer = writer.format("memory")
    else:
        writer = writer.format(sink).option("path", path)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.options(**options).trigger(**(trigger or {"processingTime": "10 seconds"})).start()
