"""Keeping every progress update of streaming queries.

A query remembers only its last hundred updates.  This listener keeps them all,
as one short row per micro-batch, and moves them to a table once there are many.
"""

from __future__ import annotations

from threading import Condition

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from encore.streaming.sinks import read_if_present

PROGRESS_SCHEMA = (
    "query string, batch_id long, input_rows long, input_rows_per_second double, "
    "processed_rows_per_second double, trigger_ms long, rows_dropped_by_watermark long"
)


class ProgressLog(StreamingQueryListener):
    """The updates of all queries started while it listens; use it as a context manager."""

    def __init__(self, spark: SparkSession, path: str, most_held: int = 10_000):
        super().__init__()
        self._spark, self._path, self._most_held = spark, path, most_held
        self._rows: list[tuple] = []
        self._ended: set[str] = set()
        self._changed = Condition()

    def __enter__(self) -> ProgressLog:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        row = (
            p.name,
            p.batchId,
            p.numInputRows,
            float(p.inputRowsPerSecond or 0),
            float(p.processedRowsPerSecond or 0),
            int(p.durationMs.get("triggerExecution", 0)),
            sum(s.numRowsDroppedByWatermark for s in p.stateOperators),
        )
        with self._changed:
            self._rows.append(row)
            if len(self._rows) >= self._most_held:
                self._store()

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.id))
            self._changed.notify_all()

    def _store(self) -> None:
        self._spark.createDataFrame(self._rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self._path)
        self._rows = []

    def wait_for(self, queries: list[StreamingQuery], seconds: float = 60) -> None:
        """Waits until the last update of every stopped query is in; they arrive a little later."""
        ids = {str(q.id) for q in queries}
        with self._changed:
            if not self._changed.wait_for(lambda: ids <= self._ended, seconds):
                raise TimeoutError("the last progress updates did not arrive")

    def table(self) -> DataFrame:
        """One row per query and micro-batch."""
        with self._changed:
            held = self._spark.createDataFrame(self._rows, PROGRESS_SCHEMA)
        stored = read_if_present(self._spark, self._path)
        return held if stored is None else stored.select(*held.columns).union(held)
