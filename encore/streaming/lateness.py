"""Counting what a lateness allowance costs the sliding-window aggregates.

An event counts once in every window that contains it.  A contribution is
lost if its window had closed before the event came in.  Spark reports such
losses after partial aggregation, where fifty late events of one window are a single row,
so they are counted here one by one, from the events themselves.

Spark closes windows with the watermark of the micro-batch before: the latest
event time seen up to the batch before that one, less the allowance.  A small versioned ledger keeps
these times for every batch, so a replayed or resumed batch is judged by the
same watermark again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.sessions import interval_micros
from encore.streaming.sinks import version_before, write_version
from encore.streaming.windowed import DEFAULT_DELAY, WINDOWED

LATE_COLUMNS = (
    "query string, batch_id long, watermark timestamp, input_rows long, late_rows long, "
    "contributions long, late_contributions long"
)
# The events that an aggregate counts, where that is not every event with a time.
_COUNTED = {"windowed_song_plays": "action = 'play'"}


def _windows_until(end: Column, start: Column, slide: int) -> Column:
    """How many window ends lie after ``start`` and not after ``end``."""
    return F.greatest(F.expr("0L"), F.floor(end / slide) - F.floor(start / slide))


def late_contributions(events: DataFrame, watermark: int | None, batch_id: int = 0) -> DataFrame:
    """A row per windowed aggregate: its events, (event, window) pairs, and those that are too late.

    ``watermark`` is in microseconds; None means that nothing is late yet.
    Events without a time are in no window.
    """
    timed = events.select(F.unix_micros("event_ts").alias("t"), "action").where("t is not null")
    until = F.lit(watermark if watermark is not None else -(1 << 62)).cast("long")
    counts = []
    for name, (_, size, slide, _, _) in WINDOWED.items():
        size, slide = interval_micros(size), interval_micros(slide)
        counted = F.expr(_COUNTED.get(name, "true"))
        every = F.when(counted, F.lit(size // slide))
        late = F.when(counted, F.least(_windows_until(until, F.col("t"), slide), F.lit(size // slide)))
        counts += [
            F.count(every).alias(f"{name} rows"),
            F.count_if(late > 0).alias(f"{name} late rows"),
            F.coalesce(F.sum(every), F.lit(0)).alias(f"{name} pairs"),
            F.coalesce(F.sum(late), F.lit(0)).alias(f"{name} late pairs"),
        ]
    totals = timed.agg(*counts)
    passed = F.timestamp_micros(F.lit(watermark).cast("long"))
    rows = [
        F.struct(
            F.lit(name).alias("query"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            passed.alias("watermark"),
            F.col(f"{name} rows").alias("input_rows"),
            F.col(f"{name} late rows").alias("late_rows"),
            F.col(f"{name} pairs").cast("long").alias("contributions"),
            F.col(f"{name} late pairs").cast("long").alias("late_contributions"),
        )
        for name in WINDOWED
    ]
    return totals.select(F.inline(F.array(*rows)))


def start_late_counts(
    events: DataFrame,
    report_path: str,
    ledger_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = DEFAULT_DELAY,
) -> StreamingQuery:
    """Counts the late contributions of every micro-batch into the table at ``report_path``."""
    allowance = interval_micros(delay)

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = version_before(spark, ledger_path, batch_id)
        known = known.first() if known is not None else None
        before, last = (known.before, known.last) if known else (None, None)
        # Watermarks are whole milliseconds.
        watermark = None if before is None else before // 1000 * 1000 - allowance
        path = f"{report_path}/batch_id={batch_id}"
        late_contributions(batch, watermark, batch_id).drop("batch_id").coalesce(1).write.mode("overwrite").parquet(path)
        newest = batch.agg(F.unix_micros(F.max("event_ts"))).first()[0]
        newest = max((t for t in (last, newest) if t is not None), default=None)
        entry = spark.createDataFrame([(last, newest)], "before long, last long")
        write_version(entry, ledger_path, batch_id)

    return (
        events.writeStream.queryName("late_contributions")
        .foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_late_counts(spark: SparkSession, report_path: str) -> DataFrame:
    """All counts so far; empty before the first batch."""
    columns = [part.split()[0] for part in LATE_COLUMNS.split(", ")]
    return spark.read.schema(LATE_COLUMNS).parquet(report_path).select(*columns)
