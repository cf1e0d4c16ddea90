"""From the event topic to a warehouse that can be queried by name.

The schema ``dev`` or ``prod`` of the catalog holds the landed events, the
quarantined messages, the marts and the check results as tables, and the staged
events as a view.  The files lie under one folder; running again on it lands
only what is new in the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.plans.marts import MART_BUILDERS, check_target, refresh_marts
from encore.session import run_dir
from encore.sources.messages import DECODED_COLUMNS, QUARANTINE_COLUMNS, flag_quarantined
from encore.sources.sinks import materialize, register_table
from encore.sources.tables import read_event_messages
from encore.streaming.landing import start_quarantined_landing
from encore.streaming.source import stored_topic_stream

# The staged events as a view over the raw table.  Calendar fields come from
# epoch microseconds, so they are in UTC whatever the session's time zone.
STAGING_VIEW = """
CREATE OR REPLACE VIEW {schema}.stage_events AS
SELECT event_id, event_ts, user_id, song_id, artist_id, action, device, location,
       cast(pmod(micros, 86400000000) div 3600000000 AS int) AS event_hour,
       cast(pmod(days + 4, 7) AS int) AS day_of_week,
       date_from_unix_date(cast(days AS int)) AS event_date,
       if(action <=> 'play', 1, 0) AS is_play_event,
       if(action <=> 'skip', 1, 0) AS is_skip_event,
       if(action <=> 'complete', 1, 0) AS is_complete_event
FROM (
  SELECT *, (micros - pmod(micros, 86400000000)) div 86400000000 AS days
  FROM (SELECT *, unix_micros(event_ts) AS micros FROM {schema}.raw_events)
)
WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL
"""


def _land(spark: SparkSession, base_dir: str, target: str, root: str) -> None:
    """Lands new messages and registers the raw and quarantine tables."""
    path = f"{root}/{target}/messages"
    query = start_quarantined_landing(
        stored_topic_stream(spark, base_dir), path, f"{root}/{target}/checkpoint", {"availableNow": True}
    )
    query.awaitTermination()
    fields = flag_quarantined(read_event_messages(spark, base_dir)).schema
    batch = StructField("batch_id", LongType())
    for name, flag, columns in (("raw_events", "false", DECODED_COLUMNS), ("quarantine", "true", QUARANTINE_COLUMNS)):
        register_table(
            spark, f"{target}.{name}", f"{path}/quarantined={flag}",
            StructType([fields[c] for c in columns] + [batch]), "batch_id",
        )


def topic_to_warehouse(
    spark: SparkSession,
    base_dir: str,
    target: str = "dev",
    root: str | None = None,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Lands the topic, checks it, rebuilds staging and marts; one row per relation.

    Returns relation, kind, row_count and total_events.  Corrupt messages go to
    the quarantine table.  Failing checks do not stop the run; their results
    stay in ``check_results``.
    """
    check_target(target)
    root = root or run_dir(spark, "topic_warehouse")
    _land(spark, base_dir, target, root)
    spark.sql(STAGING_VIEW.format(schema=target))
    results = refresh_marts(
        spark.table(f"{target}.raw_events"), max_rows, f"{root}/{target}",
        lambda mart, name: materialize(mart, name, "table", target, root),
    )
    log = spark.read.parquet(f"{root}/{target}/check_results")
    register_table(spark, f"{target}.check_results", f"{root}/{target}/check_results", log.schema, "run_name")

    def count(name: str, kind: str, total: str | None) -> DataFrame:
        rows = results if name == "check_results" else spark.table(f"{target}.{name}")
        total = F.expr(total).cast("long") if total else F.lit(None).cast("long")
        rows = rows.agg(F.count("*").alias("row_count"), total.alias("total_events"))
        return rows.select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), "row_count", "total_events")

    found = count("raw_events", "table", "count(*)")
    found = found.union(count("quarantine", "table", None)).union(count("stage_events", "view", "count(*)"))
    for name in MART_BUILDERS:
        found = found.union(count(name, "table", "coalesce(sum(total_events), 0)"))
    return found.union(count("check_results", "table", None))
