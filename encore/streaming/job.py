"""The streaming job: decode the topic once per query and run the three
sliding-window aggregates and the raw landing side by side, each with its own
trigger and checkpoint."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from encore.sources.messages import decode_event_messages
from encore.streaming.landing import start_landing
from encore.streaming.windowed import WINDOWED, start_windowed


@dataclass(frozen=True)
class StreamPaths:
    """Where the job's tables and checkpoints live (a shared folder on a cluster)."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def start_streams(
    messages: DataFrame, paths: StreamPaths, available_now: bool = False, delay: str = "10 seconds"
) -> list[StreamingQuery]:
    """Starts the three windowed aggregates and the raw landing.

    With ``available_now`` every query drains what is available and stops;
    otherwise each runs on its own processing-time trigger (10 s, 30 s and
    20 s for the windows, 5 s for the landing).
    """
    decoded = decode_event_messages(messages)
    queries = []
    for name in WINDOWED:
        trigger = {"availableNow": True} if available_now else None
        queries.append(
            start_windowed(decoded, name, paths.table(name), paths.checkpoint(name), trigger, delay)
        )
    landing_trigger = {"availableNow": True} if available_now else None
    queries.append(
        start_landing(messages, paths.table("raw_events"), paths.checkpoint("raw_events"), landing_trigger)
    )
    return queries
