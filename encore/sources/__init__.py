"""Sources and sinks: stored tables, topic messages, batch records, exports."""

from encore.sources.encode import encode_events
from encore.sources.messages import (
    decode_event_messages,
    message_events,
    quarantine,
    flag_quarantined,
)
from encore.sources.records import conform_event_records
from encore.sources.tables import (
    read_event_messages,
    read_event_records,
    read_play_events,
    read_song_catalog,
    read_table,
)

__all__ = [
    "message_events",
    "quarantine",
    "read_event_messages",
    "read_event_records",
    "read_play_events",
    "read_song_catalog",
    "read_table",
    "flag_quarantined",
]
