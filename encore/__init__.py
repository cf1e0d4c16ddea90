"""encore: Spark-native analytics for music playback events.

Playback events (a listener plays, pauses, skips or completes a song on a
device in a city) arrive on a message topic and land in a raw warehouse
table.  This package turns them into reports, daily and hourly marts,
listening sessions, sliding-window stream aggregates, live dashboard figures
and data-quality results.  Every operator is a function from DataFrame to
DataFrame built on Spark's own operators, so the same code runs on a laptop
and on a cluster; jobs in :mod:`encore.plans` decide where results land.

Subpackages:

* :mod:`encore.sources` - reading tables and topics, decoding, encoding, sinks
* :mod:`encore.functions` - column expressions: time parsing, calendar, rates
* :mod:`encore.operators` - batch operators: report, marts, live figures,
  sessions, windows, quality checks
* :mod:`encore.streaming` - Structured Streaming versions of the operators
* :mod:`encore.plans` - end-to-end jobs that read, compute and write
"""

__version__ = "0.1.0"
