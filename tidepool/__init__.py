"""tidepool: event-stream analytics on Spark.

Composable DataFrame operators for windowed aggregates with early, late,
periodic and final results, out-of-order event handling, heartbeat silence
alerts, partitioned-log statistics and quotas, word counts over landing
files, side-file enrichment and restartable file and topic delivery.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down as usual.
"""

__version__ = "0.1.0"
