"""Live silence alerts from timers, built on ``applyInPandasWithState``.

The state keeps a few numbers per server, never raw rows. The function is a closure,
so it travels to the Python workers by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

ALERT_SCHEMA = StructType([
    StructField("server_id", StringType()), StructField("alert_ts", TimestampType()),
    StructField("last_heartbeat_ts", TimestampType()), StructField("alert_no", LongType()),
    StructField("message", StringType())])
MONITOR_STATE = StructType([StructField("max_ms", LongType()), StructField("alerts", LongType()),
                            StructField("due_ms", LongType())])
# The alert text: alert time, server id and last heartbeat time (HH:mm:ss.SSS, UTC).
ALERT_MESSAGE = "{} WARN! server [ {} ] may be shutdown, please restart. last heartbeat time is {}"


def silence_monitor_stream(heartbeats: DataFrame, timeout_ms: int = 5000) -> DataFrame:
    """Live silence alerts from processing-time timers, re-armed every timeout.

    An accepted heartbeat (newer than every earlier one of its server)
    resets the server's timer; when the timer fires the server is alerted
    and the timer is armed again, until the next accepted heartbeat. Stale
    heartbeats leave the timer as it is.
    """
    message = ALERT_MESSAGE
    columns = [f.name for f in ALERT_SCHEMA.fields]

    def monitor(key, chunks, state):
        import pandas as pd

        def clock(ts):
            return ts.strftime("%H:%M:%S.") + f"{ts.microsecond // 1000:03d}"

        server = key[0]
        if state.hasTimedOut:
            max_ms, alerts, _ = state.get
            alerts += 1
            now = pd.Timestamp.utcnow().tz_localize(None)
            last = pd.to_datetime(max_ms, unit="ms")
            state.update((max_ms, alerts, state.getCurrentProcessingTimeMs() + timeout_ms))
            state.setTimeoutDuration(timeout_ms)
            yield pd.DataFrame({"server_id": [server], "alert_ts": [now], "last_heartbeat_ts": [last],
                                "alert_no": [alerts],
                                "message": [message.format(clock(now), server, clock(last))]})
            return
        best, accepted = state.get[0] if state.exists else None, False
        for chunk in chunks:  # only the newest time matters, so a busy server's rows are never gathered
            newest = chunk["ts_ms"].max()
            if pd.notna(newest) and (best is None or newest > best):
                best, accepted = int(newest), True
        if accepted:
            state.update((best, 0, state.getCurrentProcessingTimeMs() + timeout_ms))
        if state.exists:
            state.setTimeoutDuration(max(1, state.get[2] - state.getCurrentProcessingTimeMs()))
        yield pd.DataFrame(columns=columns)

    return (heartbeats.select("seq", "server_id", "ts_ms", "arrival_ts")
            .groupBy("server_id")
            .applyInPandasWithState(monitor, ALERT_SCHEMA, MONITOR_STATE, "append",
                                    GroupStateTimeout.ProcessingTimeTimeout))
