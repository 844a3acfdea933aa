"""Heartbeat monitoring: acceptance, last heartbeat, silences and alerts.

A server's heartbeats are taken in arrival order, (arrival_ts, seq). A
heartbeat is accepted when it is the server's first or its own clock time
(ts_ms) is newer than every earlier one; stale and repeated deliveries
change nothing. A server is silent once ``timeout`` passes without an
accepted heartbeat, and is alerted again every ``timeout`` after that.

Per-server order is kept with bucketed scans over arrival-time slots, so a
server that beats many times a second is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import BUCKET, scan, with_time_bucket

ARRIVAL_ORDER = ["arrival_ts", "seq"]
DEFAULT_TIMEOUT_MS = 5000
# Width of the arrival-time slots used to split a server's history.
DEFAULT_SLOT_SECONDS = 600

ALERT_MESSAGE = "%s WARN! server [ %s ] may be shutdown, please restart. last heartbeat time is %s"
CLOCK_FORMAT = "HH:mm:ss.SSS"


def accept(heartbeats: DataFrame, slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """Accepted heartbeats: seq, server_id, ts, arrival_ts, is_online, ts_ms."""
    timed = heartbeats.where(F.col("ts_ms").isNotNull())
    b = with_time_bucket(timed, "arrival_ts", slot_seconds)
    prev = scan(b, "ts_ms", "max", ARRIVAL_ORDER, "_prev_max", keys=["server_id"],
                inclusive=False)
    return (prev.where(F.col("_prev_max").isNull() | (F.col("ts_ms") > F.col("_prev_max")))
                .select("seq", "server_id", F.timestamp_millis("ts_ms").alias("ts"),
                        "arrival_ts", "is_online", "ts_ms"))


def with_next_arrival(accepted: DataFrame, slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """Add next_arrival_ts: the server's next accepted arrival (a suffix scan)."""
    b = with_time_bucket(accepted, "arrival_ts", slot_seconds)
    return scan(b, "arrival_ts", "min", ARRIVAL_ORDER, "next_arrival_ts", keys=["server_id"],
                inclusive=False, reverse=True).drop(BUCKET)


def with_prev_arrival(accepted: DataFrame, slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """Add prev_arrival_ts: the server's previous accepted arrival."""
    b = with_time_bucket(accepted, "arrival_ts", slot_seconds)
    return scan(b, "arrival_ts", "max", ARRIVAL_ORDER, "prev_arrival_ts", keys=["server_id"],
                inclusive=False).drop(BUCKET)


def horizon(heartbeats: DataFrame):
    """H, the greatest arrival time in the input (one scalar)."""
    return heartbeats.agg(F.max("arrival_ts")).first()[0]


def silences(accepted: DataFrame, horizon_ts, timeout_ms: int = DEFAULT_TIMEOUT_MS,
             slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """Each accepted heartbeat with the end of the silence after it and its alerts.

    The silence runs to the next accepted arrival, or to the horizon H. The
    alerts are a + k * timeout for k >= 1 strictly before that end.
    """
    nxt = with_next_arrival(accepted, slot_seconds)
    end = F.coalesce(F.col("next_arrival_ts"), F.lit(horizon_ts).cast("timestamp"))
    span = F.unix_micros(end) - F.unix_micros("arrival_ts")
    step = int(timeout_ms) * 1000
    alerts = F.when(span > 0, F.floor((span - 1) / F.lit(step))).otherwise(F.lit(0))
    return (nxt.withColumn("silent_to", end)
               .withColumn("open", F.col("next_arrival_ts").isNull())
               .withColumn("_span_us", span)
               .withColumn("alerts", alerts.cast("long")))


def last_heartbeats(heartbeats: DataFrame, accepted: DataFrame,
                    timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Each server's newest accepted heartbeat and its silence deadline."""
    acc = accepted.groupBy("server_id").agg(
        F.max("ts").alias("last_ts"),
        F.max_by("arrival_ts", "ts").alias("last_arrival_ts"),
        F.count(F.lit(1)).alias("accepted"))
    received = heartbeats.groupBy("server_id").agg(F.count(F.lit(1)).alias("received"))
    return (acc.join(received, "server_id")
               .select("server_id", "last_ts", "last_arrival_ts",
                       (F.col("last_arrival_ts") + F.expr(f"INTERVAL {int(timeout_ms)} MILLISECOND"))
                       .alias("deadline"), "accepted", "received"))


def outages(silence: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Silences longer than the timeout."""
    return (silence.where(F.col("_span_us") > int(timeout_ms) * 1000)
                   .select("server_id", F.col("arrival_ts").alias("silent_from"), "silent_to",
                           "open", "alerts", F.col("ts").alias("last_ts")))


def alert_rows(silence: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """One row per alert, with its number and message."""
    step = int(timeout_ms) * 1000
    fmt = CLOCK_FORMAT
    rows = (silence.where(F.col("alerts") > 0)
                   .select("server_id", "arrival_ts", F.col("ts").alias("last_heartbeat_ts"),
                           F.explode(F.sequence(F.lit(1).cast("long"), F.col("alerts")))
                           .alias("alert_no"))
                   .withColumn("alert_ts", F.timestamp_micros(
                       F.unix_micros("arrival_ts") + F.col("alert_no") * F.lit(step))))
    return rows.select("server_id", "alert_ts", "last_heartbeat_ts", "alert_no",
                       F.format_string(ALERT_MESSAGE, F.date_format("alert_ts", fmt),
                                       F.col("server_id"),
                                       F.date_format("last_heartbeat_ts", fmt)).alias("message"))


def registry(servers: DataFrame) -> DataFrame:
    """The registry with repeated rows removed (one row per server_id)."""
    return servers.dropDuplicates(["server_id"])


def zone_summary(silence: DataFrame, servers: DataFrame) -> DataFrame:
    """Servers, alerting servers and alerts per registry zone and role."""
    per_server = silence.groupBy("server_id").agg(F.sum("alerts").alias("alerts"))
    reg = registry(servers).select("server_id", "zone", "role")
    return (per_server.join(reg, "server_id", "left")
            .groupBy("zone", "role")
            .agg(F.count(F.lit(1)).alias("servers"),
                 F.count(F.when(F.col("alerts") > 0, 1)).alias("alerting"),
                 F.sum("alerts").cast("long").alias("alerts")))


def unregistered(heartbeats: DataFrame, servers: DataFrame) -> DataFrame:
    """Servers sending heartbeats that the registry does not list."""
    return (heartbeats.join(servers.select("server_id"), "server_id", "left_anti")
            .groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("heartbeats"),
                 F.min("arrival_ts").alias("first_arrival_ts"),
                 F.max("arrival_ts").alias("last_arrival_ts")))


def after_retirement(accepted: DataFrame, servers: DataFrame) -> DataFrame:
    """Accepted heartbeats that arrive after their server's retirement."""
    retired = registry(servers).where(F.col("retired_at").isNotNull()).select(
        "server_id", "retired_at")
    return (accepted.join(retired, "server_id")
            .where(F.col("arrival_ts") > F.col("retired_at"))
            .select("seq", "server_id", "arrival_ts", "retired_at"))


def gap_histogram(accepted: DataFrame, servers: DataFrame, cap_s: int = 60,
                  slot_seconds: int = DEFAULT_SLOT_SECONDS) -> DataFrame:
    """Arrival gaps between consecutive accepted heartbeats, in whole seconds, per role."""
    prev = with_prev_arrival(accepted, slot_seconds).where(F.col("prev_arrival_ts").isNotNull())
    gap_us = F.unix_micros("arrival_ts") - F.unix_micros("prev_arrival_ts")
    bucket = F.least(F.floor(gap_us / F.lit(1_000_000)), F.lit(cap_s)).cast("int")
    reg = registry(servers).select("server_id", "role")
    return (prev.withColumn("bucket", bucket)
                .join(reg, "server_id", "left")
                .groupBy("role", "bucket").agg(F.count(F.lit(1)).alias("gaps")))


def delay_quantiles(heartbeats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per server: samples and approximate median and 99th percentile of delay (ms)."""
    delay = F.floor(F.unix_micros("arrival_ts") / F.lit(1000)).cast("long") - F.col("ts_ms")
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (heartbeats.where(F.col("ts_ms").isNotNull())
            .groupBy("server_id")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("server_id", "samples", F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p99_ms")))


def outage_timeline(silence: DataFrame, servers: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Servers down per zone and minute: how many in all, and most at one moment.

    A server is down from ``timeout_ms`` after its last heartbeat to the next one.
    Changes are summed by instant before they are added up along a minute, so the
    rows of a zone's minute do not grow with its servers.
    """
    minute_us = 60_000_000
    start, end = F.unix_micros("silent_from") + int(timeout_ms) * 1000, F.unix_micros("silent_to")
    down = (outages(silence, timeout_ms).select("server_id", start.alias("start"), end.alias("end"))
            .join(registry(servers).select("server_id", "zone"), "server_id", "left"))
    first = F.col("start") - F.pmod("start", F.lit(minute_us))
    in_minute = down.withColumn("minute", F.explode(F.sequence(first, F.col("end") - 1, F.lit(minute_us))))

    def change(at: Column, by: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"))

    changes = F.array(change(F.greatest("start", "minute"), 1), change(F.col("end"), -1))
    per_server = in_minute.groupBy("zone", "minute", "server_id").agg(F.flatten(F.collect_list(changes)).alias("changes"))
    instants = (per_server.select("zone", "minute", F.posexplode("changes").alias("pos", "c"))
                .groupBy("zone", "minute", "c.at").agg(F.sum("c.by").alias("by"), F.count_if(F.col("pos") == 0).alias("servers")))
    so_far = Window.partitionBy("zone", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (instants.withColumn("down", F.sum("by").over(so_far)).groupBy("zone", "minute")
            .agg(F.sum("servers").alias("servers_down"), F.max("down").alias("peak_down"))
            .withColumn("minute", F.timestamp_micros("minute")))
