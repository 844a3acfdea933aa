"""Jobs over server heartbeats and the server registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import heartbeats as H
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table
from tidepool.streaming.monitor import silence_alerts, take_new_heartbeats


def _heartbeats(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "heartbeats")


def _servers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "servers")


ACCEPTED_HEARTBEATS_SQL = """
WITH r AS (SELECT *, max(ts_ms) OVER (PARTITION BY server_id ORDER BY arrival_ts, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM heartbeats WHERE ts_ms IS NOT NULL)
SELECT seq, server_id, make_timestamp(ts_ms * 1000) AS ts, arrival_ts AT TIME ZONE 'UTC' AS arrival_ts,
       is_online
FROM r WHERE prev_max IS NULL OR ts_ms > prev_max
"""


def accepted_heartbeats(spark: SparkSession, base: str) -> DataFrame:
    """Each server's first heartbeat and those newer than every earlier one."""
    return H.accept(_heartbeats(spark, base)).select("seq", "server_id", "ts", "arrival_ts",
                                                     "is_online")


_ACCEPTED_SQL = ACCEPTED_HEARTBEATS_SQL

LAST_HEARTBEAT_PER_SERVER_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
r AS (SELECT server_id, count(*) AS received FROM heartbeats GROUP BY 1)
SELECT server_id, max(ts) AS last_ts, arg_max(arrival_ts, ts) AS last_arrival_ts,
       arg_max(arrival_ts, ts) + INTERVAL 5 SECOND AS deadline, count(*) AS accepted,
       any_value(received) AS received
FROM a JOIN r USING (server_id) GROUP BY server_id
"""


def last_heartbeat_per_server(spark: SparkSession, base: str) -> DataFrame:
    """Each server's newest accepted heartbeat and its 5-second silence deadline."""
    hb = _heartbeats(spark, base)
    return H.last_heartbeats(hb, H.accept(hb))


_SILENCE_SQL = f"""
WITH a AS ({_ACCEPTED_SQL}),
h AS (SELECT max(arrival_ts) AT TIME ZONE 'UTC' AS hz FROM heartbeats),
n AS (SELECT a.*, lead(arrival_ts) OVER (PARTITION BY server_id ORDER BY arrival_ts, seq) AS nxt,
             h.hz FROM a, h)
SELECT *, coalesce(nxt, hz) AS silent_to,
       epoch_us(coalesce(nxt, hz)) - epoch_us(arrival_ts) AS span_us,
       CASE WHEN epoch_us(coalesce(nxt, hz)) - epoch_us(arrival_ts) > 0
            THEN (epoch_us(coalesce(nxt, hz)) - epoch_us(arrival_ts) - 1) // 5000000 ELSE 0 END
         AS alerts
FROM n
"""

SERVER_OUTAGE_EPISODES_SQL = f"""
SELECT server_id, arrival_ts AS silent_from, silent_to, nxt IS NULL AS open, alerts, ts AS last_ts
FROM ({_SILENCE_SQL}) WHERE span_us > 5000000
"""


def _silence(spark: SparkSession, base: str) -> DataFrame:
    hb = _heartbeats(spark, base)
    return H.silences(H.accept(hb), H.horizon(hb))


def server_outage_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Silences longer than the 5-second timeout, with their alerts."""
    return H.outages(_silence(spark, base))


SERVER_SILENCE_MONITOR_SQL = f"""
SELECT server_id, arrival_ts + to_microseconds(k * 5000000) AS alert_ts, ts AS last_heartbeat_ts,
       k AS alert_no,
       format('{{}} WARN! server [ {{}} ] may be shutdown, please restart. last heartbeat time is {{}}',
              strftime(arrival_ts + to_microseconds(k * 5000000), '%H:%M:%S.%g'), server_id,
              strftime(ts, '%H:%M:%S.%g')) AS message
FROM ({_SILENCE_SQL}) s, LATERAL range(1, s.alerts + 1) r(k)
"""


def monitor_silence(heartbeats: DataFrame, output: str) -> DataFrame:
    """Alert on silent servers, going on from where the last run with ``output`` stopped.

    Takes the heartbeats that come after the last run's in arrival order. A run that
    fails is repeated under its own number. Returns the alerts of all runs.
    """
    take_new_heartbeats(heartbeats, output)
    return silence_alerts(heartbeats.sparkSession, output)


def server_silence_monitor(spark: SparkSession, base: str, output: str | None = None,
                           show: bool = False) -> DataFrame:
    """Repeating alerts every 5 seconds while a server stays silent.

    Running again with the same ``output`` takes the heartbeats that have arrived
    since. With ``show`` the messages are printed by the tasks that produce them.
    """
    alerts = monitor_silence(_heartbeats(spark, base), output or scratch_path(spark, "silence"))
    if show:
        from tidepool.sinks.console import print_column

        print_column(alerts, "message")
    return alerts


ZONE_SILENCE_SUMMARY_SQL = f"""
WITH s AS (SELECT server_id, sum(alerts) AS alerts FROM ({_SILENCE_SQL}) GROUP BY 1),
reg AS (SELECT DISTINCT server_id, zone, role FROM servers)
SELECT zone, role, count(*) AS servers, count(*) FILTER (WHERE alerts > 0) AS alerting,
       sum(alerts)::BIGINT AS alerts
FROM s LEFT JOIN reg USING (server_id) GROUP BY zone, role
"""


def zone_silence_summary(spark: SparkSession, base: str) -> DataFrame:
    """Silence alerts per registry zone and role."""
    return H.zone_summary(_silence(spark, base), _servers(spark, base))


UNREGISTERED_HEARTBEAT_SERVERS_SQL = """
SELECT server_id, count(*) AS heartbeats, min(arrival_ts) AT TIME ZONE 'UTC' AS first_arrival_ts,
       max(arrival_ts) AT TIME ZONE 'UTC' AS last_arrival_ts
FROM heartbeats WHERE server_id NOT IN (SELECT server_id FROM servers) GROUP BY server_id
"""


def unregistered_heartbeat_servers(spark: SparkSession, base: str) -> DataFrame:
    """Servers that send heartbeats but are missing from the registry."""
    return H.unregistered(_heartbeats(spark, base), _servers(spark, base))


RETIRED_SERVER_HEARTBEATS_SQL = f"""
SELECT a.seq, a.server_id, a.arrival_ts, r.retired_at AT TIME ZONE 'UTC' AS retired_at
FROM ({_ACCEPTED_SQL}) a JOIN (SELECT DISTINCT server_id, retired_at FROM servers) r USING (server_id)
WHERE r.retired_at IS NOT NULL AND a.arrival_ts > r.retired_at AT TIME ZONE 'UTC'
"""


def retired_server_heartbeats(spark: SparkSession, base: str) -> DataFrame:
    """Accepted heartbeats that arrive after the server's retirement."""
    return H.after_retirement(H.accept(_heartbeats(spark, base)), _servers(spark, base))


HEARTBEAT_GAP_HISTOGRAM_SQL = f"""
WITH g AS (SELECT server_id, epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER
                  (PARTITION BY server_id ORDER BY arrival_ts, seq)) AS gap_us FROM ({_ACCEPTED_SQL}))
SELECT r.role, CAST(least(floor(gap_us / 1000000), 60) AS INTEGER) AS bucket, count(*) AS gaps
FROM g LEFT JOIN (SELECT DISTINCT server_id, role FROM servers) r USING (server_id)
WHERE gap_us IS NOT NULL GROUP BY 1, 2
"""


def heartbeat_gap_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Arrival gaps between accepted heartbeats in whole seconds, per server role."""
    return H.gap_histogram(H.accept(_heartbeats(spark, base)), _servers(spark, base))


def approx_heartbeat_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per server: approximate median and 99th percentile of delivery delay."""
    return H.delay_quantiles(_heartbeats(spark, base))


def server_status_upsert(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """A status table keyed by server_id, merged hour batch by hour batch.

    An hour changes a server's row when its newest heartbeat beats those of all
    earlier hours. An hour that runs again replaces its own rows.
    """
    from tidepool.sinks.upsert import store_batches

    newest = F.max_by("arrival_ts", F.struct("ts_ms", -F.unix_micros("arrival_ts"))).alias("last_arrival_ts")
    hours = (_heartbeats(spark, base).filter("ts_ms IS NOT NULL")
             .groupBy("server_id", F.date_format("arrival_ts", "yyyyMMddHH").alias("hour"))
             .agg(F.max("ts_ms").alias("ts_ms"), newest))
    stored = store_batches(hours, table or scratch_path(spark, "server-status"), "hour")
    earlier = Window.partitionBy("server_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("ts_ms").over(earlier)
    return (stored.withColumn("changed", before.isNull() | (F.col("ts_ms") > before)).filter("changed")
            .groupBy("server_id").agg(F.timestamp_millis(F.max("ts_ms")).alias("last_ts"),
                                      F.max_by("last_arrival_ts", "ts_ms").alias("last_arrival_ts"),
                                      F.count(F.lit(1)).alias("updates")))


SERVER_FLAPPING_SQL = f"""
WITH s AS (SELECT *, lag(is_online) OVER (PARTITION BY server_id ORDER BY arrival_ts, seq) AS before
           FROM ({_ACCEPTED_SQL}) WHERE is_online IS NOT NULL)
SELECT server_id, date_trunc('hour', arrival_ts) AS hour, count(*) AS changes,
       count(*) FILTER (before) AS went_offline
FROM s WHERE before <> is_online GROUP BY ALL HAVING count(*) > 10
"""


def server_flapping_report(spark: SparkSession, base: str, more_than: int = 10) -> DataFrame:
    """Servers whose reported state changes more than ``more_than`` times in an hour."""
    states = H.accept(_heartbeats(spark, base)).filter("is_online IS NOT NULL").select(
        "server_id", "seq", "arrival_ts", "is_online")
    in_order = Window.partitionBy("server_id").orderBy("arrival_ts", "seq")
    changes = states.withColumn("before", F.lag("is_online").over(in_order)).filter("before <> is_online")
    return (changes.groupBy("server_id", F.date_trunc("hour", "arrival_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_if("before").alias("went_offline"))
            .filter(F.col("changes") > more_than))


ZONE_OUTAGE_TIMELINE_SQL = f"""
WITH o AS (SELECT server_id, silent_from + INTERVAL 5 SECOND AS down_from, silent_to FROM ({SERVER_OUTAGE_EPISODES_SQL})),
m AS (SELECT o.*, r.zone, unnest(range(date_trunc('minute', down_from), silent_to, INTERVAL 1 MINUTE)) AS minute
      FROM o LEFT JOIN (SELECT DISTINCT server_id, zone FROM servers) r USING (server_id)),
s AS (SELECT *, greatest(down_from, minute) AS start FROM m),
n AS (SELECT a.zone, a.minute, a.server_id, a.start, count(*) AS down
      FROM s a JOIN s b ON a.minute = b.minute AND a.zone IS NOT DISTINCT FROM b.zone
                       AND b.start <= a.start AND b.silent_to > a.start
      GROUP BY ALL)
SELECT zone, minute, count(DISTINCT server_id) AS servers_down, max(down) AS peak_down FROM n GROUP BY ALL
"""


def zone_outage_timeline(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """How many servers of each zone were silent at once, minute by minute."""
    result = H.outage_timeline(_silence(spark, base), _servers(spark, base))
    if output:
        result.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return result
