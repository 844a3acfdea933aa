"""A silence monitor that goes on over micro-batches and runs, and what it knows.

The state is every server's newest accepted heartbeat and the place in arrival order
up to which heartbeats have been taken in. A batch writes only the servers that it
has news of. Which alerts are due follows from the state, so none is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import heartbeats as H
from tidepool.streaming.changes import ChangeLog, newest
from tidepool.streaming.firing import start_batches
from tidepool.streaming.state import committed_batches, read_batches, read_state, write_batch

LAST_HEARTBEAT = "server_id string, seq long, is_online boolean, ts_ms long, arrival_ts timestamp"
HORIZON = "arrival_ts timestamp, seq long"
ALERTS = "server_id string, alert_ts timestamp, last_heartbeat_ts timestamp, alert_no long, message string"


def _servers(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/state", LAST_HEARTBEAT, newest("server_id"))


def _horizon(spark: SparkSession, output: str, before: int = 1 << 62) -> Row | None:
    """Arrival time and number of the last heartbeat taken in."""
    return read_state(spark, f"{output}/horizon", before, spark.createDataFrame([], HORIZON).schema).first()


def take_heartbeats(fresh: DataFrame, output: str, run: int) -> None:
    """Take in heartbeats that arrived after those of earlier runs; write the alerts due until the last one."""
    spark = fresh.sparkSession
    log, before = _servers(spark, output), _horizon(spark, output, run)
    last = fresh.agg(F.max(F.struct("arrival_ts", "seq")).alias("last")).select("last.*").first()
    until = before if last.arrival_ts is None else last
    if until is None:
        return
    known = log.read(run).drop("batch")
    accepted = H.accept(known.unionByName(fresh.select(*known.columns))).checkpoint()
    alerts = H.alert_rows(H.silences(accepted, until.arrival_ts))
    if before is not None:
        alerts = alerts.filter(F.col("alert_ts") >= F.lit(before.arrival_ts))
    write_batch(alerts, f"{output}/alerts", run)
    newest_ones = accepted.groupBy("server_id").agg(
        F.max_by(F.struct("seq", "is_online", "ts_ms", "arrival_ts"), "ts_ms").alias("last")).select("server_id", "last.*")
    log.write(newest_ones.join(known.select("server_id", "ts_ms"), ["server_id", "ts_ms"], "left_anti")
              .select(*known.columns), run)
    write_batch(spark.createDataFrame([until], HORIZON), f"{output}/horizon", run)


def take_new_heartbeats(heartbeats: DataFrame, output: str) -> None:
    """One run over a table that grows: takes what lies after the last run in arrival order."""
    spark = heartbeats.sparkSession
    last = _horizon(spark, output)
    if last is not None:
        at = F.lit(last.arrival_ts)
        heartbeats = heartbeats.filter((F.col("arrival_ts") > at) | ((F.col("arrival_ts") == at) & (F.col("seq") > last.seq)))
    take_heartbeats(heartbeats, output, max(committed_batches(spark, f"{output}/horizon"), default=-1) + 1)


def silence_monitor_job(heartbeats: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """The monitor on a stream of heartbeats in arrival order."""
    start_batches(heartbeats, lambda batch, run: take_heartbeats(batch, output, run), checkpoint, trigger)


def silence_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts of all runs."""
    return read_batches(spark, f"{output}/alerts", spark.createDataFrame([], ALERTS).schema)


def monitor_state(spark: SparkSession, output: str, timeout_ms: int = H.DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Each server's newest heartbeat and next alert, from the saved state alone."""
    last = _horizon(spark, output)
    now = F.unix_micros(F.lit(last and last.arrival_ts).cast("timestamp"))
    step, arrived = int(timeout_ms) * 1000, F.unix_micros("arrival_ts")
    alerts = F.greatest(F.lit(1), F.ceil((now - arrived) / step)).cast("long")
    return _servers(spark, output).read().select(
        "server_id", F.timestamp_millis("ts_ms").alias("last_ts"), F.col("arrival_ts").alias("last_arrival_ts"),
        F.timestamp_micros(arrived + alerts * step).alias("next_alert_ts"))
