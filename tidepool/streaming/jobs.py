"""Streaming jobs: sources, stateful operators and restartable sinks wired together.

Every job takes a streaming source (a topic, or a folder where records or
files land), an output location and a checkpoint location. Sinks are the
file sink (exactly-once through its commit log) or ``foreachBatch`` writes
named by batch id (idempotent on replay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tidepool.functions.payload import payload_problem, payload_time_ms
from tidepool.functions.text import word_tokens
from tidepool.functions.times import parse_compact_time, window_start_of
from tidepool.operators import heartbeats as H
from tidepool.operators.files import enrich
from tidepool.operators.ordering import BUCKET, runs, scan, with_seq_bucket
from tidepool.streaming import state as S
from tidepool.streaming.changes import ChangeLog, newest, summed
from tidepool.streaming.firing import start_batches
from tidepool.streaming.monitor import LAST_HEARTBEAT

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def _file_sink(df: DataFrame, output: str, checkpoint: str, trigger: dict | None, format: str = "parquet"):
    return _run(df.writeStream.format(format).option("path", output)
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
                .option("checkpointLocation", checkpoint).outputMode("append"), trigger)


def append_job(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Write a stream's rows to ``output`` exactly once."""
    _file_sink(stream, output, checkpoint, trigger)


# --- heartbeats -------------------------------------------------------------

def accepted_heartbeats_job(stream: DataFrame, output: str, checkpoint: str,
                            trigger: dict | None = None) -> None:
    """Accepted heartbeats of a stream in arrival order, below ``output``/accepted.

    Each server's newest one is carried from batch to batch. A busy server's rows are
    spread over arrival-time slots.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        log = ChangeLog(batch.sparkSession, f"{output}/state", LAST_HEARTBEAT, newest("server_id"))
        known = log.read(batch_id).drop("batch")
        accepted = H.accept(known.unionByName(batch.select(*known.columns))).join(known.select("seq"), "seq", "left_anti").checkpoint()
        S.write_batch(accepted.select("seq", "server_id", "ts", "arrival_ts"), f"{output}/accepted", batch_id)
        last = F.max_by(F.struct("seq", "is_online", "ts_ms", "arrival_ts"), "ts_ms").alias("last")
        log.write(accepted.groupBy("server_id").agg(last).select("server_id", "last.*"), batch_id)

    start_batches(stream, step, checkpoint, trigger)


ACCEPTED = "seq long, server_id string, ts timestamp, arrival_ts timestamp"


def accepted_so_far(spark: SparkSession, output: str) -> DataFrame:
    return S.read_batches(spark, f"{output}/accepted", spark.createDataFrame([], ACCEPTED).schema)


# --- topic ------------------------------------------------------------------

def _with_payload(stream: DataFrame) -> DataFrame:
    return (stream.withColumn("p_ms", payload_time_ms("value"))
                  .withColumn("reason", payload_problem("value")))


MOVED = "seq long, topic string, partition int, event_ts timestamp, assigned_ts timestamp"


def _moved_times(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Each valid record with the greatest payload time of its partition so far.

    The greatest time of each partition is carried below ``state``; inside a batch a
    busy partition is spread over ranges of ``seq``.
    """
    log = ChangeLog(batch.sparkSession, state, "topic string, partition int, max_ms long", newest("topic", "partition"))
    carried = log.read(batch_id).drop("batch")
    valid = batch.select("seq", "topic", "partition", payload_time_ms("value").alias("p_ms")).filter("p_ms IS NOT NULL")
    moved = (scan(with_seq_bucket(valid, "seq"), "p_ms", "max", ["seq"], "_so_far", keys=["topic", "partition"])
             .join(carried, ["topic", "partition"], "left").withColumn("_ms", F.greatest("_so_far", "max_ms")).checkpoint())
    log.write(moved.groupBy("topic", "partition").agg(F.max("_ms").alias("max_ms")), batch_id)
    return moved.select("seq", "topic", "partition", F.timestamp_millis("p_ms").alias("event_ts"),
                        F.timestamp_millis("_ms").alias("assigned_ts"))


def monotonic_time_job(stream: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> None:
    """Per partition: the greatest payload time seen so far, below ``output``/records."""
    def step(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(_moved_times(batch, batch_id, f"{output}/state"), f"{output}/records", batch_id)

    start_batches(stream, step, checkpoint, trigger)


def moved_so_far(spark: SparkSession, output: str) -> DataFrame:
    return S.read_batches(spark, f"{output}/records", spark.createDataFrame([], MOVED).schema)


def decode_quarantine_job(stream: DataFrame, output: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None) -> None:
    """Decoded records to ``output``, invalid ones (seq, raw value, reason) to ``quarantine``.

    Both are written per micro-batch under the batch id, so a batch
    replayed after a restart replaces its own files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = _with_payload(batch).persist()
        S.write_batch(decoded.where(F.col("reason").isNull()).select(
            "seq", "topic", "partition", "offset",
            F.timestamp_millis("p_ms").alias("event_ts")), output, batch_id)
        S.write_batch(decoded.where(F.col("reason").isNotNull()).select("seq", "value", "reason"),
                      quarantine, batch_id)
        decoded.unpersist()

    _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


WINDOW_COUNT_SCHEMA = StructType([StructField("window_start", TimestampType()),
                                  StructField("count", LongType())])


def partition_window_counts_job(stream: DataFrame, output: str, quarantine: str, checkpoint: str,
                                trigger: dict | None = None) -> None:
    """10-minute window counts with each partition's late records moved forward.

    Invalid payloads go to the quarantine. A batch writes one row for each window
    that it touches; ``latest_counts`` adds them up.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(_with_payload(batch).filter("reason IS NOT NULL").select("seq", "value", "reason"), quarantine, batch_id)
        moved = _moved_times(batch, batch_id, f"{output}/state")
        _window_log(batch.sparkSession, output).write(
            moved.groupBy(window_start_of("assigned_ts", 600).alias("window_start")).agg(F.count(F.lit(1)).alias("count")), batch_id)

    start_batches(stream, step, checkpoint, trigger)


def _window_log(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/windows", "window_start timestamp, count long", summed("window_start"))


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts table after the last committed batch."""
    return _window_log(spark, output).read().select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"), "count")


def window_count_upsert_job(stream: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> None:
    """10-minute window counts by each record's own payload time, late records included.

    A micro-batch adds one small row per window it touches, stored under its id; a
    replayed batch replaces its rows. ``merged_window_counts`` reads the table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select(F.timestamp_millis(payload_time_ms("value")).alias("ts")).filter("ts IS NOT NULL")
        S.write_batch(timed.groupBy(window_start_of("ts", 600).alias("window_start"))
                      .agg(F.count(F.lit(1)).alias("count")), table, batch_id)

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)


def merged_window_counts(spark: SparkSession, table: str) -> DataFrame:
    """The window table: counts over all batches and how many batches changed each row."""
    return (S.read_batches(spark, table, WINDOW_COUNT_SCHEMA).groupBy("window_start")
            .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("revisions"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"),
                    "count", "revisions"))


RUN_SCHEMA = StructType([
    StructField("run_no", LongType()), StructField("topic", StringType()),
    StructField("partition", IntegerType()), StructField("first_seq", LongType()),
    StructField("last_seq", LongType()), StructField("length", LongType())])


def partition_runs_job(stream: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> None:
    """Runs of consecutive same-partition records, the open run carried across batches.

    Each micro-batch's runs are found with the batch form; the first joins
    the carried open run when it continues it. Closed runs go to
    ``output/closed``; the open run is state under ``output/open``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "topic", "partition")
        if rows.isEmpty():
            return
        found = runs(with_seq_bucket(rows, "seq"), "seq", ["topic", "partition"])
        carried = S.read_state(spark, f"{output}/open", batch_id, RUN_SCHEMA).collect()
        found = found.select("run_no", "topic", "partition", "first_seq", "last_seq", "length")
        if carried:
            c = carried[0]
            same = (F.col("run_no") == 1) & (F.col("topic") == c["topic"]) & \
                   (F.col("partition") == c["partition"])
            joins = found.where(same).limit(1).count() == 1
            offset = c["run_no"] - 1 if joins else c["run_no"]
            found = found.select(
                (F.col("run_no") + F.lit(offset)).alias("run_no"), "topic", "partition",
                F.when(same, F.lit(c["first_seq"])).otherwise(F.col("first_seq")).alias("first_seq"),
                "last_seq",
                F.when(same, F.col("length") + F.lit(c["length"])).otherwise(F.col("length"))
                .alias("length"))
            if not joins:
                found = found.unionByName(spark.createDataFrame([c], RUN_SCHEMA))
        last = found.agg(F.max("run_no")).first()[0]
        S.write_batch(found.where(F.col("run_no") != last), f"{output}/closed", batch_id)
        S.write_batch(found.where(F.col("run_no") == last), f"{output}/open", batch_id)

    _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger)


def run_report(spark: SparkSession, output: str) -> DataFrame:
    """Closed runs plus the open run (closed = false)."""
    closed = S.read_batches(spark, f"{output}/closed", RUN_SCHEMA).withColumn("closed", F.lit(True))
    batches = S.committed_batches(spark, f"{output}/open")
    if not batches:
        return closed
    open_run = spark.read.schema(RUN_SCHEMA).parquet(f"{output}/open/batch={batches[-1]}")
    return closed.unionByName(open_run.withColumn("closed", F.lit(False)))


# --- transfers --------------------------------------------------------------

OPEN_WINDOW_SCHEMA = StructType([
    StructField("payer", StringType()), StructField("window_start", TimestampType()),
    StructField("amount_sum", LongType()), StructField("row_count", LongType())])
WATERMARK_SCHEMA = StructType([StructField("max_ts", TimestampType())])


def sliding_sums_job(stream: DataFrame, output: str, checkpoint: str, delay_s: int = 600,
                     trigger: dict | None = None) -> None:
    """Per-payer 3-second windows sliding by 1 second, each emitted once when final.

    The watermark before a row is the greatest earlier event time minus
    ``delay_s``: exact per row, whatever the micro-batch cuts (the carried
    maximum plus a running maximum inside the batch). A row is dropped from
    the windows that end at or before its watermark. Windows are kept open
    in batch state and emitted once the watermark passes their end; call
    ``close_sliding_sums`` at the end of input for the rest.
    """
    delay = F.expr(f"INTERVAL {int(delay_s)} SECONDS")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = (batch.withColumn("ts", parse_compact_time("trans_time"))
                      .where(F.col("ts").isNotNull()).select("seq", "payer", "ts", "amount"))
        carried = S.read_state(spark, f"{output}/max", batch_id, WATERMARK_SCHEMA).collect()
        carried_max = carried[0]["max_ts"] if carried else None
        b = with_seq_bucket(timed, "seq")
        wm = scan(b, "ts", "max", ["seq"], "_before", inclusive=False).drop(BUCKET)
        if carried_max is not None:
            wm = wm.withColumn("_before", F.greatest("_before", F.lit(carried_max)))
        wm = wm.withColumn("watermark", F.col("_before") - delay)
        assigned = (wm.withColumn("_w", F.window("ts", "3 seconds", "1 second"))
                      .where(F.col("watermark").isNull() | (F.col("_w.end") > F.col("watermark")))
                      .groupBy("payer", F.col("_w.start").alias("window_start"))
                      .agg(F.sum("amount").cast("long").alias("amount_sum"),
                           F.count(F.lit(1)).alias("row_count")))
        opened = S.read_state(spark, f"{output}/open", batch_id, OPEN_WINDOW_SCHEMA)
        merged = (opened.unionByName(assigned).groupBy("payer", "window_start")
                        .agg(F.sum("amount_sum").cast("long").alias("amount_sum"),
                             F.sum("row_count").cast("long").alias("row_count"))).persist()
        new_max = timed.agg(F.max("ts")).first()[0]
        if carried_max is not None and (new_max is None or carried_max > new_max):
            new_max = carried_max
        S.write_batch(spark.createDataFrame([(new_max,)], WATERMARK_SCHEMA), f"{output}/max", batch_id)
        if new_max is None:
            S.write_batch(merged, f"{output}/open", batch_id)
            S.write_batch(merged.limit(0), f"{output}/final", batch_id)
            return
        end = F.col("window_start") + F.expr("INTERVAL 3 SECONDS")
        done = end <= F.lit(new_max) - delay
        S.write_batch(merged.where(done), f"{output}/final", batch_id)
        S.write_batch(merged.where(~done), f"{output}/open", batch_id)
        merged.unpersist()

    _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger)


def close_sliding_sums(spark: SparkSession, output: str) -> DataFrame:
    """All final windows, closing the windows still open at end of input."""
    final = S.read_batches(spark, f"{output}/final", OPEN_WINDOW_SCHEMA)
    batches = S.committed_batches(spark, f"{output}/open")
    if batches:
        final = final.unionByName(
            spark.read.schema(OPEN_WINDOW_SCHEMA).parquet(f"{output}/open/batch={batches[-1]}"))
    return final.select("payer", "window_start",
                        (F.col("window_start") + F.expr("INTERVAL 3 SECONDS")).alias("window_end"),
                        "amount_sum", "row_count")


PANE_STATE = "payer string, window_start timestamp, n long, amount_sum long"


def _pane_log(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/state", PANE_STATE, newest("payer", "window_start"))


PANE_SCHEMA = StructType([
    StructField("payer", StringType()), StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()), StructField("pane", StringType()),
    StructField("pane_index", LongType()), StructField("amount_sum", LongType()),
    StructField("row_count", LongType())])


def count_fired_panes_job(stream: DataFrame, output: str, checkpoint: str, every: int = 2,
                          trigger: dict | None = None) -> None:
    """Early panes on every ``every``-th row of a payer's window, on a stream.

    Per (payer, window) the count and sum so far are batch state; a batch's
    rows continue the ordinals. Finals come from ``close_count_panes``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timed = (batch.withColumn("ts", parse_compact_time("trans_time"))
                      .where(F.col("ts").isNotNull()).select("seq", "payer", "ts", "amount"))
        assigned = (timed.withColumn("_w", F.window("ts", "3 seconds", "1 second"))
                         .select("seq", "payer", "amount", F.col("_w.start").alias("window_start"),
                                 F.col("_w.end").alias("window_end")))
        log = _pane_log(spark, output)
        p = log.read(batch_id).select("payer", "window_start", F.col("n").alias("_n0"),
                        F.col("amount_sum").alias("_s0"))
        w = Window.partitionBy("payer", "window_start").orderBy("seq")
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = (assigned.join(p, ["payer", "window_start"], "left")
                          .withColumn("pane_index", F.coalesce("_n0", F.lit(0)) + F.row_number().over(w))
                          .withColumn("amount_sum", F.coalesce("_s0", F.lit(0)) + F.sum("amount").over(upto)))
        early = (ranked.where(F.col("pane_index") % every == 0)
                       .select("payer", "window_start", "window_end", F.lit("early").alias("pane"),
                               F.col("pane_index").cast("long"), F.col("amount_sum").cast("long"),
                               F.col("pane_index").cast("long").alias("row_count")))
        S.write_batch(early, f"{output}/panes", batch_id)
        now = (ranked.groupBy("payer", "window_start")
                     .agg(F.max("pane_index").alias("n"), F.max_by("amount_sum", "pane_index")
                          .alias("amount_sum")))
        log.write(now.select("payer", "window_start", F.col("n").cast("long"), F.col("amount_sum").cast("long")), batch_id)

    _run(stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint), trigger)


def close_count_panes(spark: SparkSession, output: str) -> DataFrame:
    """Early panes plus one final pane per window from the last state."""
    panes = S.read_batches(spark, f"{output}/panes", PANE_SCHEMA)
    st = _pane_log(spark, output).read()
    finals = st.select("payer", "window_start",
                       (F.col("window_start") + F.expr("INTERVAL 3 SECONDS")).alias("window_end"),
                       F.lit("final").alias("pane"), F.col("n").alias("pane_index"), "amount_sum",
                       F.col("n").alias("row_count"))
    return panes.unionByName(finals)


# --- landing files ----------------------------------------------------------

def word_totals_job(lines: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> None:
    """Running word totals: each batch writes the totals that it changed (update mode).

    ``latest_totals`` reads each word's newest one."""
    counts = (lines.select(F.explode(word_tokens("value")).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _word_log(batch.sparkSession, output).write(batch.select("word", F.col("n").cast("long")), batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint), trigger)


def _word_log(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, output, "word string, n long", newest("word"))


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The word totals after the last committed batch."""
    return _word_log(spark, output).read().drop("batch")


def side_file_enrich_job(lines: DataFrame, prefix: str, output: str, checkpoint: str,
                         trigger: dict | None = None) -> None:
    """Stream-static enrichment: the side list is loaded once and shared by every batch."""
    _file_sink(enrich(lines, prefix), output, checkpoint, trigger)


def copy_lines_job(lines: DataFrame, output: str, checkpoint: str,
                   trigger: dict | None = None) -> None:
    """Copy landing lines to text files exactly once (file sink + checkpoint).

    Each output line is a JSON object with the copied line and its place, so the
    files can be put together again in any order.
    """
    _file_sink(lines, output, checkpoint, trigger, "json")
