"""Delivery of topic records on a stream: chunks of bounded size, and reading once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ordering import BUCKET, running_count, with_seq_bucket
from tidepool.streaming.changes import COMPACT_AFTER, ChangeLog, newest
from tidepool.streaming.firing import start_batches
from tidepool.streaming.state import read_batches, write_batch

WRITER = ["topic", "partition", "day"]
OPEN_CHUNKS = "topic string, partition int, day date, chunk_no int, offsets array<long>"
CHUNKS = "topic string, partition int, day date, chunk_no int, offset long, chunk_rows int"


def _open_log(spark: SparkSession, output: str, compact_after: int = COMPACT_AFTER) -> ChangeLog:
    return ChangeLog(spark, f"{output}/open", OPEN_CHUNKS, newest(*WRITER), compact_after)


def chunk_job(records: DataFrame, output: str, checkpoint: str, size: int = 1000,
              compact_after: int = COMPACT_AFTER, trigger: dict | None = None) -> None:
    """Hand on each topic partition's records of a day in chunks of ``size``.

    A chunk is written once, when it is full, under its topic, partition, day and
    number. The records of the chunk that is still open, fewer than ``size``, wait in
    the state. ``delivered_chunks`` adds the open chunks at the end of input.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        log = _open_log(batch.sparkSession, output, compact_after)
        rows = batch.select("topic", "partition", F.to_date("timestamp").alias("day"), "offset")
        touched = rows.select(*WRITER).distinct()
        waiting = log.read(batch_id).join(touched, WRITER, "left_semi")
        rows = rows.unionByName(waiting.select(*WRITER, F.explode("offsets").alias("offset")))
        ranked = running_count(with_seq_bucket(rows, "offset"), ["offset"], "rank", keys=WRITER).drop(BUCKET)
        first = waiting.select(*WRITER, F.col("chunk_no").alias("_first"))
        placed = ranked.join(first, WRITER, "left").withColumn(
            "chunk_no", (F.coalesce("_first", F.lit(0)) + F.floor((F.col("rank") - 1) / size)).cast("int")).checkpoint()
        chunks = placed.groupBy(*WRITER, "chunk_no").agg(F.count(F.lit(1)).cast("int").alias("chunk_rows"))
        full = chunks.filter(F.col("chunk_rows") == size)
        write_batch(placed.join(full, [*WRITER, "chunk_no"]).select(*WRITER, "chunk_no", "offset", "chunk_rows"),
                    f"{output}/chunks", batch_id)
        rest = (placed.join(chunks.filter(F.col("chunk_rows") < size), [*WRITER, "chunk_no"], "left_semi")
                .groupBy(*WRITER, "chunk_no").agg(F.sort_array(F.collect_list("offset")).alias("offsets")))
        emptied = full.groupBy(*WRITER).agg((F.max("chunk_no") + 1).alias("chunk_no")).join(rest, WRITER, "left_anti")
        log.write(rest.unionByName(emptied.withColumn("offsets", F.array().cast("array<long>"))), batch_id)

    start_batches(records, step, checkpoint, trigger)


def delivered_chunks(spark: SparkSession, output: str) -> DataFrame:
    """One row per record with its chunk; chunks still open are closed as they are."""
    full = read_batches(spark, f"{output}/chunks", spark.createDataFrame([], CHUNKS).schema)
    rest = _open_log(spark, output).read().select(*WRITER, "chunk_no", F.explode("offsets").alias("offset"),
                                                  F.size("offsets").alias("chunk_rows"))
    return full.unionByName(rest).select("topic", "partition", "offset", "day", "chunk_no", "chunk_rows")


def read_once(relayed: DataFrame, reach: int = 100_000) -> DataFrame:
    """A relayed topic's stream with each source record passed on once.

    ``relayed`` carries the record's source position and ``sink_offset``, its place in
    the relayed topic. A record is recognised again within ``reach`` places; positions
    further back are forgotten. The age of a record's own timestamp does not matter.
    """
    place = F.timestamp_millis(F.col("sink_offset") + 1)  # moves on with every delivery, and lies after the first watermark
    return (relayed.withColumn("_place", place).withWatermark("_place", f"{int(reach)} milliseconds")
            .dropDuplicatesWithinWatermark(["source_topic", "source_partition", "source_offset"])
            .select("source_topic", "source_partition", "source_offset", "timestamp", "value"))
