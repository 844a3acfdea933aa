"""Stream jobs that stop, start again and repeat a micro-batch give the batch results."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import TOPIC_LOG, read_table
from tidepool.streaming import delivery
from tidepool.streaming.jobs import read_stream


def _run_in_parts(spark, table, order, schema, job, parts=5):
    """Let ``table`` arrive in parts, run the job on each, and run the third part's batch twice."""
    source, output, checkpoint = (scratch_path(spark, n) for n in ("arriving", "out", "checkpoint"))
    cuts = [None, *table.approxQuantile(order, [k / parts for k in range(1, parts)], 0.0), None]
    for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
        rows = table if low is None else table.filter(F.col(order) >= low)
        (rows if high is None else rows.filter(F.col(order) < high)).write.mode("append").parquet(source)
        job(read_stream(spark, source, schema), output, checkpoint)
        if part == 2:  # as if the job had died before it could commit
            commits = Path(checkpoint.removeprefix("file:"), "commits")
            last = max((int(f.name) for f in commits.iterdir() if f.name.isdigit()))
            for name in (str(last), f".{last}.crc"):
                (commits / name).unlink(missing_ok=True)
            job(read_stream(spark, source, schema), output, checkpoint)
    return output


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_chunks_are_filled_across_batches(spark, data_dir):
    use_utc(spark)
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "topic_log")
    output = _run_in_parts(spark, log, "seq", TOPIC_LOG, lambda *a: delivery.chunk_job(*a, size=7, compact_after=2))
    chunks = delivery.delivered_chunks(spark, output)
    whole = chunks.groupBy("topic", "partition", "day").agg(F.count("*").alias("n"), F.max("chunk_no").alias("last"))
    assert whole.filter("last != floor((n - 1) / 7)").isEmpty()
    sizes = chunks.groupBy("topic", "partition", "day", "chunk_no").agg(F.count("*").alias("n"), F.max("chunk_rows").alias("said"))
    assert sizes.filter("n != said OR n > 7").isEmpty()
    assert _rows(chunks, ["topic", "partition", "offset"]) == _rows(log, ["topic", "partition", "offset"])


def test_repeated_deliveries_pass_once(spark):
    """Made up: positions 5 to 9 are delivered twice, in two batches; old timestamps are no reason to drop a record."""
    use_utc(spark)
    places = [*range(10), *range(5, 15)]
    rows = spark.createDataFrame([("t", 0, p, i, 1000 - p, bytearray(b"same")) for i, p in enumerate(places)],
                                 "source_topic string, source_partition int, source_offset long, sink_offset long, s long, value binary")
    rows = rows.withColumn("timestamp", F.timestamp_seconds("s")).drop("s")

    def job(stream, output, checkpoint):
        (delivery.read_once(stream, reach=8).writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())

    output = _run_in_parts(spark, rows, "sink_offset", rows.schema, job)
    assert sorted(r.source_offset for r in spark.read.parquet(output).collect()) == list(range(15))
