"""Relay of topic records to a sink topic.

Every record is relayed, whatever its payload: keyless, value bytes
unchanged, naming its own target topic. Spark's Kafka sink is at-least-once,
so the relay writes through the file sink, whose commit log ties the
output of each micro-batch to the source offsets it consumed: a restart
resumes after the last committed batch and a replayed batch is never
committed twice. The source position (topic, partition, offset) travels
with each record so a Kafka hop downstream can drop duplicates on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relay_records(log: DataFrame, sink_topic: str) -> DataFrame:
    """One keyless output record per source record."""
    return log.select(F.col("topic").alias("source_topic"),
                      F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"),
                      F.lit(sink_topic).alias("topic"), "value")


def start_relay(log_stream: DataFrame, sink_topic: str, output: str, checkpoint: str,
                trigger: dict | None = None):
    """Start the relay query; returns the StreamingQuery."""
    writer = (relay_records(log_stream, sink_topic).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
