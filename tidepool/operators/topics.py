"""Operators over a partitioned log (a topic): decoding, counts and checks.

Input rows follow the topic-record schema (seq, key, value, topic,
partition, offset, timestamp, timestampType). ``seq`` is the arrival order
at the reader, which a real topic does not define across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.payload import payload_problem, payload_time_ms
from tidepool.operators.ordering import (BUCKET, running_count, running_max, runs,
                                         scan, with_seq_bucket)


class InvalidPayload(ValueError):
    """Raised in strict mode when a record has no valid payload time."""


def with_payload_time(df: DataFrame, value_col: str = "value", out: str = "event_ts") -> DataFrame:
    """Add the payload time (timestamp) and the reason it is missing."""
    return (df.withColumn("_p_ms", payload_time_ms(value_col))
              .withColumn(out, F.timestamp_millis(F.col("_p_ms")))
              .withColumn("reason", payload_problem(value_col))
              .drop("_p_ms"))


def decode_records(df: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split a topic log into decoded records and a quarantine.

    Returns (valid, quarantine): valid rows are seq, topic, partition,
    offset, event_ts; quarantined rows keep seq, topic, partition, offset,
    the raw value and a reason. With ``strict`` the first invalid record
    fails the job instead.
    """
    decoded = with_payload_time(df)
    valid = decoded.where(F.col("reason").isNull()).select(
        "seq", "topic", "partition", "offset", "event_ts")
    quarantine = decoded.where(F.col("reason").isNotNull()).select(
        "seq", "topic", "partition", "offset", "value", "reason")
    if strict:
        bad = quarantine.select("seq", "reason").orderBy("seq").limit(1).collect()
        if bad:
            raise InvalidPayload(f"record seq={bad[0]['seq']}: {bad[0]['reason']}")
    return valid, quarantine


def valid_times(df: DataFrame) -> DataFrame:
    """Records with a valid payload time: the input columns plus event_ts."""
    return (df.withColumn("_p_ms", payload_time_ms("value"))
              .where(F.col("_p_ms").isNotNull())
              .withColumn("event_ts", F.timestamp_millis("_p_ms"))
              .drop("_p_ms"))


def partition_counts(df: DataFrame) -> DataFrame:
    """Records and offset bounds per topic partition."""
    return df.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def hourly_volume(df: DataFrame) -> DataFrame:
    """Records, payload bytes and keyless records per partition and hour."""
    return (df.withColumn("hour", F.date_trunc("hour", "timestamp"))
              .groupBy("topic", "partition", "hour")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
                   F.count(F.when(F.col("key").isNull(), 1)).alias("keyless")))


def key_skew(df: DataFrame) -> DataFrame:
    """Each partition's share of records and its busiest key.

    Aggregates only: counts per (partition, key) with map-side combining,
    then the top count per partition and the smallest key holding it.
    """
    per_part = df.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    per_part = per_part.withColumn("share", F.col("records") / total)
    per_key = (df.where(F.col("key").isNotNull())
                 .groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n")))
    top_n = per_key.groupBy("topic", "partition").agg(F.max("n").alias("n"))
    top = (per_key.join(top_n, ["topic", "partition", "n"])
                  .groupBy("topic", "partition", "n").agg(F.min("key").alias("top_key")))
    return (per_part.join(top, ["topic", "partition"], "left")
                    .select("topic", "partition", "records", "share",
                            F.col("top_key").cast("string").alias("top_key"),
                            F.col("n").alias("top_key_records")))


def offset_check(df: DataFrame, width: int | None = None) -> DataFrame:
    """Offset bounds, gaps, missing positions and order per partition.

    ``gaps`` counts distinct offsets (other than the last) whose successor is
    absent: an anti join, not a sort. ``ordered`` holds when each offset
    exceeds every earlier offset of its partition in seq order, found with
    a bucketed running maximum.
    """
    parts = ["topic", "partition"]
    stats = partition_counts(df)
    distinct = df.select(*parts, "offset").distinct()
    succ = distinct.select(*parts, (F.col("offset") - 1).alias("offset"))
    lonely = (distinct.join(succ, [*parts, "offset"], "left_anti")
                      .join(stats.select(*parts, "last_offset"), parts)
                      .where(F.col("offset") != F.col("last_offset"))
                      .groupBy(*parts).agg(F.count(F.lit(1)).alias("gaps")))
    bucketed = with_seq_bucket(df.select(*parts, "seq", "offset"), "seq", width)
    prev = running_max(bucketed, "offset", ["seq"], "_prev_max", keys=parts, inclusive=False)
    disorder = (prev.where(F.col("_prev_max") >= F.col("offset"))
                    .groupBy(*parts).agg(F.count(F.lit(1)).alias("_bad")))
    return (stats.join(lonely, parts, "left").join(disorder, parts, "left")
                 .select(*parts, "records", "first_offset", "last_offset",
                         F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
                         (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
                         .alias("missing"),
                         F.col("_bad").isNull().alias("ordered")))


def first_per_partition(df: DataFrame, cap: int, width: int | None = None) -> DataFrame:
    """The first ``cap`` records of each partition by offset, with their rank.

    Offsets are bucketed; bucket counts give each bucket's starting rank, so
    only buckets that can hold a rank within ``cap`` are ranked row by row.
    """
    parts = ["topic", "partition"]
    w = width or max(1, cap)
    b = df.withColumn(BUCKET, F.expr(f"(offset - pmod(offset, {int(w)})) div {int(w)}"))
    counts = b.groupBy(*parts, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                    .where(F.col("_before") < cap).select(*parts, BUCKET, "_before"))
    ranked = (b.join(starts, [*parts, BUCKET])
               .withColumn("rank", (F.col("_before") + F.row_number().over(
                   Window.partitionBy(*parts, BUCKET).orderBy("offset", "seq"))).cast("int")))
    return ranked.where(F.col("rank") <= cap).drop(BUCKET, "_before")


def quota_report(df: DataFrame, cap: int) -> DataFrame:
    """Records seen and taken per partition, and whether it was paused."""
    return (df.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("seen"))
              .withColumn("taken", F.least(F.col("seen"), F.lit(cap)))
              .withColumn("paused", F.col("seen") > cap))


def dedup_records(df: DataFrame) -> DataFrame:
    """Keep the smallest-offset record of each group of byte-equal copies.

    Copies share topic, partition, key and value (nulls equal). Grouping is a
    hash aggregate with map-side combining, so a payload repeated many times
    never gathers its rows in one place.
    """
    first = F.min(F.struct("offset", "seq"))
    return (df.groupBy("topic", "partition", "key", "value")
              .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
              .select(F.col("_first.seq").alias("seq"), "topic", "partition",
                      F.col("_first.offset").alias("offset"), "key", "value", "copies"))


def running_record_count(df: DataFrame, width: int | None = None) -> DataFrame:
    """seq and the number of records with seq at most its own."""
    b = with_seq_bucket(df.select("seq"), "seq", width)
    return running_count(b, ["seq"], "running_count").select("seq", "running_count")


def monotonic_time(df: DataFrame, keys: list[str] | None = None, width: int | None = None,
                   out: str = "assigned_ts") -> DataFrame:
    """Running maximum of event_ts along seq (per ``keys``), inclusive."""
    b = with_seq_bucket(df, "seq", width)
    return running_max(b, "event_ts", ["seq"], out, keys=keys or []).drop(BUCKET)


def watermark_before(df: DataFrame, ts_col: str, keys: list[str] | None = None,
                     width: int | None = None, out: str = "watermark") -> DataFrame:
    """Greatest ``ts_col`` among rows with smaller seq (per ``keys``); null first."""
    b = with_seq_bucket(df, "seq", width)
    return running_max(b, ts_col, ["seq"], out, keys=keys or [], inclusive=False).drop(BUCKET)


def partition_runs(df: DataFrame, width: int | None = None) -> DataFrame:
    """Runs of consecutive records (by seq) from the same topic partition."""
    b = with_seq_bucket(df.select("seq", "topic", "partition"), "seq", width)
    return runs(b, "seq", ["topic", "partition"]).select(
        "run_no", "topic", "partition", "first_seq", "last_seq", "length", "closed")


def tumbling_counts(df: DataFrame, ts_col: str, size: str = "10 minutes") -> DataFrame:
    """Records per epoch-aligned tumbling window of ``ts_col``."""
    return (df.groupBy(F.window(ts_col, size).alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "count"))


def window_report(counts: DataFrame) -> DataFrame:
    """Add 'from = A, to = B, count = N' with UTC second-resolution bounds."""
    fmt = "yyyy-MM-dd HH:mm:ss"
    return counts.withColumn("report", F.format_string(
        "from = %s, to = %s, count = %d",
        F.date_format("window_start", fmt), F.date_format("window_end", fmt), F.col("count")))


def minute_chunks(df: DataFrame, size: int = 1000, interval: str = "1 minute") -> DataFrame:
    """Chunk records per writer (topic partition) and time interval.

    Within a writer and interval, records in offset order form chunks of at
    most ``size``. Window partitions are bounded by one writer's records in
    one interval.
    """
    minute = F.window("timestamp", interval).start
    w = Window.partitionBy("topic", "partition", "minute").orderBy("offset", "seq")
    chunked = (df.withColumn("minute", minute)
                 .withColumn("_rank", F.row_number().over(w))
                 .withColumn("chunk_no", ((F.col("_rank") - 1) / F.lit(size)).cast("int")))
    sizes = Window.partitionBy("topic", "partition", "minute", "chunk_no")
    return chunked.withColumn("chunk_rows", F.count(F.lit(1)).over(sizes).cast("int")).drop("_rank")


__all__ = [
    "InvalidPayload", "with_payload_time", "decode_records", "valid_times", "partition_counts",
    "hourly_volume", "key_skew", "offset_check", "first_per_partition", "quota_report",
    "dedup_records", "running_record_count", "monotonic_time", "watermark_before",
    "partition_runs", "tumbling_counts", "window_report", "minute_chunks", "scan",
]
