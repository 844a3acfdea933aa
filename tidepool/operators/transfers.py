"""Typed transfers: loading, de-duplication and the event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.times import compact_time_problem, display_time, parse_compact_time
from tidepool.operators.ordering import BUCKET, running_max, with_seq_bucket


def normalize_times(df: DataFrame) -> DataFrame:
    """seq, ts, epoch_ms and UTC display text of each transfer's time."""
    ts = parse_compact_time("trans_time")
    return (df.select("seq", ts.alias("ts"))
              .withColumn("epoch_ms", F.unix_millis("ts"))
              .withColumn("display", display_time("ts")))


def load_transfers(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transfers into a typed table and a quarantine.

    Typed rows keep every value unchanged and add ``ts``; quarantined rows
    carry seq, the raw time text and the reason it does not parse.
    """
    parsed = (df.withColumn("ts", parse_compact_time("trans_time"))
                .withColumn("reason", compact_time_problem("trans_time")))
    typed = parsed.where(F.col("ts").isNotNull()).select(
        "seq", "txn_id", "payer", "payee", "ts", "amount", "code")
    quarantine = parsed.where(F.col("ts").isNull()).select(
        "seq", F.col("trans_time").alias("raw"), "reason")
    return typed, quarantine


def timed_transfers(df: DataFrame) -> DataFrame:
    """Transfers with a valid event time ``ts``; the rest are skipped."""
    return (df.withColumn("ts", parse_compact_time("trans_time"))
              .where(F.col("ts").isNotNull()))


def dedup_transfers(df: DataFrame) -> DataFrame:
    """Keep each txn_id's first arrival (smallest seq) and count deliveries."""
    first = F.min(F.struct("seq", "payer", "payee", "trans_time", "amount", "code"))
    return (df.groupBy("txn_id")
              .agg(first.alias("_f"), F.count(F.lit(1)).alias("deliveries"))
              .select(F.col("_f.seq").alias("seq"), "txn_id", "_f.payer", "_f.payee",
                      "_f.trans_time", "_f.amount", "_f.code", "deliveries"))


def with_watermark_before(df: DataFrame, width: int | None = None,
                          out: str = "watermark") -> DataFrame:
    """Add the greatest ``ts`` among earlier rows (by seq), across all payers."""
    b = with_seq_bucket(df, "seq", width)
    return running_max(b, "ts", ["seq"], out, inclusive=False).drop(BUCKET)


def late_by_payer(df: DataFrame) -> DataFrame:
    """Per payer: rows, rows behind the watermark, and how far behind."""
    late = F.col("watermark").isNotNull() & (F.col("ts") <= F.col("watermark"))
    lateness = F.when(late, F.unix_millis("watermark") - F.unix_millis("ts"))
    return df.groupBy("payer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(lateness).alias("late_rows"),
        F.coalesce(F.max(lateness), F.lit(0)).cast("long").alias("max_lateness_ms"),
        F.coalesce(F.sum(lateness), F.lit(0)).cast("long").alias("total_lateness_ms"))
