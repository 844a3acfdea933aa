"""Event-time windows and their firing policies.

Windows are assigned with ``F.window`` (epoch-aligned, half-open). The
firing policies of a streaming window operator are restated over a replayed
log, where each row carries the watermark it arrived behind:

* watermark firing: a window fires once when the watermark reaches
  ``end - 1 ms``; later rows are late and either dropped or, within an
  allowed lateness, fire the window again;
* count firing: every n-th row assigned to a window fires an early result,
  then the window fires a final result;
* interval firing: cumulative snapshots at every multiple of an interval,
  even when no new rows came, then a final result.

Window groups hold one key's rows of one window, so they stay small even
for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import BUCKET, running_max, spread, with_time_bucket


def _one_ms():
    return F.expr("INTERVAL 1 MILLISECOND")


def assign_windows(df: DataFrame, ts_col: str = "ts", size: str = "3 seconds",
                   slide: str | None = "1 second") -> DataFrame:
    """Add window_start and window_end; a row appears once per window it is in."""
    w = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))


def window_sums(df: DataFrame, key: str = "payer", size: str = "3 seconds",
                slide: str = "1 second") -> DataFrame:
    """Amount sums per key and sliding window, carrying the first row's fields."""
    first = F.min_by(F.struct("payee", "code"), "seq")
    return (assign_windows(df, "ts", size, slide)
            .groupBy(key, "window_start", "window_end")
            .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("row_count"),
                 F.min("seq").alias("first_seq"), first.alias("_f"))
            .select(key, "window_start", "window_end", "amount_sum", "row_count", "first_seq",
                    F.col("_f.payee").alias("first_payee"), F.col("_f.code").alias("first_code")))


def label_lateness(assigned: DataFrame, allowed_lateness_ms: int = 0) -> DataFrame:
    """Label each (row, window) as on_time, late (kept) or dropped.

    A window fires at ``end - 1 ms``. A row is on time when the watermark
    before it is null or below that; late but kept while below the fire
    time plus the allowed lateness; dropped after that.
    """
    fire = F.col("window_end") - _one_ms()
    wm = F.col("watermark")
    allowed = fire + F.expr(f"INTERVAL {int(allowed_lateness_ms)} MILLISECOND")
    return assigned.withColumn(
        "label",
        F.when(wm.isNull() | (wm < fire), F.lit("on_time"))
         .when(wm < allowed, F.lit("late"))
         .otherwise(F.lit("dropped")))


def watermark_fired(labelled: DataFrame, key: str = "payer") -> DataFrame:
    """One result per window with on-time rows, fired at end - 1 ms."""
    return (labelled.where(F.col("label") == "on_time")
            .groupBy(key, "window_start", "window_end")
            .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("row_count"))
            .withColumn("fired_ts", F.col("window_end") - _one_ms()))


def late_pairs(labelled: DataFrame, key: str = "payer") -> DataFrame:
    """The (row, window) pairs a watermark-fired window does not take."""
    return (labelled.where(F.col("label") != "on_time")
            .select("seq", key, "ts", "window_start", "watermark"))


def late_firing_panes(labelled: DataFrame, key: str = "payer") -> DataFrame:
    """An on-time pane per window, then a pane per late row kept.

    Along seq the watermark never decreases, so a window's rows run
    on-time, then late, then dropped; a late pane carries the cumulative
    sum of all kept rows up to the late row.
    """
    kept = labelled.where(F.col("label") != "dropped")
    on_time = (kept.where(F.col("label") == "on_time")
               .groupBy(key, "window_start")
               .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("row_count"))
               .select(key, "window_start", F.lit("on_time").alias("pane"),
                       F.lit(None).cast("long").alias("pane_seq"), "amount_sum", "row_count"))
    upto = Window.partitionBy(key, "window_start").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    late = (kept.withColumn("_sum", F.sum("amount").over(upto))
                .withColumn("_n", F.count(F.lit(1)).over(upto))
                .where(F.col("label") == "late")
                .select(key, "window_start", F.lit("late").alias("pane"),
                        F.col("seq").alias("pane_seq"), F.col("_sum").alias("amount_sum"),
                        F.col("_n").alias("row_count")))
    return on_time.unionByName(late)


def count_fired_panes(assigned: DataFrame, key: str = "payer", every: int = 2) -> DataFrame:
    """Early panes on every ``every``-th row of a key's window, then a final pane."""
    upto = Window.partitionBy(key, "window_start").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordinal = F.row_number().over(Window.partitionBy(key, "window_start").orderBy("seq"))
    early = (assigned.withColumn("pane_index", ordinal.cast("long"))
                     .withColumn("amount_sum", F.sum("amount").over(upto))
                     .withColumn("row_count", F.count(F.lit(1)).over(upto))
                     .where(F.col("pane_index") % every == 0)
                     .select(key, "window_start", "window_end", F.lit("early").alias("pane"),
                             "pane_index", "amount_sum", "row_count"))
    final = (assigned.groupBy(key, "window_start", "window_end")
                     .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("row_count"))
                     .select(key, "window_start", "window_end", F.lit("final").alias("pane"),
                             F.col("row_count").alias("pane_index"), "amount_sum", "row_count"))
    return early.unionByName(final)


def tick_sums(df: DataFrame, group_cols: list[str], interval_s: int = 10, rows: int | None = None) -> DataFrame:
    """Rows of each group summed by the first interval tick after them."""
    step = interval_s * 1_000_000
    us = F.unix_micros("ts")
    first_tick = F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))
    return (spread(df.withColumn("tick", first_tick), rows, *group_cols, "tick").groupBy(*group_cols, "tick")
            .agg(F.sum("amount").alias("_a"), F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last")))


def interval_snapshots(slots: DataFrame, group_cols: list[str], end: Column, interval_s: int = 10) -> DataFrame:
    """Cumulative snapshots at every interval tick inside each group, plus a final.

    ``slots`` are the ``tick_sums`` of the groups. Ticks are the multiples of the interval strictly
    after the group's earliest ts and strictly before its ``end``; a snapshot at
    tick t covers rows with ts < t, and repeats when nothing changed. Each slot gives
    the snapshots up to the next slot, and a group's last slot its final.
    """
    in_order = Window.partitionBy(*group_cols).orderBy("tick")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = slots.withColumns({"_next": F.lead("tick").over(in_order), "_sum": F.sum("_a").over(upto).cast("long"),
                              "row_count": F.sum("_n").over(upto).cast("long")}).withColumn("_end", end)
    start, stop = F.unix_micros("tick"), F.unix_micros(F.least("_next", "_end")) - 1
    ticks = F.when(start <= stop, F.sequence(start, stop, F.lit(interval_s * 1_000_000).cast("long")))
    snapshots = F.transform(ticks, lambda us: F.struct(
        F.timestamp_micros(us).alias("tick"), F.lit("snapshot").alias("pane"), F.coalesce("_sum", F.lit(0).cast("long")).alias("amount_sum")))
    final = F.when(F.col("_next").isNull(), F.array(F.struct(
        (F.col("_end") - _one_ms()).alias("tick"), F.lit("final").alias("pane"), F.col("_sum").alias("amount_sum"))))
    none = F.array().cast("array<struct<tick:timestamp,pane:string,amount_sum:bigint>>")
    panes = F.concat(F.coalesce(snapshots, none), F.coalesce(final, none))
    return sums.select(*group_cols, "_end", "row_count", F.inline(panes))


def tumbling_snapshots(df: DataFrame, key: str = "payer", size_s: int = 60,
                       interval_s: int = 10, rows: int | None = None) -> DataFrame:
    """Interval snapshots inside tumbling windows per key, then a final per window."""
    group = [key, "window_start", "window_end"]
    slots = tick_sums(assign_windows(df, "ts", f"{size_s} seconds", None), group, interval_s, rows)
    out = interval_snapshots(spread(slots, rows, *group), group, F.col("window_end"), interval_s)
    return out.select(key, "window_start", "window_end", "tick", "pane", "amount_sum", "row_count")


def sessions(df: DataFrame, key: str = "payer", gap_s: int = 30,
             bucket_s: int = 3600, rows: int | None = None) -> DataFrame:
    """Add session_start: each key's rows sorted by ts form one session while
    every row is less than ``gap_s`` after the previous one.

    Two bucketed scans along (ts, seq) per key: the previous ts, which marks
    session starts, then the latest start so far. A hot key's rows spread
    over its time buckets instead of landing in one task.
    """
    b = spread(with_time_bucket(df, "ts", bucket_s), rows, key, BUCKET)
    order = ["ts", "seq"]
    prev = running_max(b, "ts", order, "_prev_ts", keys=[key], inclusive=False)
    gap = F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    marked = prev.withColumn("_start", F.when(
        F.col("_prev_ts").isNull() | (F.col("ts") >= F.col("_prev_ts") + gap), F.col("ts")))
    return (running_max(marked, "_start", order, "session_start", keys=[key])
            .drop("_prev_ts", "_start", BUCKET))


def session_totals(with_sessions: DataFrame, key: str = "payer", gap_s: int = 30) -> DataFrame:
    """One row per session: bounds (last ts + gap), rows and amount."""
    gap = F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    return (with_sessions.groupBy(key, "session_start")
            .agg(F.max("ts").alias("_last"), F.count(F.lit(1)).alias("row_count"),
                 F.sum("amount").cast("long").alias("amount_sum"))
            .select(key, "session_start", (F.col("_last") + gap).alias("session_end"),
                    "row_count", "amount_sum"))


def session_snapshots(with_sessions: DataFrame, key: str = "payer", gap_s: int = 30,
                      interval_s: int = 10, rows: int | None = None) -> DataFrame:
    """Interval snapshots inside sessions (by their final bounds), plus finals."""
    group = [key, "session_start"]
    slots = spread(tick_sums(with_sessions, group, interval_s, rows), rows, *group)
    end = F.max("_last").over(Window.partitionBy(*group)) + F.expr(f"INTERVAL {int(gap_s)} SECONDS")
    out = interval_snapshots(slots, group, end, interval_s)
    return out.select(*group, F.col("_end").alias("session_end"), "tick", "pane", "amount_sum", "row_count")
