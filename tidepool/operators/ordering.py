"""Order-dependent scans that stay parallel.

A running maximum, count or sum "in arrival order" is a window ordered by a
sequence column. Written as one window with no partitioning it runs in a
single task; partitioned by a hot key, one task gets the hot key's rows.
Here the order is cut into buckets (a column that never decreases along the
order, such as ``seq div width`` or a time bucket):

1. aggregate each (key, bucket) to one value (partial aggregation, small);
2. scan the bucket table per key to get the carry from earlier buckets;
3. join the carry back and finish with a window per (key, bucket).

Every window partition then holds at most one bucket of one key, so a key
holding a third of all rows is spread over many tasks. The bucket table
has one row per non-empty (key, bucket) and is joined back by hash join, or
broadcast when adaptive execution measures it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Bounds on rows per order bucket when the width is chosen from the data.
MIN_BUCKET_ROWS = 4096
MAX_BUCKET_ROWS = 1 << 22
TARGET_BUCKETS = 512

# Rows that one task sorts or groups at a time.
TASK_ROWS = 1 << 17


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def spread(df: DataFrame, rows: int | None, *keys: str) -> DataFrame:
    """Partition ``df`` by ``keys`` so that each task gets about ``TASK_ROWS`` of its ``rows``.

    Adaptive execution merges partitions up to a size in compressed bytes, and
    sorting those takes many times as much memory. It leaves these as they are.
    Without ``rows`` the choice is Spark's.
    """
    return df if rows is None else df.repartition(max(1, -(-rows // TASK_ROWS)), *keys)


def bucket_width(df: DataFrame, order_col: str, target_buckets: int = TARGET_BUCKETS,
                 min_rows: int = MIN_BUCKET_ROWS, max_rows: int = MAX_BUCKET_ROWS) -> int:
    """A bucket width for a unique integral order column.

    One small aggregate (min and max of one column) sizes the buckets so
    there are about ``target_buckets`` of them, within the row bounds.
    """
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return min_rows
    span = int(hi) - int(lo) + 1
    return int(min(max_rows, max(min_rows, -(-span // target_buckets))))


def with_seq_bucket(df: DataFrame, order_col: str, width: int | None = None,
                    name: str = BUCKET) -> DataFrame:
    """Add ``name`` = floor(order_col / width) for a unique integral order."""
    w = width if width is not None else bucket_width(df, order_col)
    return df.withColumn(name, F.expr(f"(`{order_col}` - pmod(`{order_col}`, {int(w)})) div {int(w)}"))


def with_time_bucket(df: DataFrame, ts_col: str, width_seconds: int,
                     name: str = BUCKET) -> DataFrame:
    """Add ``name`` = the epoch-aligned time slot of ``ts_col``."""
    w = int(width_seconds) * 1_000_000
    us = F.unix_micros(F.col(ts_col))
    return df.withColumn(name, F.floor(us / F.lit(w)).cast("long"))


def scan(df: DataFrame, value: Column | str, how: str, order: Sequence[Column | str],
         out: str, keys: Sequence[str] = (), bucket: str = BUCKET,
         inclusive: bool = True, reverse: bool = False) -> DataFrame:
    """Running ``how`` (max, min or sum) of ``value`` per ``keys`` along ``order``.

    ``df`` must carry the ``bucket`` column, which never decreases along
    ``order``. With ``inclusive`` the row itself counts; ``reverse`` scans from
    the end (a suffix scan). Null values are skipped; the result is null when
    nothing counted (0 for sums).
    """
    fns = {"max": F.max, "min": F.min, "sum": F.sum}
    agg = fns[how]
    keys = list(keys)
    val = F.col(value) if isinstance(value, str) else value
    data = df.withColumn("_scan_v", val)

    per_bucket = data.groupBy(*keys, bucket).agg(agg("_scan_v").alias("_scan_part"))
    border = F.col(bucket).desc() if reverse else F.col(bucket).asc()
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, agg("_scan_part").over(before).alias("_scan_carry"))

    # Without keys there is one row per bucket, so the rows need not be sorted for the join.
    joined = data.join(carry if keys else F.broadcast(carry), on=[*keys, bucket], how="inner")
    ordered = [c.desc() if reverse else c.asc() for c in _cols(order)]
    frame_end = Window.currentRow if inclusive else -1
    local = agg("_scan_v").over(Window.partitionBy(*keys, bucket).orderBy(*ordered)
                                .rowsBetween(Window.unboundedPreceding, frame_end))
    if how == "max":
        result = F.greatest(F.col("_scan_carry"), local)
    elif how == "min":
        result = F.least(F.col("_scan_carry"), local)
    else:
        result = F.coalesce(F.col("_scan_carry"), F.lit(0)) + F.coalesce(local, F.lit(0))
    return joined.withColumn(out, result).drop("_scan_v", "_scan_carry")


def running_max(df: DataFrame, value: Column | str, order: Sequence[Column | str], out: str,
                keys: Sequence[str] = (), bucket: str = BUCKET, inclusive: bool = True) -> DataFrame:
    """Greatest ``value`` so far along ``order``; exclusive gives "before this row"."""
    return scan(df, value, "max", order, out, keys, bucket, inclusive)


def running_count(df: DataFrame, order: Sequence[Column | str], out: str,
                  keys: Sequence[str] = (), bucket: str = BUCKET) -> DataFrame:
    """1-based position of each row along ``order`` (per ``keys``)."""
    return scan(df, F.lit(1).cast("long"), "sum", order, out, keys, bucket, True).withColumn(
        out, F.col(out).cast("long"))


def runs(df: DataFrame, order_col: str, run_cols: Sequence[str], bucket: str = BUCKET) -> DataFrame:
    """Maximal runs of adjacent rows (along ``order_col``) with equal ``run_cols``.

    Returns one row per run: run_no (1-based), the run columns, first and
    last order value, length and closed (false only for the last run).
    The previous bucket's last row links runs across bucket borders; the
    flagged rows are checkpointed before their start counts are carried,
    so the input is read once.
    """
    run_cols = list(run_cols)
    key = F.struct(*[F.col(c) for c in run_cols])
    tails = df.groupBy(bucket).agg(F.max_by(key, F.col(order_col)).alias("_tail"))
    prev_tail = tails.select(bucket, F.lag("_tail").over(Window.orderBy(bucket)).alias("_prev_tail"))
    in_bucket = Window.partitionBy(bucket).orderBy(order_col)
    flagged = (df.join(prev_tail, bucket)
               .withColumn("_prev", F.coalesce(F.lag(key).over(in_bucket), F.col("_prev_tail")))
               .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_prev") != key), 1)
                           .otherwise(0))
               .withColumn("_local", F.sum("_start").over(
                   in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .select(order_col, *run_cols, bucket, "_start", "_local"))
    flagged = flagged.checkpoint(eager=True)

    starts = flagged.groupBy(bucket).agg(F.sum("_start").alias("_starts"))
    carry = starts.select(bucket, F.coalesce(F.sum("_starts").over(
        Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    numbered = flagged.join(carry, bucket).withColumn(
        "run_no", (F.col("_carry") + F.col("_local")).cast("long"))
    grouped = numbered.groupBy("run_no", *run_cols).agg(
        F.min(order_col).alias(f"first_{order_col}"),
        F.max(order_col).alias(f"last_{order_col}"),
        F.count(F.lit(1)).alias("length"))
    total_runs = starts.agg(F.sum("_starts")).first()[0] or 0
    return grouped.withColumn("closed", F.col("run_no") != F.lit(int(total_runs)))
