"""Jobs over transfers: loading, sliding sums, firing policies and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import transfers as X
from tidepool.operators import windows as W
from tidepool.operators.flows import forwarded_payments, payment_bursts
from tidepool.operators.ordering import spread
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table

# The transfer time in DuckDB: 17 digits naming a real UTC instant.
_TS_SQL = """CASE WHEN regexp_full_match(trans_time, '[0-9]{17}')
      THEN try(make_timestamp(CAST(trans_time[1:4] AS BIGINT), CAST(trans_time[5:6] AS BIGINT),
           CAST(trans_time[7:8] AS BIGINT), CAST(trans_time[9:10] AS BIGINT),
           CAST(trans_time[11:12] AS BIGINT), CAST(trans_time[13:14] AS DOUBLE))
           + to_milliseconds(CAST(trans_time[15:17] AS BIGINT))) END"""

TIMED_TRANSFERS_SQL = f"SELECT * FROM (SELECT *, {_TS_SQL} AS ts FROM transfers) WHERE ts IS NOT NULL"


def _transfers(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "transfers")


def _row_count(spark: SparkSession, base: str) -> int:
    """Rows of the table, known from its files without reading them."""
    return _transfers(spark, base).count()


def _timed(spark: SparkSession, base: str) -> DataFrame:
    return X.timed_transfers(_transfers(spark, base))


NORMALIZE_TRANSFER_TIMES_SQL = f"""
SELECT seq, ts, epoch_ms(ts) AS epoch_ms, strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS display
FROM (SELECT seq, {_TS_SQL} AS ts FROM transfers)
"""


def normalize_transfer_times(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer's compact time as timestamp, epoch ms and display text."""
    return X.normalize_times(_transfers(spark, base))


TRANSFER_RECORDS_LOAD_SQL = f"""
SELECT seq, txn_id, payer, payee, ts, amount, code FROM ({TIMED_TRANSFERS_SQL})
"""


def transfer_records_load(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Loads transfers into a typed table; rows whose time does not parse are quarantined.

    Reads with the fixed transfer schema (a mismatch fails the job), writes
    ``typed`` and ``quarantine`` (seq, raw, reason) under ``output``.
    """
    out = output or scratch_path(spark, "transfers-load")
    typed, quarantine = X.load_transfers(_transfers(spark, base))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    typed.write.mode("overwrite").parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


TRANSFER_DEDUP_SQL = """
SELECT min(seq) AS seq, txn_id, arg_min_null(payer, seq) AS payer, arg_min_null(payee, seq) AS payee,
       arg_min_null(trans_time, seq) AS trans_time, arg_min_null(amount, seq) AS amount,
       arg_min_null(code, seq) AS code, count(*) AS deliveries
FROM transfers GROUP BY txn_id
"""


def transfer_dedup(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Drops re-delivered transfers, keeping each id's first arrival; writes a table."""
    out = output or scratch_path(spark, "transfers-dedup")
    X.dedup_transfers(_transfers(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_SLIDE_SQL = f"""
SELECT t.*, s.window_start, s.window_start + INTERVAL 3 SECOND AS window_end
FROM ({TIMED_TRANSFERS_SQL}) t,
     LATERAL (SELECT date_trunc('second', t.ts) - INTERVAL (k) SECOND AS window_start
              FROM range(3) r(k)) s
"""

SLIDING_PAYER_SUMS_SQL = f"""
SELECT payer, window_start, window_end, sum(amount)::BIGINT AS amount_sum, count(*) AS row_count,
       min(seq) AS first_seq, arg_min_null(payee, seq) AS first_payee, arg_min_null(code, seq) AS first_code
FROM ({_SLIDE_SQL}) GROUP BY payer, window_start, window_end
"""


def sliding_payer_sums(spark: SparkSession, base: str) -> DataFrame:
    """Amount per payer over 3-second windows sliding by 1 second."""
    return W.window_sums(_timed(spark, base))


def _labelled(spark: SparkSession, base: str, allowed_lateness_ms: int = 0) -> DataFrame:
    timed = _timed(spark, base).select("seq", "payer", "ts", "amount")
    with_wm = X.with_watermark_before(timed)
    return W.label_lateness(W.assign_windows(with_wm), allowed_lateness_ms)


_WM_SQL = f"""
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
FROM ({TIMED_TRANSFERS_SQL})
"""

_WM_SLIDE_SQL = _SLIDE_SQL.replace(f"({TIMED_TRANSFERS_SQL}) t", f"({_WM_SQL}) t")

WATERMARK_FIRED_WINDOW_SQL = f"""
SELECT payer, window_start, window_end, sum(amount)::BIGINT AS amount_sum, count(*) AS row_count,
       window_end - INTERVAL 1 MILLISECOND AS fired_ts
FROM ({_WM_SLIDE_SQL})
WHERE watermark IS NULL OR watermark < window_end - INTERVAL 1 MILLISECOND
GROUP BY payer, window_start, window_end
"""


def watermark_fired_window(spark: SparkSession, base: str) -> DataFrame:
    """Sliding sums fired once when the watermark passes; later rows are dropped."""
    return W.watermark_fired(_labelled(spark, base))


LATE_TRANSFER_SIDE_OUTPUT_SQL = f"""
SELECT seq, payer, ts, window_start, watermark FROM ({_WM_SLIDE_SQL})
WHERE watermark >= window_end - INTERVAL 1 MILLISECOND
"""


def late_transfer_side_output(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The (row, window) pairs that watermark-fired windows drop, as a side table.

    The on-time windows fire into ``output``/windows while the late pairs go
    to ``output``/late; both come from one labelled pass.
    """
    out = output or scratch_path(spark, "late-side-output")
    labelled = _labelled(spark, base)
    W.watermark_fired(labelled).write.mode("overwrite").parquet(f"{out}/windows")
    W.late_pairs(labelled).write.mode("overwrite").parquet(f"{out}/late")
    return spark.read.parquet(f"{out}/late")


LATE_FIRING_WINDOWS_SQL = f"""
WITH l AS (SELECT *, CASE WHEN watermark IS NULL OR watermark < window_end - INTERVAL 1 MILLISECOND
                          THEN 'on_time'
                          WHEN watermark < window_end - INTERVAL 1 MILLISECOND + INTERVAL 5 SECOND
                          THEN 'late' ELSE 'dropped' END AS label
           FROM ({_WM_SLIDE_SQL})),
k AS (SELECT *, sum(amount) OVER w AS cum_sum, count(*) OVER w AS cum_n FROM l
      WHERE label <> 'dropped'
      WINDOW w AS (PARTITION BY payer, window_start ORDER BY seq))
SELECT payer, window_start, 'on_time' AS pane, NULL::BIGINT AS pane_seq,
       sum(amount)::BIGINT AS amount_sum, count(*) AS row_count
FROM k WHERE label = 'on_time' GROUP BY payer, window_start
UNION ALL
SELECT payer, window_start, 'late', seq, cum_sum::BIGINT, cum_n FROM k WHERE label = 'late'
"""


def late_firing_windows(spark: SparkSession, base: str, allowed_lateness_ms: int = 5000) -> DataFrame:
    """Watermark-fired windows that fire again for each late row within the lateness."""
    return W.late_firing_panes(_labelled(spark, base, allowed_lateness_ms))


COUNT_FIRED_PANES_SQL = f"""
WITH a AS (SELECT *, row_number() OVER w AS ord, sum(amount) OVER w AS cum_sum FROM ({_SLIDE_SQL})
           WINDOW w AS (PARTITION BY payer, window_start ORDER BY seq))
SELECT payer, window_start, window_end, 'early' AS pane, ord AS pane_index,
       cum_sum::BIGINT AS amount_sum, ord AS row_count FROM a WHERE ord % 2 = 0
UNION ALL
SELECT payer, window_start, window_end, 'final', count(*), sum(amount)::BIGINT, count(*)
FROM a GROUP BY payer, window_start, window_end
"""


def count_fired_panes(spark: SparkSession, base: str, every: int = 2) -> DataFrame:
    """Early sums on every second row of a payer's window, then a final sum."""
    timed = _timed(spark, base).select("seq", "payer", "ts", "amount")
    return W.count_fired_panes(W.assign_windows(timed), every=every)


PAYER_LATE_TRANSFERS_SQL = f"""
SELECT payer, count(*) AS rows, count(*) FILTER (WHERE ts <= watermark) AS late_rows,
       coalesce(max(epoch_ms(watermark) - epoch_ms(ts)) FILTER (WHERE ts <= watermark), 0)
         AS max_lateness_ms,
       coalesce(sum(epoch_ms(watermark) - epoch_ms(ts)) FILTER (WHERE ts <= watermark), 0)::BIGINT
         AS total_lateness_ms
FROM ({_WM_SQL}) GROUP BY payer
"""


def payer_late_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Per payer: transfers behind the watermark and by how much."""
    timed = _timed(spark, base).select("seq", "payer", "ts")
    return X.late_by_payer(X.with_watermark_before(timed))


APPROX_DISTINCT_PAYEES_PER_WINDOW_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(DISTINCT payee) AS distinct_payees
FROM ({TIMED_TRANSFERS_SQL}) WHERE payee IS NOT NULL GROUP BY 1
"""


def approx_distinct_payees_per_window(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct payees per 10-minute window (HyperLogLog++)."""
    timed = _timed(spark, base).where(F.col("payee").isNotNull())
    return (timed.groupBy(F.window("ts", "10 minutes").start.alias("window_start"))
                 .agg(F.approx_count_distinct("payee", rsd).alias("distinct_payees")))


_SESSION_SQL = f"""
WITH o AS (SELECT *, lag(ts) OVER (PARTITION BY payer ORDER BY ts, seq) AS prev_ts
           FROM ({TIMED_TRANSFERS_SQL})),
m AS (SELECT *, CASE WHEN prev_ts IS NULL OR ts >= prev_ts + INTERVAL 30 SECOND THEN ts END AS st
      FROM o)
SELECT *, max(st) OVER (PARTITION BY payer ORDER BY ts, seq) AS session_start FROM m
"""

PAYER_SESSIONS_SQL = f"""
SELECT payer, session_start, max(ts) + INTERVAL 30 SECOND AS session_end, count(*) AS row_count,
       sum(amount)::BIGINT AS amount_sum
FROM ({_SESSION_SQL}) GROUP BY payer, session_start
"""


def payer_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each payer's sessions separated by 30 seconds of inactivity, with totals."""
    timed = _timed(spark, base).select("seq", "payer", "ts", "amount")
    return W.session_totals(W.sessions(timed, rows=_row_count(spark, base)))


def session_interval_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """10-second cumulative snapshots inside each payer's sessions, then finals."""
    timed = _timed(spark, base).select("seq", "payer", "ts", "amount")
    rows = _row_count(spark, base)
    return W.session_snapshots(W.sessions(timed, rows=rows), rows=rows)


def interval_snapshot_window(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Cumulative per-payer sums at every 10-second tick in 1-minute windows, then finals."""
    result = W.tumbling_snapshots(_timed(spark, base).select("seq", "payer", "ts", "amount"), rows=_row_count(spark, base))
    if output:
        result.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return result


def transfer_window_audit(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Replays transfers in arrival order through count-fired sliding windows
    and writes numbered audit lines (early and final sums per payer window).

    Reads transfers with the fixed schema, skips rows whose time does not
    parse, keeps event time from decreasing, and writes the audit log as
    text (one line per emission, in audit order) plus a table under ``output``.
    """
    from tidepool.operators.audit import audit_replay

    out = output or scratch_path(spark, "transfer-audit")
    emissions = audit_replay(_timed(spark, base), count=_row_count(spark, base))
    emissions.write.mode("overwrite").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    result.orderBy("audit_no").select("line").write.mode("overwrite").text(f"{out}/log")
    return result


TRANSFER_PAYER_DAILY_TOTALS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY seq) AS delivery FROM ({TIMED_TRANSFERS_SQL}))
SELECT payer, ts::DATE AS day, code, count(*) AS transfers, sum(amount)::BIGINT AS amount_sum
FROM d WHERE delivery = 1 GROUP BY ALL
"""


def transfer_payer_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """The ledger report: each payer's amounts per UTC day and code, without re-deliveries."""
    first = (_timed(spark, base).groupBy("txn_id")
             .agg(F.min_by(F.struct("payer", F.to_date("ts").alias("day"), "code", "amount"), "seq").alias("t")))
    return first.groupBy("t.payer", "t.day", "t.code").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("t.amount").alias("amount_sum"))


ACCOUNT_BALANCE_HISTORY_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY seq) AS delivery FROM ({TIMED_TRANSFERS_SQL})),
e AS (SELECT payer AS account, ts::DATE AS day, amount AS paid, 0 AS received FROM d WHERE delivery = 1
      UNION ALL SELECT payee, ts::DATE, 0, amount FROM d WHERE delivery = 1 AND payee IS NOT NULL),
s AS (SELECT account, day, sum(paid)::BIGINT AS paid, sum(received)::BIGINT AS received FROM e GROUP BY ALL)
SELECT *, (sum(received - paid) OVER (PARTITION BY account ORDER BY day))::BIGINT AS balance FROM s
"""


def account_balance_history(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """What each account paid and received per UTC day, and its balance at the day's end.

    Every transfer counts once, however often it was delivered. Entries are summed
    by account and day first, so the running balance sees one row per day.
    """
    out = output or scratch_path(spark, "account-balances")
    moved = (_timed(spark, base).groupBy("txn_id")
             .agg(F.min_by(F.struct("payer", "payee", F.to_date("ts").alias("day"), "amount"), "seq").alias("t")).select("t.*"))
    none = F.lit(0).cast("long")
    sides = F.array(F.struct(F.col("payer").alias("account"), F.col("amount").alias("paid"), none.alias("received")),
                    F.struct(F.col("payee").alias("account"), none.alias("paid"), F.col("amount").alias("received")))
    days = (moved.select("day", F.inline(sides)).filter("account IS NOT NULL").groupBy("account", "day")
            .agg(F.sum("paid").alias("paid"), F.sum("received").alias("received")))
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days.withColumn("balance", F.sum(F.col("received") - F.col("paid")).over(so_far)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_FIRST_DELIVERIES_SQL = f"SELECT * FROM ({TIMED_TRANSFERS_SQL}) QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1"


def _first_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Transfers with a valid time; of those delivered again only the first."""
    columns = F.struct("seq", "payer", "payee", "ts", "amount")
    timed = spread(_timed(spark, base), _row_count(spark, base), "txn_id")
    return timed.groupBy("txn_id").agg(F.min_by(columns, "seq").alias("t")).select("t.*")


PAYER_BURST_ALERT_SQL = f"""
WITH d AS ({_FIRST_DELIVERIES_SQL}),
w AS (SELECT payer, date_trunc('second', ts) - to_seconds(k) AS start, count(*) AS n
      FROM d, range(3) r(k) GROUP BY ALL HAVING count(*) >= 5),
m AS (SELECT *, start - lag(start) OVER o < INTERVAL 3 SECOND AS joins FROM w WINDOW o AS (PARTITION BY payer ORDER BY start)),
g AS (SELECT *, count(*) FILTER (joins IS NOT TRUE) OVER (PARTITION BY payer ORDER BY start) AS alert FROM m),
a AS (SELECT payer, min(start) AS alert_start, max(start) + INTERVAL 3 SECOND AS alert_end, max(n) AS peak
      FROM g GROUP BY payer, alert)
SELECT a.payer, alert_start, alert_end, count(*) AS transfers, sum(amount)::BIGINT AS amount_sum, peak
FROM a JOIN d ON d.payer IS NOT DISTINCT FROM a.payer AND ts >= alert_start AND ts < alert_end GROUP BY ALL
"""


def payer_burst_alert(spark: SparkSession, base: str, output: str | None = None, at_least: int = 5) -> DataFrame:
    """Alerts for payers with many transfers within 3 seconds, a sign of a misused account."""
    out = output or scratch_path(spark, "bursts")
    payment_bursts(_first_deliveries(spark, base), at_least).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FORWARDED_MONEY_SQL = f"""
WITH d AS ({_FIRST_DELIVERIES_SQL})
SELECT x.seq, x.payee AS account, x.ts AS received_ts, x.amount AS received, sum(y.amount)::BIGINT AS forwarded,
       count(*) AS payments, min(y.ts) AS first_payment_ts
FROM d x JOIN d y ON y.payer = x.payee AND y.ts > x.ts AND y.ts <= x.ts + INTERVAL 10 MINUTE GROUP BY ALL
"""


def forwarded_money(spark: SparkSession, base: str, output: str | None = None, minutes: int = 10) -> DataFrame:
    """Transfers whose payee pays money on within minutes, to find accounts that only pass it through."""
    out = output or scratch_path(spark, "forwarded")
    forwarded_payments(_first_deliveries(spark, base), minutes, _row_count(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
