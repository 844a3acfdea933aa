"""Jobs over the topic log: decoding, counts, order checks and window reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.payload import MAX_TIMESTAMP_MS, payload_fields, payload_problem, payload_time_ms, signed_digits
from tidepool.functions.times import window_start_of
from tidepool.operators import topics as T
from tidepool.operators.ordering import bucket_width, running_count, with_seq_bucket
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table

# Payload time in DuckDB: the first field of valid UTF-8, signed digits that fit a bigint.
_PAYLOAD_MS_SQL = """
  CASE WHEN regexp_full_match(split_part(try(decode(value)), ',', 1), '[+-]?[0-9]+')
       THEN try_cast(split_part(try(decode(value)), ',', 1) AS BIGINT) END"""

VALID_TOPIC_RECORDS_SQL = f"""
WITH p AS (SELECT *, {_PAYLOAD_MS_SQL} AS p_ms FROM topic_log)
SELECT *, make_timestamp(p_ms * 1000) AS event_ts FROM p WHERE p_ms IS NOT NULL
"""


def _topic(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "topic_log")


PARTITION_RECORD_COUNTS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM topic_log GROUP BY topic, "partition"
"""


def partition_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and offset bounds per topic partition over the whole log."""
    return T.partition_counts(_topic(spark, base))


PARTITION_HOURLY_VOLUME_SQL = """
SELECT topic, "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
       count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE key IS NULL) AS keyless
FROM topic_log GROUP BY ALL
"""


def partition_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Records, payload bytes and keyless records per partition and record hour."""
    return T.hourly_volume(_topic(spark, base))


PARTITION_KEY_SKEW_SQL = """
WITH parts AS (SELECT topic, "partition", count(*) AS records FROM topic_log GROUP BY ALL),
keys AS (SELECT topic, "partition", key, count(*) AS n FROM topic_log
         WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, "partition", arg_min(key, (-n, key)) AS top_key, max(n) AS top_key_records
        FROM keys GROUP BY ALL)
SELECT p.topic, p."partition", p.records, p.records / sum(p.records) OVER () AS share,
       decode(t.top_key) AS top_key, t.top_key_records
FROM parts p LEFT JOIN top t USING (topic, "partition")
"""


def partition_key_skew(spark: SparkSession, base: str) -> DataFrame:
    """Each partition's share of records and its busiest key, to plan repartitioning."""
    return T.key_skew(_topic(spark, base))


PARTITION_OFFSET_CHECK_SQL = """
WITH r AS (SELECT topic, "partition", seq, "offset",
                  max("offset") OVER (PARTITION BY topic, "partition" ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM topic_log),
d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
g AS (SELECT topic, "partition",
             count(*) FILTER (WHERE nxt - "offset" > 1) AS gaps
      FROM (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
            FROM d) GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, any_value(g.gaps) AS gaps,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       bool_and(prev_max IS NULL OR "offset" > prev_max) AS ordered
FROM r JOIN g USING (topic, "partition") GROUP BY topic, "partition"
"""


def partition_offset_check(spark: SparkSession, base: str) -> DataFrame:
    """Checks that offsets rise strictly with arrival order and reports gaps."""
    return T.offset_check(_topic(spark, base))


DECODE_TOPIC_PAYLOADS_SQL = f"""
SELECT seq, topic, "partition", "offset", event_ts AT TIME ZONE 'UTC' AS event_ts
FROM ({VALID_TOPIC_RECORDS_SQL})
"""


def decode_topic_payloads(spark: SparkSession, base: str, quarantine_path: str | None = None,
                          strict: bool = False) -> DataFrame:
    """Decoded records (partition, offset, payload time); invalid ones quarantined.

    The quarantine (seq, topic, partition, offset, raw value, reason) is
    written to ``quarantine_path`` (a fresh folder below the shared folder
    when not given). With ``strict`` the first invalid record fails the job.
    """
    valid, quarantine = T.decode_records(_topic(spark, base), strict=strict)
    quarantine.write.mode("overwrite").parquet(quarantine_path or scratch_path(spark, "quarantine"))
    return valid


DEDUP_TOPIC_RECORDS_SQL = """
SELECT arg_min(seq, "offset") AS seq, topic, "partition", min("offset") AS "offset", key, value,
       count(*) AS copies
FROM topic_log GROUP BY topic, "partition", key, value
"""


def dedup_topic_records(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Removes producer retries: byte-equal key and payload in one partition.

    Writes the kept records as a table and returns it.
    """
    out = output or scratch_path(spark, "dedup-topic")
    T.dedup_records(_topic(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


TUMBLING_RECORD_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, event_ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_ts AT TIME ZONE 'UTC') + INTERVAL 10 MINUTE AS window_end,
       count(*) AS count
FROM ({VALID_TOPIC_RECORDS_SQL}) GROUP BY ALL
"""


def tumbling_record_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid records per 10-minute window of their own payload time."""
    return T.tumbling_counts(T.valid_times(_topic(spark, base)), "event_ts")


MONOTONIC_EVENT_TIME_SQL = f"""
SELECT seq, event_ts AT TIME ZONE 'UTC' AS event_ts,
       max(event_ts) OVER (ORDER BY seq) AT TIME ZONE 'UTC' AS assigned_ts,
       max(event_ts) OVER (ORDER BY seq) > event_ts AS moved
FROM ({VALID_TOPIC_RECORDS_SQL})
"""


def monotonic_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record's payload time and the greatest payload time so far."""
    valid = T.valid_times(_topic(spark, base)).select("seq", "event_ts")
    return (T.monotonic_time(valid)
            .select("seq", "event_ts", "assigned_ts",
                    (F.col("assigned_ts") > F.col("event_ts")).alias("moved")))


LATE_RECORD_FLAGS_SQL = f"""
WITH w AS (SELECT seq, event_ts, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING) AS watermark
           FROM ({VALID_TOPIC_RECORDS_SQL}))
SELECT seq, event_ts AT TIME ZONE 'UTC' AS event_ts, watermark AT TIME ZONE 'UTC' AS watermark,
       coalesce(event_ts <= watermark, false) AS is_late,
       CASE WHEN event_ts <= watermark THEN epoch_ms(watermark) - epoch_ms(event_ts) ELSE 0 END
         AS lateness_ms
FROM w
"""


def late_record_flags(spark: SparkSession, base: str) -> DataFrame:
    """Valid records behind the watermark (greatest earlier payload time)."""
    valid = T.valid_times(_topic(spark, base)).select("seq", "event_ts")
    wm = T.watermark_before(valid, "event_ts")
    late = F.col("watermark").isNotNull() & (F.col("event_ts") <= F.col("watermark"))
    return wm.select("seq", "event_ts", "watermark", late.alias("is_late"),
                     F.when(late, F.unix_millis("watermark") - F.unix_millis("event_ts"))
                     .otherwise(F.lit(0)).alias("lateness_ms"))


WINDOW_SHIFT_REPORT_SQL = f"""
WITH v AS (SELECT seq, event_ts, max(event_ts) OVER (ORDER BY seq) AS assigned_ts
           FROM ({VALID_TOPIC_RECORDS_SQL})),
b AS (SELECT time_bucket(INTERVAL 10 MINUTE, event_ts AT TIME ZONE 'UTC') AS own_w,
             time_bucket(INTERVAL 10 MINUTE, assigned_ts AT TIME ZONE 'UTC') AS asg_w FROM v),
own AS (SELECT own_w AS window_start, count(*) AS own_count,
               count(*) FILTER (WHERE asg_w > own_w) AS moved_out FROM b GROUP BY 1),
asg AS (SELECT asg_w AS window_start, count(*) AS assigned_count,
               count(*) FILTER (WHERE own_w < asg_w) AS moved_in FROM b GROUP BY 1)
SELECT window_start, coalesce(own_count, 0) AS own_count,
       coalesce(assigned_count, 0) AS assigned_count,
       coalesce(moved_in, 0) AS moved_in, coalesce(moved_out, 0) AS moved_out
FROM own FULL JOIN asg USING (window_start)
"""


def window_shift_report(spark: SparkSession, base: str) -> DataFrame:
    """How moving late records forward changes 10-minute window counts."""
    valid = T.valid_times(_topic(spark, base)).select("seq", "event_ts")
    moved = T.monotonic_time(valid)
    b = moved.select(window_start_of("event_ts", 600).alias("own_w"),
                     window_start_of("assigned_ts", 600).alias("asg_w"))
    pairs = b.groupBy("own_w", "asg_w").agg(F.count(F.lit(1)).alias("n"))
    zero, n = F.lit(0).cast("long"), F.col("n")
    moved = F.when(F.col("own_w") < F.col("asg_w"), n).otherwise(zero)
    names = ["own_count", "assigned_count", "moved_in", "moved_out"]

    def side(window: str, *counts: Column) -> Column:
        return F.struct(F.col(window).alias("window_start"), *[c.alias(x) for c, x in zip(counts, names, strict=True)])

    return (pairs.select(F.inline(F.array(side("own_w", n, zero, zero, moved), side("asg_w", zero, n, moved, zero))))
            .groupBy("window_start").agg(*[F.sum(x).alias(x) for x in names]))


PARTITION_RUN_LENGTHS_SQL = """
WITH f AS (SELECT seq, topic, "partition",
                  CASE WHEN lag(topic) OVER (ORDER BY seq) IS NOT DISTINCT FROM topic
                        AND lag("partition") OVER (ORDER BY seq) = "partition" THEN 0 ELSE 1 END
                    AS s FROM topic_log),
r AS (SELECT *, sum(s) OVER (ORDER BY seq) AS run_no FROM f),
g AS (SELECT run_no, any_value(topic) AS topic, any_value("partition") AS "partition",
             min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS length FROM r GROUP BY run_no)
SELECT CAST(run_no AS BIGINT) AS run_no, topic, "partition", first_seq, last_seq, length,
       run_no <> max(run_no) OVER () AS closed
FROM g
"""


def partition_run_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive records from the same partition, in arrival order."""
    return T.partition_runs(_topic(spark, base))


TOPIC_RUNNING_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS running_count FROM topic_log
"""


def topic_running_count(spark: SparkSession, base: str) -> DataFrame:
    """A running count 1, 2, 3, ... of records in arrival order."""
    return T.running_record_count(_topic(spark, base))


TOPIC_WINDOW_REPORT_SQL = f"""
WITH v AS (SELECT max(event_ts) OVER (ORDER BY seq) AT TIME ZONE 'UTC' AS t
           FROM ({VALID_TOPIC_RECORDS_SQL})),
c AS (SELECT time_bucket(INTERVAL 10 MINUTE, t) AS window_start, count(*) AS count FROM v GROUP BY 1)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count,
       format('from = {{}}, to = {{}}, count = {{}}', strftime(window_start, '%Y-%m-%d %H:%M:%S'),
              strftime(window_start + INTERVAL 10 MINUTE, '%Y-%m-%d %H:%M:%S'), count) AS report
FROM c
"""


def topic_window_report(spark: SparkSession, base: str, output: str | None = None,
                        show: bool = False) -> DataFrame:
    """Topic to 10-minute window counts with late records moved forward.

    Decodes payload times once into ``decoded``, whose invalid part is the
    quarantine, replaces each time by the greatest seen so far, counts
    per window and renders report lines (``report``). A side output holds
    runs of consecutive valid records per topic partition (``runs``). All
    go under ``output``.
    """
    out = output or scratch_path(spark, "topic-window-report")
    invalid = F.col("reason").isNotNull()
    decoded = T.with_payload_time(_topic(spark, base)).select(
        "seq", "topic", "partition", "offset", F.when(invalid, F.col("value")).alias("value"), "event_ts", "reason",
        (~invalid).alias("valid"))
    decoded.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/decoded")
    valid = spark.read.schema(decoded.schema).parquet(f"{out}/decoded").filter("valid").select("seq", "topic", "partition", "event_ts")
    width = bucket_width(valid, "seq")
    moved = T.monotonic_time(valid, width=width)
    report = T.window_report(T.tumbling_counts(moved, "assigned_ts"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    T.partition_runs(valid.select("seq", "topic", "partition"), width=width) \
        .write.mode("overwrite").parquet(f"{out}/runs")
    result = spark.read.parquet(f"{out}/report")
    if show:
        from tidepool.sinks.console import print_column

        print_column(result, "report")
    return result


PARTITION_QUOTA_READ_SQL = """
SELECT topic, "partition", "offset", seq, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset", seq) AS rank
  FROM topic_log) WHERE rank <= 3000
"""


def partition_quota_read(spark: SparkSession, base: str, cap: int = 3000,
                         output: str | None = None) -> DataFrame:
    """Takes the first ``cap`` records of each partition by offset; others continue.

    Writes the taken records and a per-partition report (seen, taken,
    paused) under ``output``.
    """
    out = output or scratch_path(spark, "partition-quota")
    log = _topic(spark, base)
    taken = T.first_per_partition(log, cap).select("topic", "partition", "offset", "seq", "rank")
    taken.write.mode("overwrite").parquet(f"{out}/taken")
    T.quota_report(log, cap).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/taken")


TIMED_BATCH_SINK_SQL = """
WITH r AS (SELECT topic, "partition", "offset",
                  time_bucket(INTERVAL 1 MINUTE, "timestamp" AT TIME ZONE 'UTC') AS minute,
                  row_number() OVER (PARTITION BY topic, "partition",
                                     time_bucket(INTERVAL 1 MINUTE, "timestamp" AT TIME ZONE 'UTC')
                                     ORDER BY "offset", seq) AS rk FROM topic_log)
SELECT topic, "partition", "offset", minute, CAST((rk - 1) // 1000 AS INTEGER) AS chunk_no,
       CAST(count(*) OVER (PARTITION BY topic, "partition", minute, (rk - 1) // 1000) AS INTEGER)
         AS chunk_rows
FROM r
"""


def timed_batch_sink(spark: SparkSession, base: str, size: int = 1000,
                     output: str | None = None) -> DataFrame:
    """Hands records to per-partition writers in chunks of at most ``size`` rows per minute.

    Each chunk is written under a stable chunk id (topic, partition, minute,
    chunk_no) into the folder of its day and hour, so a retried chunk replaces
    its own rows and never duplicates them; empty chunks cannot arise.
    """
    out = output or scratch_path(spark, "timed-chunks")
    chunks = T.minute_chunks(_topic(spark, base), size)
    from tidepool.sinks.chunks import write_chunks

    chunks = chunks.withColumn("hour", F.date_format("minute", "yyyyMMddHH"))
    written = write_chunks(chunks, out, ["hour"], ["topic", "partition", "minute", "chunk_no"])
    return written.select("topic", "partition", "offset", "minute", "chunk_no", "chunk_rows")


def window_count_upsert(spark: SparkSession, base: str, batch_rows: int = 100_000,
                        table: str | None = None) -> DataFrame:
    """10-minute window counts kept in a table, merged batch by batch.

    The log is cut into batches of ``batch_rows`` consecutive records (by
    seq); each batch's counts by own payload time are merged into the table by
    window_start, so late records land in their own window instead of being
    moved forward. A batch that runs again replaces its own counts.
    """
    from tidepool.sinks.upsert import store_batches

    decoded = T.with_payload_time(_topic(spark, base)).select("seq", "event_ts", "reason")
    numbered = running_count(with_seq_bucket(decoded, "seq"), ["seq"], "n").filter("reason IS NULL")
    counts = (numbered.groupBy(F.floor((F.col("n") - 1) / batch_rows).alias("batch"),
                               window_start_of("event_ts", 600).alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    stored = store_batches(counts, table or scratch_path(spark, "window-counts"), "batch")
    return stored.groupBy("window_start").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("revisions")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).alias("window_end"), "count", "revisions")


PARTITION_PAYLOAD_LAG_SQL = f"""
WITH p AS (SELECT topic, "partition", timestamp, {_PAYLOAD_MS_SQL} AS p_ms FROM topic_log),
v AS (SELECT topic, "partition", date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour,
             epoch_ms(timestamp) - p_ms AS lag
      FROM p WHERE p_ms BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS})
SELECT topic, "partition", hour, count(*) AS records, quantile_disc(lag, 0.5) AS p50_ms,
       quantile_disc(lag, 0.95) AS p95_ms, quantile_disc(lag, 0.99) AS p99_ms, max(lag) AS max_ms
FROM v GROUP BY ALL
"""


def partition_payload_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far payload time lies behind record time, per topic partition and hour.

    Sizes the watermark delay of each partition. Equal lags are counted before
    the quantiles are taken, so a hot partition's hour is one row per distinct lag.
    """
    lag = F.unix_millis("timestamp") - payload_time_ms("value")
    counted = (_topic(spark, base)
               .select("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour"), lag.alias("lag"))
               .filter("lag IS NOT NULL").groupBy("topic", "partition", "hour", "lag").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("topic", "partition", "hour")
    ranked = (counted.withColumn("records", F.sum("n").over(group))
              .withColumn("reached", F.sum("n").over(group.orderBy("lag"))))

    def quantile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("reached") >= percent * F.col("records"), F.col("lag"))).alias(f"p{percent}_ms")

    return ranked.groupBy("topic", "partition", "hour", "records").agg(
        quantile(50), quantile(95), quantile(99), F.max("lag").alias("max_ms"))


TOPIC_COMPACTION_SQL = """
SELECT topic, "partition", key, "offset", timestamp AT TIME ZONE 'UTC' AS timestamp, value, copies - 1 AS superseded
FROM (SELECT *, count(*) OVER k AS copies, max("offset") OVER k AS newest FROM topic_log WHERE key IS NOT NULL
      WINDOW k AS (PARTITION BY topic, "partition", key))
WHERE "offset" = newest AND value IS NOT NULL
"""


def topic_compaction(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Each key's newest record per topic partition, to restore state without the whole log.

    A newest record without a value deletes its key. The compacted records go to
    ``output``/records, keyless ones to ``output``/keyless.
    """
    out = output or scratch_path(spark, "compacted")
    log = _topic(spark, base).select("topic", "partition", "offset", "key", "timestamp", "value")
    log.filter("key IS NULL").write.mode("overwrite").parquet(f"{out}/keyless")
    newest = F.max_by(F.struct("offset", "timestamp", "value"), "offset").alias("newest")
    (log.filter("key IS NOT NULL").groupBy("topic", "partition", "key")
     .agg(newest, (F.count(F.lit(1)) - 1).alias("superseded")).filter("newest.value IS NOT NULL")
     .select("topic", "partition", "key", "newest.*", "superseded").write.mode("overwrite").parquet(f"{out}/records"))
    return spark.read.parquet(f"{out}/records")


TOPIC_TRANSFER_TABLE_SQL = f"""
WITH p AS (SELECT *, {_PAYLOAD_MS_SQL} AS p_ms, string_split(try(decode(value)), ',') AS f FROM topic_log),
d AS (SELECT topic, "partition", key, value, min("offset") AS "offset", any_value(p_ms) AS p_ms, any_value(f) AS f
      FROM p WHERE p_ms BETWEEN -{MAX_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS} AND len(f) >= 5
               AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
      GROUP BY topic, "partition", key, value)
SELECT topic, "partition", "offset", f[2] AS payer, f[3] AS payee, make_timestamp(p_ms * 1000) AS ts,
       CAST(f[4] AS BIGINT) AS amount, f[5] AS code
FROM d
"""


def topic_transfer_table(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The topic as a typed transfer table, stored by UTC event day.

    Of a producer's retries (equal key and payload in one partition) the first
    stays. The table goes to ``output``/transfers, records that do not decode
    go to ``output``/quarantine with a reason. Another run replaces both.
    """
    out = output or scratch_path(spark, "transfer-table")
    log = _topic(spark, base)
    fields = payload_fields("value", 5)
    amount = signed_digits(fields[3])
    problem = (F.when(payload_problem("value").isNotNull(), payload_problem("value"))
               .when(F.size(fields) < 5, F.lit("missing fields")).when(amount.isNull(), F.lit("malformed amount")))
    (log.withColumn("reason", problem).filter("reason IS NOT NULL")
     .select("topic", "partition", "offset", "value", "reason").write.mode("overwrite").parquet(f"{out}/quarantine"))
    first = (log.filter(problem.isNull()).groupBy("topic", "partition", "key", "value")
             .agg(F.min("offset").alias("offset")))
    typed = first.select("topic", "partition", "offset", fields[1].alias("payer"), fields[2].alias("payee"),
                         F.timestamp_millis(payload_time_ms("value")).alias("ts"), amount.alias("amount"),
                         fields[4].alias("code")).withColumn("day", F.to_date("ts").cast("string"))
    (typed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(f"{out}/transfers"))
    return spark.read.schema(typed.schema).parquet(f"{out}/transfers").drop("day")


TOPIC_REPLAY_FROM_TIME_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS start_offset FROM topic_log
           WHERE timestamp >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY ALL)
SELECT topic, "partition", "offset", key, value, timestamp AT TIME ZONE 'UTC' AS timestamp, start_offset
FROM topic_log JOIN s USING (topic, "partition") WHERE "offset" >= start_offset
"""


def topic_replay_from_time(spark: SparkSession, base: str, output: str | None = None,
                           since: str = "2026-03-05 00:00:00") -> DataFrame:
    """Every record from the first offset on whose timestamp reaches ``since`` (UTC), by partition.

    Lets consumers process again what came after a point in time. Partitions without
    such a record are left out; a second run replaces what the first one wrote.
    """
    out = output or scratch_path(spark, "replay")
    log = _topic(spark, base).select("topic", "partition", "offset", "key", "value", "timestamp")
    starts = (log.filter(F.col("timestamp") >= F.lit(since).cast("timestamp"))
              .groupBy("topic", "partition").agg(F.min("offset").alias("start_offset")))
    (log.join(starts, ["topic", "partition"]).filter(F.col("offset") >= F.col("start_offset"))
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)
