"""Repeated writes and payload times at the edges of their range."""

import pytest
from pyspark.sql import functions as F

from tidepool import jobs
from tidepool.session import scratch_path
from tidepool.plans import landing
from tidepool.plans.heartbeat import monitor_silence
from tidepool.sinks.chunks import write_chunks
from tidepool.sinks.upsert import store_batches
from tidepool.sources.tables import read_table


def test_retried_chunk_replaces_only_itself(spark):
    path = scratch_path(spark, "chunks")
    rows = spark.range(1000).select("id", (F.col("id") % 10).alias("chunk"), (F.col("id") % 2).cast("string").alias("hour"))
    first = write_chunks(rows, path, ["hour"], ["chunk"])
    assert first.count() == 1000
    retried = write_chunks(rows.filter("chunk = 4"), path, ["hour"], ["chunk"])
    assert sorted(retried.collect()) == sorted(rows.collect())
    shorter = write_chunks(rows.filter("chunk = 4 AND id < 50"), path, ["hour"], ["chunk"])
    assert shorter.count() == 905


def test_stored_batch_replaces_only_itself(spark):
    path = scratch_path(spark, "batches")
    rows = spark.range(100).select("id", (F.col("id") % 4).alias("batch"))
    assert store_batches(rows.filter("batch < 3"), path, "batch").count() == 75
    assert store_batches(rows.filter("batch = 2"), path, "batch").count() == 75
    assert store_batches(rows.filter("batch = 3"), path, "batch").count() == 100


def test_silence_monitor_goes_on_after_a_restart(spark, sf001):
    heartbeats = read_table(spark, sf001, "heartbeats").persist()
    whole = monitor_silence(heartbeats, scratch_path(spark, "silence"))
    output = scratch_path(spark, "silence")
    for share in (0.3, 0.3, 0.7):  # the second run finds nothing new
        until = heartbeats.select(F.percentile(F.unix_micros("arrival_ts"), share)).first()[0]
        monitor_silence(heartbeats.filter(F.unix_micros("arrival_ts") <= until), output)
    parts = monitor_silence(heartbeats, output)
    assert sorted(parts.collect()) == sorted(whole.collect())


def test_silence_monitor_splits_one_arrival_time(spark):
    """Made up: heartbeats of one instant fall into two runs; the second stops an alert at that instant."""
    rows = [(1, "a", 0, 0), (2, "b", 0, 0), (3, "b", 1000, 5000), (4, "a", 2000, 5000), (5, "c", None, 21_000)]
    heartbeats = spark.createDataFrame(rows, "seq long, server_id string, ts_ms long, at long").select(
        "seq", "server_id", F.lit(True).alias("is_online"), "ts_ms", F.timestamp_millis("at").alias("arrival_ts"))
    whole = monitor_silence(heartbeats, scratch_path(spark, "silence"))
    output = scratch_path(spark, "silence")
    for last in (2, 3, 3, 5):
        parts = monitor_silence(heartbeats.filter(F.col("seq") <= last), output)
    assert sorted(parts.collect()) == sorted(whole.collect())
    assert [(r.server_id, r.alert_no) for r in sorted(parts.collect())] == [(s, n) for s in "ab" for n in (1, 2, 3)]


def test_landing_scans_deliver_changes_once(spark, tmp_path):
    landing, output = tmp_path / "in", str(tmp_path / "out")
    landing.mkdir()
    (landing / "a.txt").write_text("one\ntwo\n")

    def scan():
        jobs.main(["landing-lines", "--input", str(landing), "--output", output, "--scans", "1", "--interval", "0"], spark)
        return sorted(r.value for r in spark.read.parquet(f"{output}/lines").collect())

    assert scan() == scan() == ["one", "two"]
    (landing / "b.txt").write_text("three")
    assert scan() == ["one", "three", "two"]


def test_word_totals_do_not_change_when_days_run_again(spark, sf001):
    table = scratch_path(spark, "word-totals")
    expected = sorted(landing.word_totals(spark, sf001).collect())
    for _ in range(2):
        merged = landing.word_total_merge(spark, sf001, table)
        assert sorted(merged.select("word", "n").collect()) == expected
        assert merged.filter("first_day > last_day OR first_day IS NULL").isEmpty()
