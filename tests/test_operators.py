"""Operators against brute-force versions on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import ordering
from tidepool.operators.flows import forwarded_payments
from tidepool.operators.ordering import running_count, running_max, runs, scan, with_seq_bucket
from tidepool.operators import heartbeats as H
from tidepool.operators import windows as W
from tidepool.operators import words as WD

UTC = dt.timezone.utc


@pytest.mark.parametrize("width", [1, 3, 7, 1000])
def test_running_max_matches_brute_force(spark, width):
    rnd = random.Random(width)
    data = [(i * 2 + rnd.randint(0, 1), rnd.choice("ab"), rnd.choice([None, rnd.randint(0, 50)]))
            for i in range(120)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    b = with_seq_bucket(df, "seq", width)
    incl = running_max(b, "v", ["seq"], "m", keys=["k"]).collect()
    excl = running_max(b, "v", ["seq"], "m", keys=["k"], inclusive=False).collect()
    glob = running_max(b, "v", ["seq"], "m").collect()
    for result, inclusive, keyed in [(incl, True, True), (excl, False, True), (glob, True, False)]:
        got = {r.seq: r.m for r in result}
        for seq, k, _ in data:
            prior = [v for s, kk, v in data if (s < seq or (inclusive and s == seq))
                     and (kk == k or not keyed) and v is not None]
            assert got[seq] == (max(prior) if prior else None)


def test_suffix_min_and_count(spark):
    data = [(s, "x", v) for s, v in [(1, 5), (2, 3), (5, 9), (6, 1), (9, 4)]]
    df = with_seq_bucket(spark.createDataFrame(data, "seq long, k string, v long"), "seq", 2)
    nxt = {r.seq: r.n for r in scan(df, "v", "min", ["seq"], "n", keys=["k"], inclusive=False,
                                    reverse=True).collect()}
    assert nxt == {1: 1, 2: 1, 5: 1, 6: 4, 9: None}
    cnt = {r.seq: r.c for r in running_count(df, ["seq"], "c").collect()}
    assert cnt == {1: 1, 2: 2, 5: 3, 6: 4, 9: 5}


@pytest.mark.parametrize("width", [1, 2, 5, 100])
def test_runs_match_brute_force(spark, width):
    parts = [0, 0, 1, 1, 1, 0, 2, 2, 0, 0, 0, 1]
    data = [(i * 3, "t", p) for i, p in enumerate(parts)]
    df = with_seq_bucket(spark.createDataFrame(data, "seq long, topic string, partition int"),
                         "seq", width)
    got = sorted((r.run_no, r.partition, r.first_seq, r.last_seq, r.length, r.closed)
                 for r in runs(df, "seq", ["topic", "partition"]).collect())
    assert got == [(1, 0, 0, 3, 2, True), (2, 1, 6, 12, 3, True), (3, 0, 15, 15, 1, True),
                   (4, 2, 18, 21, 2, True), (5, 0, 24, 30, 3, True), (6, 1, 33, 33, 1, False)]
    assert sum(r[4] for r in got) == len(parts)


def _hb(spark, rows):
    return spark.createDataFrame(
        [(seq, sid, True, ts, dt.datetime.fromtimestamp(arr / 1000, UTC)) for seq, sid, ts, arr in rows],
        "seq long, server_id string, is_online boolean, ts_ms long, arrival_ts timestamp")


def test_heartbeat_alert_trace(spark):
    # Heartbeats made up for the test, in epoch ms: stale, equal and exactly-at-deadline arrivals.
    rows = [(1, "1", 0, 0), (2, "1", 3000, 3000), (3, "1", 2000, 6000), (4, "1", 3000, 7000),
            (5, "1", 15000, 15000), (6, "2", 18000, 18000), (7, "2", 23000, 23000),
            (8, "2", None, 26000)]
    hb = _hb(spark, rows)
    acc = H.accept(hb, slot_seconds=4)
    assert sorted(r.seq for r in acc.collect()) == [1, 2, 5, 6, 7]
    alerts = H.alert_rows(H.silences(acc, H.horizon(hb), slot_seconds=4)).collect()
    got = sorted((r.server_id, int(r.alert_ts.timestamp() * 1000)) for r in alerts)
    assert got == [("1", 8000), ("1", 13000), ("1", 20000), ("1", 25000)]
    msg = [r.message for r in alerts if int(r.alert_ts.timestamp() * 1000) == 8000][0]
    assert msg == ("00:00:08.000 WARN! server [ 1 ] may be shutdown, please restart. "
                   "last heartbeat time is 00:00:03.000")


def test_interval_snapshots_example(spark):
    rows = [(1, "p", dt.datetime.fromtimestamp(ms / 1000, UTC), a)
            for ms, a in [(500, 1), (2500, 2), (7100, 4)]]
    df = spark.createDataFrame(rows, "seq long, payer string, ts timestamp, amount long")
    got = sorted((int(r.tick.timestamp() * 1000), r.pane, r.amount_sum)
                 for r in W.tumbling_snapshots(df, size_s=10, interval_s=2).collect())
    assert got == [(2000, "snapshot", 1), (4000, "snapshot", 3), (6000, "snapshot", 3),
                   (8000, "snapshot", 7), (9999, "final", 7)]


def test_sessions_gap_is_exclusive(spark):
    secs = [0, 10, 40, 69.999, 100]
    rows = [(i, "p", dt.datetime.fromtimestamp(s, UTC), 1) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "seq long, payer string, ts timestamp, amount long")
    got = sorted((r.session_start.timestamp(), r.row_count)
                 for r in W.session_totals(W.sessions(df, bucket_s=20)).collect())
    assert got == [(0.0, 2), (40.0, 2), (100.0, 1)]


def test_doubling_values(spark):
    df = spark.range(1, 36).withColumnRenamed("id", "n")
    got = [r.v for r in df.select(WD.doubling_value("n").alias("v")).orderBy("n").collect()]
    assert got[:3] == [1, 2, 4] and got[30] == 1073741824
    assert got[31] == -2147483648 and got[32:] == [0, 0, 0]


def test_rolling_counts_cross_ranges(spark):
    lines = [("/a", dt.datetime(2026, 3, 2, tzinfo=UTC), i + 1, "the cat the" if i % 2 else "The")
             for i in range(9)]
    df = spark.createDataFrame(lines, "path string, mtime timestamp, line_no int, value string")
    got = WD.rolling_counts(df).where("word = 'the'")
    ns = [r.n for r in got.orderBy("line_no", "pos").collect()]
    assert ns == list(range(1, len(ns) + 1))


def test_session_snapshots_trace(spark):
    rows = [(i, "p", dt.datetime.fromtimestamp(s, UTC), a)
            for i, (s, a) in enumerate([(0.5, 1), (2.5, 2), (25, 4), (100, 8)])]
    df = spark.createDataFrame(rows, "seq long, payer string, ts timestamp, amount long")
    got = sorted((round(r.tick.timestamp(), 3), r.pane, r.amount_sum, r.row_count)
                 for r in W.session_snapshots(W.sessions(df, bucket_s=20)).collect())
    assert got == [(10.0, "snapshot", 3, 2), (20.0, "snapshot", 3, 2), (30.0, "snapshot", 7, 3),
                   (40.0, "snapshot", 7, 3), (50.0, "snapshot", 7, 3), (54.999, "final", 7, 3),
                   (110.0, "snapshot", 8, 1), (120.0, "snapshot", 8, 1), (129.999, "final", 8, 1)]


def _payments(spark):
    rows = [(i, f"p{i % 40}", f"p{i * 7 % 41}", dt.datetime.fromtimestamp(i * 3 % 997, UTC), i % 11) for i in range(2000)]
    return spark.createDataFrame(rows, "seq long, payer string, payee string, ts timestamp, amount long")


def test_session_snapshots_keep_tasks_small(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    df = _payments(spark)
    spread = W.session_snapshots(W.sessions(df, rows=2000), rows=2000)
    assert spread.rdd.getNumPartitions() == 20  # small partitions are not merged again
    assert sorted(spread.collect()) == sorted(W.session_snapshots(W.sessions(df)).collect())


def test_forwarded_payments_keep_tasks_small(spark, monkeypatch):
    df = _payments(spark)
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    plan = forwarded_payments(df, count=2000)._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan  # small partitions are not merged again
    assert sorted(forwarded_payments(df, count=2000).collect()) == sorted(forwarded_payments(df).collect())
