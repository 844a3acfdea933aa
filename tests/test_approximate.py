"""Approximate queries against exact answers on the tables."""

from pyspark.sql import functions as F

from tidepool.plans import heartbeat, landing, transfer
from tidepool.functions.times import parse_compact_time
from tidepool.sources.tables import read_table


def test_distinct_payees_per_window(spark, sf001):
    est = {r.window_start: r.distinct_payees
           for r in transfer.approx_distinct_payees_per_window(spark, sf001).collect()}
    t = read_table(spark, sf001, "transfers").withColumn("ts", parse_compact_time("trans_time"))
    exact = {r.w: r.n for r in t.where("ts IS NOT NULL AND payee IS NOT NULL")
             .groupBy(F.window("ts", "10 minutes").start.alias("w"))
             .agg(F.countDistinct("payee").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_delay_quantile_ranks(spark, sf001):
    got = {r.server_id: r for r in heartbeat.approx_heartbeat_delay_quantiles(spark, sf001).collect()}
    hb = read_table(spark, sf001, "heartbeats").where("ts_ms IS NOT NULL")
    delays = {}
    for r in hb.select("server_id", (F.unix_millis("arrival_ts") - F.col("ts_ms")).alias("d")).collect():
        delays.setdefault(r.server_id, []).append(r.d)
    for sid, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[sid].samples == n
        tol = max(1, int(0.01 * n))
        for q, v in [(0.5, got[sid].p50_ms), (0.99, got[sid].p99_ms)]:
            target = q * n
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol + 1


def test_heavy_hitters(spark, sf001):
    got = {r.word: r.n_est for r in landing.heavy_hitter_words(spark, sf001).collect()}
    counts = {r.word: r.n for r in landing.word_totals(spark, sf001).collect()}
    total = sum(counts.values())
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got and n - 0.0005 * total <= got[w] <= n
        if n < 0.0005 * total:
            assert w not in got
