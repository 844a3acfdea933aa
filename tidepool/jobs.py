"""Command-line jobs: ``python -m tidepool.jobs <job> --input IN --output OUT``.

Batch jobs read the tables under IN (``<name>.parquet``). Directory and
stream jobs read a landing folder or a topic folder under IN and keep their
checkpoint under OUT, so running the same command again resumes where the
last run stopped.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidepool.session import build_session, use_utc
from tidepool.sinks.console import print_column


def _topic_report(spark, a):
    from tidepool.plans.topic import topic_window_report

    topic_window_report(spark, a.input, a.output, show=a.print)


def _running_count(spark, a):
    from tidepool.plans.topic import topic_running_count

    out = topic_running_count(spark, a.input)
    out.write.mode("overwrite").parquet(a.output)
    if a.print:
        print_column(out.select(F.col("running_count").cast("string").alias("n")), "n")


def _quota(spark, a):
    from tidepool.plans.topic import partition_quota_read

    partition_quota_read(spark, a.input, cap=a.cap, output=a.output)
    if a.print:
        print_column(spark.read.parquet(f"{a.output}/report").select(F.to_json(F.struct("*")).alias("row")), "row")


def _chunks(spark, a):
    from tidepool.plans.topic import timed_batch_sink

    timed_batch_sink(spark, a.input, output=a.output)


def _doubling(spark, a):
    from tidepool.plans.landing import doubling_word_count

    doubling_word_count(spark, a.input, output=a.output, show=a.print)


def _enrich(spark, a):
    from tidepool.plans.landing import side_file_enrich

    side_file_enrich(spark, a.input, output=a.output, show=a.print)


def _silence(spark, a):
    from tidepool.plans.heartbeat import server_silence_monitor

    server_silence_monitor(spark, a.input, output=a.output, show=a.print)


def _audit(spark, a):
    from tidepool.plans.transfer import transfer_window_audit

    transfer_window_audit(spark, a.input, output=a.output)


def _load(spark, a):
    from tidepool.plans.transfer import transfer_records_load

    transfer_records_load(spark, a.input, output=a.output)


def _compaction(spark, a):
    from tidepool.plans.topic import topic_compaction

    topic_compaction(spark, a.input, output=a.output)


def _transfer_table(spark, a):
    from tidepool.plans.topic import topic_transfer_table

    topic_transfer_table(spark, a.input, output=a.output)


def _balances(spark, a):
    from tidepool.plans.transfer import account_balance_history

    account_balance_history(spark, a.input, output=a.output)


def _bursts(spark, a):
    from tidepool.plans.transfer import payer_burst_alert

    payer_burst_alert(spark, a.input, output=a.output)


def _forwarded(spark, a):
    from tidepool.plans.transfer import forwarded_money

    forwarded_money(spark, a.input, output=a.output)


def _replay(spark, a):
    from tidepool.plans.topic import topic_replay_from_time

    topic_replay_from_time(spark, a.input, output=a.output, since=a.since)


def _zone_outages(spark, a):
    from tidepool.plans.heartbeat import zone_outage_timeline

    zone_outage_timeline(spark, a.input, output=a.output)


def _watch(spark, a):
    """Scan a landing folder repeatedly; deliver lines of new and rewritten files.

    Only files at least as new as the oldest unseen one are opened. A scan that fails before its versions are in the ledger is repeated under the
    same number and replaces what it had written.
    """
    from tidepool.operators.ingest import read_ledger, unseen_versions
    from tidepool.sources.landing import list_directory, read_directory
    from tidepool.streaming.state import committed_batches, write_batch

    ledger, scans = f"{a.output}/ledger", 0
    while a.scans <= 0 or scans < a.scans:
        scan = len(committed_batches(spark, ledger))
        known = read_ledger(spark, ledger)
        oldest = list_directory(spark, a.input).join(known, ["path", "mtime"], "left_anti").agg(F.min("mtime")).first()[0]
        if oldest is None:
            scans += 1
            time.sleep(a.interval)
            continue
        fresh = unseen_versions(read_directory(spark, a.input, since=oldest), known)
        write_batch(fresh.drop("reingest"), f"{a.output}/lines", scan)
        delivered = spark.read.parquet(f"{a.output}/lines/batch={scan}")
        if a.print:
            print_column(delivered, "value")
        write_batch(delivered.select("path", "mtime").distinct(), ledger, scan)
        scans += 1
        time.sleep(a.interval)


def _stream_trigger(a):
    return {"availableNow": True} if a.once else {"processingTime": f"{a.interval} seconds"}


def _durable_words(spark, a):
    from tidepool.sources.landing import stream_directory
    from tidepool.streaming.jobs import ROCKSDB_PROVIDER, word_totals_job

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    word_totals_job(stream_directory(spark, a.input, a.files_per_batch), f"{a.output}/totals",
                    f"{a.output}/_checkpoint", _stream_trigger(a))


def _copy(spark, a):
    from tidepool.sources.landing import stream_directory
    from tidepool.streaming.jobs import copy_lines_job

    copy_lines_job(stream_directory(spark, a.input, a.files_per_batch), f"{a.output}/lines",
                   f"{a.output}/_checkpoint", _stream_trigger(a))


def _relay(spark, a):
    from tidepool.sources.tables import TOPIC_LOG
    from tidepool.streaming.jobs import read_stream
    from tidepool.streaming.relay import start_relay

    q = start_relay(read_stream(spark, a.input, TOPIC_LOG, a.files_per_batch), a.sink_topic,
                    f"{a.output}/records", f"{a.output}/_checkpoint", _stream_trigger(a))
    q.awaitTermination()


JOBS = {
    "topic-window-report": _topic_report,
    "topic-running-count": _running_count,
    "partition-quota": _quota,
    "timed-chunks": _chunks,
    "doubling-word-count": _doubling,
    "side-file-enrich": _enrich,
    "silence-monitor": _silence,
    "transfer-audit": _audit,
    "transfer-load": _load,
    "topic-compaction": _compaction,
    "transfer-table": _transfer_table,
    "account-balances": _balances,
    "payer-bursts": _bursts,
    "forwarded-money": _forwarded,
    "topic-replay": _replay,
    "zone-outages": _zone_outages,
    "landing-lines": _watch,
    "durable-word-count": _durable_words,
    "file-copy": _copy,
    "topic-relay": _relay,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    p = argparse.ArgumentParser(prog="tidepool.jobs")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--print", action="store_true", help="print each result line from the tasks")
    p.add_argument("--cap", type=int, default=3000)
    p.add_argument("--since", default="2026-03-05 00:00:00", help="UTC time from which a topic is replayed")
    p.add_argument("--interval", type=float, default=1.0)
    p.add_argument("--scans", type=int, default=0, help="directory scans before stopping; 0 = forever")
    p.add_argument("--once", action="store_true", help="process what is there now, then stop")
    p.add_argument("--files-per-batch", type=int, default=None)
    p.add_argument("--sink-topic", default="ledger.relay")
    a = p.parse_args(argv)
    spark = spark or build_session(f"tidepool-{a.job}")
    use_utc(spark)
    JOBS[a.job](spark, a)


if __name__ == "__main__":
    main()
