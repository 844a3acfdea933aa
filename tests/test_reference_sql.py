"""Every query with reference SQL returns exactly the rows DuckDB returns at sf0.01."""

import pytest

from tidepool.plans import heartbeat, landing, topic, transfer

from .helpers import assert_same, duck

CASES = [
    (topic.partition_record_counts, topic.PARTITION_RECORD_COUNTS_SQL),
    (topic.partition_hourly_volume, topic.PARTITION_HOURLY_VOLUME_SQL),
    (topic.partition_key_skew, topic.PARTITION_KEY_SKEW_SQL),
    (topic.partition_offset_check, topic.PARTITION_OFFSET_CHECK_SQL),
    (topic.decode_topic_payloads, topic.DECODE_TOPIC_PAYLOADS_SQL),
    (topic.dedup_topic_records, topic.DEDUP_TOPIC_RECORDS_SQL),
    (topic.tumbling_record_counts, topic.TUMBLING_RECORD_COUNTS_SQL),
    (topic.monotonic_event_time, topic.MONOTONIC_EVENT_TIME_SQL),
    (topic.late_record_flags, topic.LATE_RECORD_FLAGS_SQL),
    (topic.window_shift_report, topic.WINDOW_SHIFT_REPORT_SQL),
    (topic.partition_run_lengths, topic.PARTITION_RUN_LENGTHS_SQL),
    (topic.topic_running_count, topic.TOPIC_RUNNING_COUNT_SQL),
    (topic.topic_window_report, topic.TOPIC_WINDOW_REPORT_SQL),
    (topic.partition_quota_read, topic.PARTITION_QUOTA_READ_SQL),
    (topic.timed_batch_sink, topic.TIMED_BATCH_SINK_SQL),
    (topic.partition_payload_lag, topic.PARTITION_PAYLOAD_LAG_SQL),
    (topic.topic_compaction, topic.TOPIC_COMPACTION_SQL),
    (topic.topic_transfer_table, topic.TOPIC_TRANSFER_TABLE_SQL),
    (topic.topic_replay_from_time, topic.TOPIC_REPLAY_FROM_TIME_SQL),
    (transfer.payer_burst_alert, transfer.PAYER_BURST_ALERT_SQL),
    (transfer.forwarded_money, transfer.FORWARDED_MONEY_SQL),
    (transfer.account_balance_history, transfer.ACCOUNT_BALANCE_HISTORY_SQL),
    (heartbeat.zone_outage_timeline, heartbeat.ZONE_OUTAGE_TIMELINE_SQL),
    (transfer.transfer_payer_daily_totals, transfer.TRANSFER_PAYER_DAILY_TOTALS_SQL),
    (heartbeat.server_flapping_report, heartbeat.SERVER_FLAPPING_SQL),
    (transfer.normalize_transfer_times, transfer.NORMALIZE_TRANSFER_TIMES_SQL),
    (transfer.transfer_records_load, transfer.TRANSFER_RECORDS_LOAD_SQL),
    (transfer.transfer_dedup, transfer.TRANSFER_DEDUP_SQL),
    (transfer.sliding_payer_sums, transfer.SLIDING_PAYER_SUMS_SQL),
    (transfer.watermark_fired_window, transfer.WATERMARK_FIRED_WINDOW_SQL),
    (transfer.late_transfer_side_output, transfer.LATE_TRANSFER_SIDE_OUTPUT_SQL),
    (transfer.late_firing_windows, transfer.LATE_FIRING_WINDOWS_SQL),
    (transfer.count_fired_panes, transfer.COUNT_FIRED_PANES_SQL),
    (transfer.payer_late_transfers, transfer.PAYER_LATE_TRANSFERS_SQL),
    (transfer.payer_sessions, transfer.PAYER_SESSIONS_SQL),
    (heartbeat.accepted_heartbeats, heartbeat.ACCEPTED_HEARTBEATS_SQL),
    (heartbeat.last_heartbeat_per_server, heartbeat.LAST_HEARTBEAT_PER_SERVER_SQL),
    (heartbeat.server_outage_episodes, heartbeat.SERVER_OUTAGE_EPISODES_SQL),
    (heartbeat.server_silence_monitor, heartbeat.SERVER_SILENCE_MONITOR_SQL),
    (heartbeat.zone_silence_summary, heartbeat.ZONE_SILENCE_SUMMARY_SQL),
    (heartbeat.unregistered_heartbeat_servers, heartbeat.UNREGISTERED_HEARTBEAT_SERVERS_SQL),
    (heartbeat.retired_server_heartbeats, heartbeat.RETIRED_SERVER_HEARTBEATS_SQL),
    (heartbeat.heartbeat_gap_histogram, heartbeat.HEARTBEAT_GAP_HISTOGRAM_SQL),
    (landing.tokenize_lines, landing.TOKENIZE_LINES_SQL),
    (landing.word_totals, landing.WORD_TOTALS_SQL),
    (landing.rolling_word_counts, landing.ROLLING_WORD_COUNTS_SQL),
    (landing.doubling_word_count, landing.DOUBLING_WORD_COUNT_SQL),
    (landing.latest_version_word_totals, landing.LATEST_VERSION_WORD_TOTALS_SQL),
    (landing.top_words, landing.TOP_WORDS_SQL),
    (landing.file_version_diff, landing.FILE_VERSION_DIFF_SQL),
    (landing.duplicate_file_contents, landing.DUPLICATE_FILE_CONTENTS_SQL),
    (landing.side_file_enrich, landing.SIDE_FILE_ENRICH_SQL),
    (landing.new_file_lines, landing.NEW_FILE_LINES_SQL),
    (landing.changed_file_reingest, landing.CHANGED_FILE_REINGEST_SQL),
    (landing.landing_directory_lines, landing.LANDING_DIRECTORY_LINES_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, fn, sql):
    assert assert_same(fn(spark, sf001), con, sql) > 0 or fn.__name__ == "retired_server_heartbeats"


@pytest.mark.parametrize("fn,sql", [
    (topic.monotonic_event_time, topic.MONOTONIC_EVENT_TIME_SQL),
    (topic.partition_run_lengths, topic.PARTITION_RUN_LENGTHS_SQL),
    (heartbeat.accepted_heartbeats, heartbeat.ACCEPTED_HEARTBEATS_SQL),
    (transfer.payer_sessions, transfer.PAYER_SESSIONS_SQL),
    (topic.topic_transfer_table, topic.TOPIC_TRANSFER_TABLE_SQL),
    (transfer.account_balance_history, transfer.ACCOUNT_BALANCE_HISTORY_SQL),
    (heartbeat.zone_outage_timeline, heartbeat.ZONE_OUTAGE_TIMELINE_SQL),
    (landing.word_totals, landing.WORD_TOTALS_SQL),
    (landing.duplicate_file_contents, landing.DUPLICATE_FILE_CONTENTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables(spark, data_dir, fn, sql):
    """Nulls, repeated rows and repeated keys."""
    base = f"{data_dir}/odd"
    assert_same(fn(spark, base), duck(base), sql)
