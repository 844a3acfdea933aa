"""The command-line jobs run from an input location to an output location, and again over it."""

import os

import pytest

from tidepool import jobs


@pytest.mark.parametrize("job, table", [
    ("topic-window-report", "report"), ("topic-running-count", ""), ("partition-quota", "taken"),
    ("timed-chunks", ""), ("topic-compaction", "records"), ("transfer-table", "transfers"),
    ("transfer-load", "typed"), ("transfer-audit", "table"), ("account-balances", ""), ("topic-replay", ""), ("forwarded-money", ""),
    ("silence-monitor", "alerts"), ("zone-outages", ""), ("doubling-word-count", ""), ("side-file-enrich", ""),
])
def test_second_run_leaves_the_same_table(spark, data_dir, tmp_path, job, table):
    def run():
        jobs.main([job, "--input", os.path.join(data_dir, "sf0.001"), "--output", str(tmp_path / "out")], spark)
        return spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / "out" / table)).count()

    rows = run()
    assert rows > 0 and run() == rows
