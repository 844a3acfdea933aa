"""Printing from the tasks that hold the rows."""

import os
import subprocess
import sys

SCRIPT = """
from tidepool.session import build_session
from tidepool.sinks.console import print_column
spark = build_session("print", master="local[2]")
print_column(spark.range(5).selectExpr("concat('line ', id) AS line"), "line")
spark.stop()
"""


def test_every_line_is_printed():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=120, check=True,
                          env=os.environ | {"PYTHONPATH": root})
    printed = (done.stdout + done.stderr).splitlines()  # Spark sends what workers print to the executor's error log
    assert sorted(line for line in printed if line.startswith("line ")) == [f"line {i}" for i in range(5)]
