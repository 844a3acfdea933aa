"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F
from tidepool.functions.times import display_time, parse_compact_time


def test_compact_time(spark):
    # Time texts made up for the test: valid, impossible dates, cut short, ISO form.
    rows = [("20200506211010555",), ("20260230001002204",), ("20260302991002204",),
            ("2026030200100220",), ("2026-03-02 00:44:28.030",), (None,), (" 0260302001002204",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(parse_compact_time("t").alias("ts")).collect()
    assert got[0].ts is not None
    assert all(r.ts is None for r in got[1:])
    ms = df.select(F.unix_millis(parse_compact_time("t")).alias("ms"),
                   display_time(parse_compact_time("t")).alias("d")).first()
    assert ms.ms == 1588799410555
    assert ms.d == "2020-05-06 21:10:10.555"
