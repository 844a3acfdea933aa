"""Ingest ledgers: which file versions were already delivered.

A ledger is a table of (path, mtime) pairs. Each scan delivers the lines of
versions missing from it (new paths and rewritten files alike, read in
full), then appends those versions to it. A scan that fails before the
append is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, TimestampType

from tidepool.operators.files import first_versions
from tidepool.streaming.state import committed_batches, read_batches, write_batch

LEDGER_SCHEMA = StructType([StructField("path", StringType()), StructField("mtime", TimestampType())])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's (path, mtime) pairs; empty when it does not exist yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def unseen_versions(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Lines of versions missing from the ledger, with ``reingest`` set when the
    ledger already holds an earlier version of the same path."""
    versions = lines.select("path", "mtime").distinct()
    new = versions.join(ledger, ["path", "mtime"], "left_anti")
    first = ledger.groupBy("path").agg(F.min("mtime").alias("first_mtime"))
    earlier = (new.join(first, "path").where("first_mtime < mtime")
                  .select("path", "mtime", F.lit(True).alias("reingest")))
    return (lines.join(new, ["path", "mtime"], "left_semi")
                 .join(earlier, ["path", "mtime"], "left")
                 .select("path", "mtime", "line_no", "value",
                         F.coalesce("reingest", F.lit(False)).alias("reingest")))


def record_versions(lines: DataFrame, ledger_path: str) -> None:
    """Append the versions present in ``lines`` to the ledger."""
    lines.select("path", "mtime").distinct().write.mode("append").parquet(ledger_path)


def deliver_new_paths(lines: DataFrame, output: str) -> DataFrame:
    """One scan that delivers the lines of paths no earlier scan has seen.

    Later versions of a path are ignored. The lines go to ``output``/lines and the
    paths to ``output``/ledger, both under the scan's number; a scan that fails is
    repeated under the same number. Returns the lines of all scans.
    """
    spark = lines.sparkSession
    done = committed_batches(spark, f"{output}/ledger")
    known = read_batches(spark, f"{output}/ledger", LEDGER_SCHEMA)
    write_batch(first_versions(lines.join(known, "path", "left_anti")), f"{output}/lines", len(done))
    delivered = spark.read.schema(lines.schema).parquet(f"{output}/lines/batch={len(done)}")
    write_batch(delivered.select("path", "mtime").distinct(), f"{output}/ledger", len(done))
    return read_batches(spark, f"{output}/lines", lines.schema)
