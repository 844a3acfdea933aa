"""State carried across micro-batches by ``foreachBatch`` jobs.

Batch ``b`` reads the state written by the latest earlier batch and writes
its own under ``batch=<b>``; outputs are written under the same batch id
with overwrite. If a batch is replayed after a failure it sees the same
input state and overwrites the same files, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a completed write under ``path``."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_state(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """State left by the latest batch before ``batch_id`` (empty at the start)."""
    earlier = [b for b in committed_batches(spark, path) if b < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={earlier[-1]}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows under its id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed batch outputs under ``path``."""
    batches = committed_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch={b}" for b in batches])
