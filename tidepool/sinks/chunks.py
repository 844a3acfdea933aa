"""Idempotent chunked writes.

Rows carry their chunk's id. The output is partitioned into folders that hold
many chunks each, since a folder per chunk would bury the file system in tiny
files. A write replaces the chunks it brings and keeps the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def write_chunks(df: DataFrame, path: str, folder_cols: list[str], chunk_cols: list[str]) -> DataFrame:
    """Write ``df`` below ``path`` and return the whole table as it is now.

    ``chunk_cols`` name a chunk within its folder. Only folders that ``df`` touches
    are written again, with their other chunks as they were.
    """
    spark = df.sparkSession
    try:
        stored = spark.read.schema(df.schema).parquet(path)
    except AnalysisException:  # nothing has been written yet
        stored = None
    if stored is not None:
        others = (stored.join(df.select(*folder_cols).distinct(), folder_cols, "left_semi")
                  .join(df.select(*folder_cols, *chunk_cols).distinct(), [*folder_cols, *chunk_cols], "left_anti"))
        df = df.unionByName(others.select(*df.columns)).checkpoint()
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folder_cols).parquet(path))
    return spark.read.schema(df.schema).parquet(path)
