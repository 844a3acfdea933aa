"""Tables merged batch by batch, without a transactional table format.

Each batch is reduced to one small row per key, stored under the batch's id. The
table is one aggregate over these rows. Storing a batch again replaces its own
rows, so a retry never counts twice, and the work grows with the data alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_batches(rows: DataFrame, path: str, batch_col: str) -> DataFrame:
    """Store ``rows`` by their batch and return those of all batches stored so far."""
    (rows.hint("rebalance", batch_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
