"""Printing from the tasks that hold the rows, as a print sink does.

Nothing is collected: each task prints its own rows to its stdout, so the
output lands in the executors' logs, like a dataflow print operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def print_column(df: DataFrame, column: str) -> None:
    """Print one text column of every row, from the tasks."""
    def _emit(rows):
        for row in rows:
            print(row[column], flush=False)

    df.select(column).foreachPartition(_emit)
