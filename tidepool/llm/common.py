"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import scratch_path

# ASCII white space: the only characters that separate words.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


# Python tasks get texts in portions of this size. Spark's default allows 10,000 rows
# at a time, of any length, which both the JVM and the worker would hold several times over.
ARROW_BYTES = 4 << 20


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the corpus; also limits the size of the session's Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    return spark.read.parquet(f"{base}/{name}.parquet")


# Rows in a row group of tables whose rows hold megabytes each.
LARGE_ROWS = 4


def stage(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage, so a lost executor costs its running tasks only, and
    lets several later steps read the rows without computing them again.

    Parquet first looks at the size of a row group after 100 rows, and readers
    hold a whole row group at once. With ``large_rows`` groups have few rows, so
    that neither side needs more memory when a task has more rows.
    """
    path = scratch_path(df.sparkSession, name)
    limit = {"parquet.block.row.count.limit": LARGE_ROWS} if large_rows else {}
    df.write.options(**limit).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
