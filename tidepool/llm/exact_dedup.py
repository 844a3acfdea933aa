"""Exact de-duplication that splits off the heavy hitters.

A text copied into a third of all documents would send a third of all rows to
one task. A frequent-items sketch (Misra-Gries counters: bounded memory, one
pass, merged between tasks) therefore names the digests that may be frequent.
An exact count verifies them, and the few winners are broadcast, so their rows
are decided where they are read. Only the other digests are shuffled, and no
group among them is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import SPACE_RUN, read_table, stage


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_sha256) of each text with every run of white space as one space."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE_RUN, " ")
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))


def frequent_digests(rows: DataFrame, tracked: int, min_copies: int) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the digests with at least ``min_copies`` rows.

    The sketch finds every digest that holds more than about 1 in ``tracked``
    rows; at most ``tracked // 10`` of them come back.
    """
    top = rows.agg(F.expr(f"approx_top_k(text_sha256, {tracked // 10}, {tracked})").alias("top"))
    named = top.select(F.explode("top.item").alias("text_sha256"))
    return (rows.join(F.broadcast(named), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .filter(F.col("group_size") >= min_copies))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tracked: int = 10_000, min_copies: int = 100) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal
    when they are identical after each run of white space is made one space; a
    null text counts as empty. The smallest id stays; rows without an id come
    last, and of rows repeated with one id a single one stays. Other columns of
    ``docs`` are ignored.
    """
    rows = stage(digests(docs, id_col, text_col), "digests")
    frequent = F.broadcast(stage(frequent_digests(rows, tracked, min_copies), "frequent-digests"))

    hot = rows.join(frequent, "text_sha256")
    is_first = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    by_digest = Window.partitionBy("text_sha256")
    firsts = hot.filter(is_first).withColumn(
        "kept", F.row_number().over(by_digest.orderBy("doc_id")) == 1)
    copies = hot.filter(~is_first).withColumn("kept", F.lit(False))

    in_order = by_digest.orderBy(F.col("doc_id").asc_nulls_last())
    rest = (rows.join(frequent, "text_sha256", "left_anti")
            .withColumn("keep_id", F.first("doc_id").over(in_order))
            .withColumn("kept", F.row_number().over(in_order) == 1)
            .withColumn("group_size", F.count(F.lit(1)).over(by_digest)))
    return (rest.unionByName(firsts).unionByName(copies)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts in ``documents``."""
    return exact_duplicates(read_table(spark, base, "documents"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
