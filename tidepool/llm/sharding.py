"""Shards of bounded size by extendible hashing.

The leading bits of a document's hash name its bucket. Buckets that fit the
byte limit are finished; only an oversized one is split on one more bit. When
the corpus grows, a few shards split and all others keep their files.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_table, stage

BITS = 63


def _hash_bits(id_col: str):
    # 32 bits come from the id alone, so a document stays in its shard between
    # runs. The other 31 come from the row and part rows that repeat one id.
    by_id = F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(0xFFFFFFFF))
    by_row = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(0x7FFFFFFF))
    return F.shiftleft(by_id, 31).bitwiseOR(by_row)


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, shard, n_bytes, shard_bytes, shard_docs.

    ``shard`` is the string of hash bits that its documents share ('' when all
    fit one shard). No shard exceeds ``max_bytes`` of UTF-8 text, unless a
    single document does; such a document has a shard of its own. A null text
    has no bytes. Other columns of ``docs`` are ignored.
    """
    left = stage(docs.select(F.col(id_col).alias("doc_id"),
                             F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                             _hash_bits(id_col).alias("bits")), "hashed")
    total = left.agg(F.sum("n_bytes")).first()[0] or 0
    # Above this depth even an average bucket would be too large.
    depth = max(0, math.ceil(math.log2(max(1, total / max_bytes))))
    done = []
    while True:
        placed = left.withColumn("prefix", F.shiftrightunsigned("bits", BITS - depth))
        sizes = placed.groupBy("prefix").agg(F.sum("n_bytes").alias("shard_bytes"),
                                             F.count(F.lit(1)).alias("shard_docs"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1) | F.lit(depth == BITS)
        sizes = stage(sizes.withColumn("fits", fits), "directory")
        name = F.lpad(F.bin("prefix"), depth, "0") if depth else F.lit("")
        done.append(placed.join(sizes.filter("fits"), "prefix").select(
            "doc_id", name.alias("shard"), "n_bytes", "shard_bytes", "shard_docs"))
        oversized = sizes.filter("NOT fits").select("prefix")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, done)
        left = stage(placed.join(oversized, "prefix", "left_semi").drop("prefix"), "oversized")
        depth += 1


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as one folder ``shard=<bits>`` per shard; ids must be unique.

    Every shard is bounded, so a single task can write it.
    """
    names = shards.select(F.col("doc_id").alias(id_col), F.concat(F.lit("b"), "shard").alias("shard"))
    (docs.drop("shard").join(names, id_col).repartition("shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shards of ``documents`` with at most 64 MiB of text each."""
    return assign_shards(read_table(spark, base, "documents"), max_bytes=64 << 20)
