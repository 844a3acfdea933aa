"""File versions in a landing directory: latest versions, diffs, duplicates.

A version is (path, mtime): the file's lines as of that modification time.
A file rewritten in place has several versions; a copy is another path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ["path", "mtime"]


def versions(lines: DataFrame) -> DataFrame:
    """One row per version with its line count."""
    return lines.groupBy(*VERSION).agg(F.count(F.lit(1)).cast("int").alias("lines"))


def latest_versions(lines: DataFrame) -> DataFrame:
    """Lines of each path's newest version only."""
    newest = lines.groupBy("path").agg(F.max("mtime").alias("mtime"))
    return lines.join(newest, VERSION, "left_semi")


def first_versions(lines: DataFrame) -> DataFrame:
    """Lines of each path's first version only (later rewrites ignored)."""
    oldest = lines.groupBy("path").agg(F.min("mtime").alias("mtime"))
    return lines.join(oldest, VERSION, "left_semi")


def version_diff(lines: DataFrame) -> DataFrame:
    """Lines of each rewritten version that differ from or extend the previous one."""
    vers = lines.select(*VERSION).distinct()
    prev = vers.withColumn("prev_mtime", F.lag("mtime").over(
        Window.partitionBy("path").orderBy("mtime")))
    newer = lines.join(prev.where(F.col("prev_mtime").isNotNull()), VERSION)
    old = lines.select("path", F.col("mtime").alias("prev_mtime"), "line_no",
                       F.col("value").alias("_old"))
    return (newer.join(old, ["path", "prev_mtime", "line_no"], "left")
                 .where(F.col("_old").isNull() | (F.col("_old") != F.col("value")))
                 .select("path", "mtime", "prev_mtime", "line_no", "value",
                         F.when(F.col("_old").isNull(), "added").otherwise("changed")
                         .alias("change")))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """A 128-bit order-sensitive fingerprint and line count per version.

    Each line hashes with its line number; XOR folds them, so the
    fingerprint is an aggregate and no version's lines are gathered.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.xxhash64(F.col("value"), F.col("line_no"), F.lit("tidepool"))
    return lines.groupBy(*VERSION).agg(
        F.bit_xor(h1).alias("fp1"), F.bit_xor(h2).alias("fp2"),
        F.count(F.lit(1)).cast("int").alias("lines"))


def duplicate_contents(lines: DataFrame) -> DataFrame:
    """Versions whose content equals a version under another path.

    Fingerprints propose groups; every member is then compared with its
    group's representative line by line (a join), so a hash collision can
    never report a false duplicate.
    """
    fps = content_fingerprints(lines)
    group = ["fp1", "fp2", "lines"]
    groups = (fps.groupBy(*group)
                 .agg(F.countDistinct("path").alias("_paths"),
                      F.min(F.struct("path", "mtime")).alias("_rep"))
                 .where(F.col("_paths") >= 2)
                 .select(*group, F.col("_rep.path").alias("group_path"),
                         F.col("_rep.mtime").alias("group_mtime")))
    members = fps.join(groups, group)
    mine = lines.join(members.select(*VERSION, "group_path", "group_mtime"), VERSION)
    rep = lines.select(F.col("path").alias("group_path"), F.col("mtime").alias("group_mtime"),
                       "line_no", F.col("value").alias("_rep_value"))
    mismatched = (mine.join(rep, ["group_path", "group_mtime", "line_no"], "left")
                      .where(F.col("_rep_value").isNull() | (F.col("_rep_value") != F.col("value")))
                      .select(*VERSION).distinct())
    confirmed = members.join(mismatched, VERSION, "left_anti")
    spans = (confirmed.groupBy("group_path", "group_mtime")
                      .agg(F.countDistinct("path").alias("_paths"))
                      .where(F.col("_paths") >= 2))
    return (confirmed.join(spans.select("group_path", "group_mtime"), ["group_path", "group_mtime"])
                     .select("path", "mtime", "lines", "group_path", "group_mtime"))


def side_list(side: DataFrame, max_bytes: int = 1 << 20) -> str:
    """The side file rendered as '[l1, l2, ...]', in line order.

    The side file is small by design (it is shipped whole to every task);
    its size is checked before it is read to the driver.
    """
    size = side.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("b")).first()
    if size["b"] + 2 * size["n"] > max_bytes:
        raise ValueError(f"side file too large to ship to every task: {size['b']} bytes")
    values = [r["value"] for r in side.orderBy("line_no").select("value").collect()]
    return "[" + ", ".join(values) + "]"


# The separator between the side list and the line: U+FF1A, a full-width colon.
ENRICH_SEPARATOR = "："


def enrich(lines: DataFrame, prefix: str) -> DataFrame:
    """Prefix every line with the side list and a full-width colon."""
    return lines.select("path", "mtime", "line_no",
                        F.concat(F.lit(prefix + ENRICH_SEPARATOR), F.col("value")).alias("enriched"))
