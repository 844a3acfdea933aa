"""Removal of lines that many documents share, with levelled sorted runs.

The lines seen so far are kept as runs: tables of line hashes, bucketed and
sorted by hash. A new batch of documents is merged against the runs and adds a
run of its own. When a level has collected enough runs, they are compacted
into one run of the next level, so a batch never meets more than a few runs
and old hashes are rarely rewritten.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import SPACE, ascii_lower, read_table, stage
from tidepool.session import scratch_path


def line_key(line: Column) -> Column:
    """What makes two lines equal: no white space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACE)))


class LineRuns:
    """Levelled sorted runs of (line, docs, last_id).

    ``docs`` counts the documents that hold the line, ``last_id`` is the
    largest of their ids. Batches must come with falling ids, none of them in
    two batches.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex[:12]}"
        (rows.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", scratch_path(self.spark, name)).saveAsTable(name))
        return self.spark.table(name)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
            F.sum("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def add(self, batch: DataFrame) -> None:
        """Add the lines of a batch, given as distinct rows (line, doc_id).

        A line that a run already knows from ``min_docs`` documents is settled:
        further documents change neither its verdict nor its largest id. The
        anti join drops such lines, so common lines are not written again.
        """
        new = batch.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_id"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run.filter(F.col("docs") >= self.min_docs), "line", "left_anti")
        self.levels[0].append(self._write(new))
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._merged(level)))
                self.levels[depth] = []

    def repeated(self) -> DataFrame:
        """(line, last_id) of the lines that at least ``min_docs`` documents hold."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("docs") >= self.min_docs).select("line", "last_id")


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines that several documents share from all but the last of them.

    A line counts when its key (see ``line_key``) has at least ``min_length``
    code points and occurs in at least ``min_docs`` documents. It stays in the
    document with the largest id and leaves all others; what stays is joined by
    newlines again. The documents are taken in ``batches`` ranges of ids.

    Returns the columns of ``docs`` with the new text, and n_lines and
    n_dropped, which replace columns of these names. A null text is one empty
    line. Rows that repeat an id count as one document; a row without an id
    counts as a document older than all others.
    """
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    number = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(1 << 63)))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = docs.select(number.alias("doc_id"), F.xxhash64(text).alias("version"),
                        F.posexplode(F.split(text, "\n")).alias("at", "value"))
    lines = stage(lines.withColumn("key", line_key(F.col("value")))
                  .filter(F.length("key") >= min_length)
                  .select("doc_id", "version", "at", F.unhex(F.md5("key")).alias("line")), "lines")

    runs = LineRuns(docs.sparkSession, min_docs)
    cuts = lines.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in reversed(list(zip(edges, edges[1:], strict=False))):
        inside = F.lit(True)
        if low is not None:
            inside &= F.col("doc_id") >= low
        if high is not None:
            inside &= F.col("doc_id") < high
        runs.add(lines.filter(inside).select("line", "doc_id").distinct())

    # Written first, so that adaptive execution can split a line that very many documents hold.
    repeated = stage(runs.repeated(), "repeated-lines")
    dropped = (lines.join(repeated, "line").filter("doc_id < last_id")
               .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    joined = docs.select(
        *[F.struct(F.col(f"`{c}`")).alias(f"own{i}") for i, c in enumerate(kept)],
        number.alias("doc_id"), F.xxhash64(text).alias("version"), F.split(text, "\n").alias("lines"),
    ).join(dropped, ["doc_id", "version"], "left")
    # The pieces between dropped lines; each line is copied once.
    pieces = F.expr("""
        flatten(transform(sequence(0, size(dropped)), i -> slice(
            lines,
            if(i = 0, 0, dropped[i - 1] + 1) + 1,
            if(i = size(dropped), size(lines), dropped[i]) - if(i = 0, 0, dropped[i - 1] + 1))))""")
    cleaned = F.array_join(F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(pieces), "\n")
    return joined.select(
        *[(cleaned if c == text_col else F.col(f"own{i}").getField(c)).alias(c) for i, c in enumerate(kept)],
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per row of ``documents``: its lines, how many were dropped, and the digest of the rest."""
    cleaned = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS value,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents),
keyed AS (
  SELECT *, translate(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
repeated AS (
  SELECT key, max(doc_id) AS last_id FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (SELECT k.*, r.last_id IS NOT NULL AND k.doc_id < r.last_id AS dropped
           FROM keyed k LEFT JOIN repeated r USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(value, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
