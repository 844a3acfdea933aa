"""Quality rules: per-document counts and the lines a host repeats everywhere.

Menus, notices and footers stand in many documents of one host. Normalised
lines are hashed and counted per host, once for each distinct document; the
lines above the limits are taken out, and a document is rejected when little
of it is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.common import SPACE, read_table, stage
from tidepool.llm.words import find_words, text_blocks, windows

SYMBOLS = "#*$%&|<>"
WINDOW = 8


_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts over the words of each text.

    n_repeat_words are those within a run of 8 words that the text repeats.
    """
    words = find_words(texts)

    def inside(counted: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(counted, dtype=np.int64)])
        per_word = np.concatenate([[0], np.cumsum(sums[words.ends] - sums[words.starts])])
        return per_word[words.bounds[1:]] - per_word[words.bounds[:-1]]

    runs, first = windows(words.hashes(), words.bounds, WINDOW)
    text = np.searchsorted(words.bounds, first, side="right") - 1
    order = np.lexsort((runs, text))
    same = (runs[order[1:]] == runs[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    repeated = np.zeros(len(runs), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words.starts) + WINDOW + 1, dtype=np.int64)
    np.add.at(edges, first[repeated], 1)
    np.add.at(edges, first[repeated] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:len(words.starts)] > 0)])
    return {"n_words": words.counts(), "word_chars": inside(words.data & 0xC0 != 0x80),
            "n_symbols": inside(_IS_SYMBOL[words.data]),
            "n_repeat_words": covered[words.bounds[1:]] - covered[words.bounds[:-1]]}


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")]))
def _word_counts(texts: pa.Array) -> pa.Array:
    counts = [word_counts(texts.slice(*run)) for run in text_blocks(texts)] or [word_counts(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([c[name] for c in counts]), pa.int64()) for name in counts[0]], list(counts[0]))


def repeated_host_lines(lines: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """(host, line) of the lines above both limits in their host.

    ``lines`` has host, line and content. Documents with the same content are
    copies and count once, so they do not make each other's text look like a notice.
    """
    per_line = (lines.groupBy("host", "line", "content").agg(F.lit(1).alias("one"))
                .groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")))
    hosts = (lines.groupBy("host", "content").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count(F.lit(1)).alias("all_documents")))
    return (per_line.filter(F.col("documents") >= min_documents).join(hosts, "host")
            .filter(F.col("documents") >= min_share * F.col("all_documents")).select("host", "line"))


def _host_lines(docs: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """Where each text holds lines of its host: doc_id, version, positions and their words.

    ``docs`` has doc_id, text, version and host. Repeated rows give one row.
    """
    normal = F.transform(F.split(F.lower("text"), "\n"), lambda x: F.btrim(x, F.lit(SPACE)))
    keyed = docs.select("doc_id", "version", "host", normal.alias("lines"))
    content = F.xxhash64(F.filter("lines", lambda x: x != ""))
    lines = stage(keyed.select("doc_id", "version", "host", content.alias("content"), F.posexplode("lines").alias("at", "value"))
                  .filter("value != ''")
                  .select("doc_id", "version", "host", "content", "at", F.xxhash64("value").alias("line"),
                          F.regexp_count("value", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")), "host-lines")
    return (lines.join(repeated_host_lines(lines, min_documents, min_share), ["host", "line"])
            .groupBy("doc_id", "version", "at").agg(F.max("words").alias("words"))
            .groupBy("doc_id", "version").agg(F.collect_list("at").alias("host_lines"), F.sum("words").alias("host_words")))


def _with_versions(docs: DataFrame, host_col: str, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"),
                       F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["version"] == right["version"])


def without_host_lines(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
                       min_documents: int = 10, min_share: float = 0.002) -> DataFrame:
    """doc_id and text of every row, without the lines that its host repeats everywhere."""
    own = _with_versions(docs, host_col, id_col, text_col)
    found = _host_lines(own, min_documents, min_share)
    left = F.filter(F.split("text", "\n"), lambda _, at: ~F.coalesce(F.array_contains("host_lines", at), F.lit(False)))
    return own.join(found, _same_text(own, found), "left").select(own["doc_id"], F.array_join(left, "\n").alias("text"))


def quality_verdicts(docs: DataFrame, host_col: str = "source", id_col: str = "doc_id",
                     text_col: str = "text", min_documents: int = 10, min_share: float = 0.002,
                     min_left: float = 0.3) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and n_host_words, the words in lines that at least
    ``min_documents`` and a share ``min_share`` of the host's documents hold. A
    document fails the base rules with fewer than 20 words or with over 30 % of
    them in repeated runs of 8 words. It is rejected as depleted when less than
    ``min_left`` of its words remain without its host's lines.

    A null text has no words. Documents without a host form a host of their own.
    Other columns of ``docs`` are ignored.
    """
    own = _with_versions(docs, host_col, id_col, text_col)
    with_word = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    counts = stage(own.withColumn("lines", with_word).select(
        "doc_id", "version", _word_counts("text").alias("words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "version", "words.*", "n_dup_lines"), "counts")

    taken = _host_lines(own, min_documents, min_share)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    host_words = F.least(F.coalesce("host_words", F.lit(0)), F.col("n_words"))
    rich = F.col("n_words") - host_words >= min_left * F.col("n_words")
    return (counts.join(taken, _same_text(counts, taken), "left")
            .select(counts["doc_id"], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & rich).alias("kept"),
                    host_words.alias("n_host_words")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdicts of ``documents``, with the source as host."""
    return quality_verdicts(read_table(spark, base, "documents"))
