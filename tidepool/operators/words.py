"""Word counts over text lines: tokens, totals, rolling and doubling counts.

A line's tokens are its lower-cased runs of ASCII letters, digits and
underscore (see ``tidepool.functions.text``). Rolling counts need every
word's occurrences in line order; a frequent word is spread over ranges of
lines so no task receives all of its tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import WORD_SEPARATOR, word_tokens
from tidepool.operators.ordering import BUCKET, running_count


def tokenize(lines: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """One row per token: path, mtime, line_no, pos (0-based), word."""
    return lines.select("path", "mtime", "line_no",
                        F.posexplode(word_tokens("value", separator)).alias("pos", "word"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Tokens per word (hash aggregate with map-side combining)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def line_word_counts(lines: DataFrame, separator: str = WORD_SEPARATOR) -> DataFrame:
    """Word totals straight from lines, without keeping token positions."""
    return (lines.select(F.explode(word_tokens("value", separator)).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def rolling_counts(lines: DataFrame, line_order: Sequence[str] = ("path", "mtime", "line_no")) -> DataFrame:
    """Tokens with n: the word's occurrence number in the order of the lines, then ``pos``.

    Lines are dealt into ranges of that order, and each range is a bucket, so a
    word has one carried count per range however many files hold it.
    """
    placed = (lines.select("path", "mtime", "line_no", "value").repartitionByRange(*line_order)
              .withColumn(BUCKET, F.spark_partition_id()).checkpoint())
    tokens = placed.select("path", "mtime", "line_no", BUCKET, F.posexplode(word_tokens("value")).alias("pos", "word"))
    return running_count(tokens, [*line_order, "pos"], "n", keys=["word"]).drop(BUCKET)


def doubling_value(n: str) -> F.Column:
    """2^(n-1) as a 32-bit signed integer, as a self-adding reducer yields it.

    1, 2, 4, ..., 1073741824, then -2147483648 at n = 32 and 0 after that
    (a 32-bit shift by 32 would wrap to 1, hence the explicit cases).
    """
    shifted = F.expr(f"shiftleft(1, cast(`{n}` - 1 as int))")
    n = F.col(n)
    return (F.when(n <= 31, shifted)
             .when(n == 32, F.lit(-2147483648))
             .otherwise(F.lit(0))).cast("int")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words, ties by word in code point order.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k
    rows per partition; ranks are numbered on those k rows only.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def heavy_hitters(tokens: DataFrame, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all tokens, with their counts.

    Counts are exact, from a hash aggregate that spills under memory
    pressure; the threshold is one scalar aggregate of the counts.
    """
    counts = word_counts(tokens)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(share * total)).select(
        "word", F.col("n").alias("n_est"))


def approx_distinct(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++)."""
    return tokens.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))
