"""Jobs over lines of files in a landing directory: words, versions, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import files as FL
from tidepool.operators import words as WD
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "file_lines")


# Tokens in DuckDB: Unicode lower case, split on non-word runs. DuckDB lower-cases with the
# simple mapping; the full mapping turns U+0130 into 'i' and a combining dot (U+0307).
_TOKENS_SQL = """
SELECT path, mtime AT TIME ZONE 'UTC' AS mtime, line_no, CAST(t.pos - 1 AS INTEGER) AS pos, t.word
FROM (SELECT *, list_filter(regexp_split_to_array(lower(replace(value, chr(304), 'i' || chr(775))),
                                                  '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
      FROM file_lines) f,
     LATERAL (SELECT unnest(ws) AS word, generate_subscripts(ws, 1) AS pos) t
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every landing line split into lower-case word tokens with positions."""
    return WD.tokenize(_lines(spark, base))


WORD_TOTALS_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word"


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in all landing lines."""
    return WD.line_word_counts(_lines(spark, base))


ROLLING_WORD_COUNTS_SQL = f"""
SELECT path, mtime, line_no, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY path, mtime, line_no, pos) AS n
FROM ({_TOKENS_SQL})
"""


def rolling_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """A word's updated count at every occurrence, in line order."""
    return WD.rolling_counts(_lines(spark, base)).select(
        "path", "mtime", "line_no", "pos", "word", "n")


DOUBLING_WORD_COUNT_SQL = f"""
SELECT path, mtime, line_no, pos, word, n,
       CAST(CASE WHEN n <= 31 THEN 1::BIGINT << (n - 1) WHEN n = 32 THEN -2147483648 ELSE 0 END
            AS INTEGER) AS value
FROM ({ROLLING_WORD_COUNTS_SQL})
"""


def doubling_word_count(spark: SparkSession, base: str, output: str | None = None,
                        show: bool = False) -> DataFrame:
    """Each token's value under a self-adding reducer: 2^(n-1), wrapping at 32 bits."""
    counted = WD.rolling_counts(_lines(spark, base))
    result = counted.select("path", "mtime", "line_no", "pos", "word", "n",
                            WD.doubling_value("n").alias("value"))
    if output:
        result.write.mode("overwrite").parquet(output)
        result = spark.read.parquet(output)
    if show:
        from tidepool.sinks.console import print_column

        print_column(result.select(F.format_string("(%s,%d)", "word", "value").alias("line")),
                     "line")
    return result


LATEST_VERSION_WORD_TOTALS_SQL = f"""
SELECT word, count(*) AS n FROM ({_TOKENS_SQL.replace('FROM file_lines', '''FROM file_lines
  WHERE (path, mtime) IN (SELECT (path, max(mtime)) FROM file_lines GROUP BY path)''')})
GROUP BY word
"""


def latest_version_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word totals over each path's newest version only."""
    return WD.line_word_counts(FL.latest_versions(_lines(spark, base)))


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_TOTALS_SQL}) ORDER BY n DESC, word LIMIT 100
"""


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The most frequent words, ranked, ties by word."""
    return WD.top_words(WD.line_word_counts(_lines(spark, base)), k)


def heavy_hitter_words(spark: SparkSession, base: str, share: float = 0.001) -> DataFrame:
    """Words that make up at least 0.1% of all tokens."""
    return WD.heavy_hitters(
        _lines(spark, base).select(F.explode(WD.word_tokens("value")).alias("word")), share)


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, 0.5% standard error)."""
    return WD.approx_distinct(
        _lines(spark, base).select(F.explode(WD.word_tokens("value")).alias("word")))


FILE_VERSION_DIFF_SQL = """
WITH v AS (SELECT DISTINCT path, mtime FROM file_lines),
p AS (SELECT path, mtime, lag(mtime) OVER (PARTITION BY path ORDER BY mtime) AS prev_mtime FROM v)
SELECT n.path, n.mtime AT TIME ZONE 'UTC' AS mtime, p.prev_mtime AT TIME ZONE 'UTC' AS prev_mtime,
       n.line_no, n.value, CASE WHEN o.value IS NULL THEN 'added' ELSE 'changed' END AS change
FROM file_lines n JOIN p ON n.path = p.path AND n.mtime = p.mtime AND p.prev_mtime IS NOT NULL
LEFT JOIN file_lines o ON o.path = n.path AND o.mtime = p.prev_mtime AND o.line_no = n.line_no
WHERE o.value IS NULL OR o.value <> n.value
"""


def file_version_diff(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each rewritten version that differ from or extend the previous one."""
    return FL.version_diff(_lines(spark, base))


DUPLICATE_FILE_CONTENTS_SQL = """
WITH c AS (SELECT path, mtime, count(*) AS lines,
                  string_agg(value, chr(10) ORDER BY line_no) AS content,
                  list(value ORDER BY line_no) AS vals
           FROM file_lines GROUP BY path, mtime),
g AS (SELECT vals, lines, arg_min((path, mtime), (path, mtime)) AS rep
      FROM c GROUP BY vals, lines HAVING count(DISTINCT path) >= 2)
SELECT c.path, c.mtime AT TIME ZONE 'UTC' AS mtime, CAST(c.lines AS INTEGER) AS lines,
       g.rep[1] AS group_path, g.rep[2] AT TIME ZONE 'UTC' AS group_mtime
FROM c JOIN g USING (vals, lines)
"""


def duplicate_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """File versions with identical contents under different paths."""
    return FL.duplicate_contents(_lines(spark, base))


SIDE_FILE_ENRICH_SQL = """
SELECT path, mtime AT TIME ZONE 'UTC' AS mtime, line_no,
       '[' || coalesce((SELECT string_agg(value, ', ' ORDER BY line_no) FROM side_lines), '')
           || ']' || '：' || value AS enriched
FROM file_lines
"""


def side_file_enrich(spark: SparkSession, base: str, output: str | None = None,
                     show: bool = False, max_side_bytes: int = 1 << 20) -> DataFrame:
    """Every landing line prefixed with the whole side file: '[l1, l2, ...]：line'.

    The side file is read once, checked to hold at most ``max_side_bytes``, and
    shipped to every task inside the plan.
    """
    prefix = FL.side_list(read_table(spark, base, "side_lines"), max_side_bytes)
    result = FL.enrich(_lines(spark, base), prefix)
    if output:
        result.write.mode("overwrite").parquet(output)
        result = spark.read.parquet(output)
    if show:
        from tidepool.sinks.console import print_column

        print_column(result, "enriched")
    return result


NEW_FILE_LINES_SQL = """
SELECT path, mtime AT TIME ZONE 'UTC' AS mtime, line_no, value FROM file_lines
WHERE (path, mtime) IN (SELECT (path, min(mtime)) FROM file_lines GROUP BY path)
"""


def new_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of each path's first version; later rewrites of a path are ignored."""
    return FL.first_versions(_lines(spark, base))


def word_total_merge(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Word totals merged day by day (UTC day of mtime) into a totals table.

    A day that runs again replaces its own counts.
    """
    from tidepool.sinks.upsert import store_batches

    words = _lines(spark, base).select(F.to_date("mtime").alias("day"), F.explode(WD.word_tokens("value")).alias("word"))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    stored = store_batches(counts, table or scratch_path(spark, "word-totals"), "day")
    return stored.groupBy("word").agg(F.sum("n").alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


CHANGED_FILE_REINGEST_SQL = """
WITH l AS (SELECT DISTINCT path, mtime FROM file_lines WHERE mtime < TIMESTAMPTZ '2026-03-05 00:00:00+00')
SELECT f.path, f.mtime AT TIME ZONE 'UTC' AS mtime, f.line_no, f.value,
       EXISTS (SELECT 1 FROM l WHERE l.path = f.path AND l.mtime < f.mtime) AS reingest
FROM file_lines f WHERE f.mtime >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
"""


def changed_file_reingest(spark: SparkSession, base: str, cutoff: str = "2026-03-05 00:00:00",
                          ledger: str | None = None) -> DataFrame:
    """Re-reads in full every file version changed since the last ingest.

    The ledger is seeded with the versions before ``cutoff`` (already
    ingested); versions not in it are delivered whole and then recorded.
    """
    from tidepool.operators.ingest import read_ledger, record_versions, unseen_versions

    lines = _lines(spark, base)
    ledger_path = ledger or scratch_path(spark, "ingest-ledger")
    before = F.col("mtime") < F.to_timestamp(F.lit(cutoff))
    record_versions(lines.where(before), ledger_path)
    delivered = unseen_versions(lines, read_ledger(spark, ledger_path))
    out = scratch_path(spark, "reingest")
    delivered.write.mode("overwrite").parquet(out)
    record_versions(spark.read.parquet(out), ledger_path)
    return spark.read.parquet(out)


LANDING_DIRECTORY_LINES_SQL = """
SELECT path, mtime AT TIME ZONE 'UTC' AS mtime, line_no, value FROM file_lines
"""


def landing_directory_lines(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Every line of each new or modified file version, modified files re-read in full.

    One scan of the landing listing against an empty ledger: every version
    is new, so the result holds every line of every version. The watching
    job (``tidepool.jobs landing-lines``) repeats such scans over a real
    directory.
    """
    from tidepool.operators.ingest import read_ledger, record_versions, unseen_versions

    ledger_path = ledger or scratch_path(spark, "landing-ledger")
    delivered = unseen_versions(_lines(spark, base), read_ledger(spark, ledger_path))
    out = scratch_path(spark, "landing-lines")
    delivered.drop("reingest").write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    record_versions(result, ledger_path)
    return result
