"""Mixing sources to target weights.

The corpus is a tree: domains hold languages, languages hold sources. A token
budget flows down it by weight. A child that cannot use its share, because its
documents run out after the allowed epochs, leaves the rest to its siblings;
only when all siblings are full does it pass to the parent's siblings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import read_table, stage, word_count
from tidepool.operators.ordering import BUCKET, scan

LEVELS = ["domain", "lang", "source"]
ROWS_PER_BUCKET = 4096


def _weight(level: str, weights: Mapping[str, Mapping[str, float]], flatten: float) -> Column:
    """The weight given for a name, or else its size to the power ``flatten``."""
    by_size = F.pow(F.col("tokens").cast("double"), F.lit(flatten))
    given = weights.get(level)
    if not given:
        return by_size
    table = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
    return F.coalesce(F.element_at(table, F.col(level)), F.lit(1.0))


def _nodes(leaves: DataFrame, depth: int, weights: Mapping[str, Mapping[str, float]],
           flatten: float, max_epochs: int) -> DataFrame:
    """The tree's nodes at one depth with their tokens, capacity and weight."""
    return (leaves.groupBy(*LEVELS[:depth]).agg(F.sum("tokens").alias("tokens"))
            .withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
            .withColumn("weight", F.greatest(_weight(LEVELS[depth - 1], weights, flatten), F.lit(1e-12))))


def whole_budget(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]],
                 flatten: float, max_epochs: int) -> float:
    """The smallest budget with which every leaf is drawn at least once.

    From the leaves up, a node needs the rate of its most demanding child; the
    others then get what that rate gives them.
    """
    needs = leaves.select(*LEVELS, F.col("tokens").cast("double").alias("need"))
    for depth in range(len(LEVELS), 0, -1):
        parent, path = LEVELS[:depth - 1], LEVELS[:depth]
        nodes = _nodes(leaves, depth, weights, flatten, max_epochs).join(needs, path)
        rate = F.max(F.col("need") / F.col("weight")).over(Window.partitionBy(*parent))
        given = F.greatest("need", F.least("capacity", rate * F.col("weight")))
        needs = nodes.withColumn("given", given).groupBy(*parent).agg(F.sum("given").alias("need"))
    return needs.first()[0] or 0.0


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]],
                 flatten: float, max_epochs: int) -> DataFrame:
    """(domain, lang, source, tokens, budget) for ``leaves`` with their tokens.

    At each node the children get ``min(capacity, rate * weight)``. With the
    children sorted by capacity / weight, the rate is the greatest of what the
    budget would give the rest once the children before them are full.
    """
    given = None
    for depth, level in enumerate(LEVELS, start=1):
        parent, path = LEVELS[:depth - 1], LEVELS[:depth]
        nodes = _nodes(leaves, depth, weights, flatten, max_epochs)
        nodes = nodes.join(given, parent) if parent else nodes.withColumn("budget", F.lit(float(budget)))
        siblings = Window.partitionBy(*parent)
        before = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(
            Window.unboundedPreceding, -1)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        waiting = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        nodes = nodes.withColumn("rate", left / F.greatest(waiting, F.col("weight")))
        share = F.max("rate").over(siblings) * F.col("weight")
        given = nodes.select(*path, "tokens", F.greatest(F.least("capacity", share), F.lit(0.0)).alias("budget"))
        if path != LEVELS:
            given = given.drop("tokens")
    return given


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]] | None = None,
                budget: float | None = None, max_epochs: int = 4, flatten: float = 0.85,
                seed: int = 1, domain: Column | None = None) -> DataFrame:
    """Draw documents so that sources reach their target weights.

    ``weights`` holds target weights by level ("domain", "lang", "source") and
    name; names missing there weigh 1, and a level without weights goes by
    tokens to the power ``flatten``, which lifts small sources. ``budget`` is the
    number of words to draw, as a multiple of the words in ``docs``; without it, as many
    as it takes to draw every document at least once. ``domain`` is a column over
    ``docs``; by default the letters that begin the source's name.

    Returns the drawn rows of ``docs`` with mix_domain, mix_epoch and mix_tokens
    (columns of ``docs`` with these names are replaced). A leaf takes its
    documents in a seeded order: whole epochs first, then the beginning of one
    more as far as its budget reaches. Null names form leaves of their own.
    Rows that repeat an id are taken together.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    names = {"domain": domain if domain is not None else F.regexp_extract(source, "^[^0-9]*", 0),
             "lang": F.coalesce(F.col("lang").cast("string"), F.lit("")), "source": source}
    kept = [c for c in docs.columns if c not in ("mix_domain", "mix_epoch", "mix_tokens")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "doc_id",
        *[F.coalesce(names[level], F.lit("")).alias(f"mix_{level}") for level in LEVELS],
        word_count(F.col("text")).alias("mix_tokens"))
    narrow = stage(rows.select("doc_id", *[F.col(f"mix_{level}").alias(level) for level in LEVELS],
                               F.col("mix_tokens").alias("tokens")), "sizes")
    leaves = stage(narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")), "leaves")
    total, count = leaves.agg(F.sum("tokens"), F.coalesce(F.sum("documents"), F.lit(0))).first()
    tree = weights or {}, flatten, max_epochs
    words = whole_budget(leaves, *tree) if budget is None else budget * (total or 0)
    shares = leaf_budgets(leaves, words, *tree)
    whole = F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + F.lit(1e-9))
    shares = stage(shares.select(
        *LEVELS, whole.alias("epochs"), (F.col("budget") - whole * F.col("tokens")).alias("rest")), "budgets")

    # Running sums along the order of the unfinished epoch. Ranges of hashes
    # spread a large leaf over many tasks.
    def place(epochs: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(epochs), F.col("doc_id"))

    bits = max(1, (count // ROWS_PER_BUCKET).bit_length())
    ordered = (narrow.join(shares, LEVELS).withColumn("place", place("epochs"))
               .withColumn(BUCKET, F.shiftright("place", 64 - bits)))
    reached = scan(ordered, "tokens", "sum", ["place"], "reached", keys=LEVELS)
    last = reached.filter("reached <= rest + 1e-6").groupBy(*LEVELS).agg(F.max("place").alias("last"))
    plan = stage(shares.join(last, LEVELS, "left").select(
        *[F.col(level).alias(f"mix_{level}") for level in LEVELS],
        F.col("epochs").alias("mix_epochs"), F.col("last").alias("mix_last")), "draw")

    begun = F.coalesce((place("mix_epochs") <= F.col("mix_last")).cast("long"), F.lit(0))
    return (rows.join(plan, [f"mix_{level}" for level in LEVELS])
            .withColumn("mix_times", F.col("mix_epochs") + begun).filter("mix_times > 0")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("mix_times"))))
            .select(*[F.col(f"row.`{c}`") for c in kept], "mix_domain", "mix_epoch", "mix_tokens"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` drawn anew so that small languages and sources weigh more.

    One row per drawn copy: doc_id, domain, lang, source, epoch, n_tokens.
    """
    drawn = mix_sources(read_table(spark, base, "documents"))
    return drawn.select("doc_id", F.col("mix_domain").alias("domain"), "lang", "source",
                        F.col("mix_epoch").alias("epoch"), F.col("mix_tokens").alias("n_tokens"))
