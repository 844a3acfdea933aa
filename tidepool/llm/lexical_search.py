"""Exact ranked search for words by a ball tree over sparse document vectors.

A document's vector holds, for each term, the weight it adds to a score; a query's
holds how often it uses the term. The inner product is the score. Tasks put the
vectors of a run of documents into a tree of balls. No vector in a ball can score
more than its centre does plus the radius times the query's length, so the search
goes into the most promising ball first and stops at the first one whose bound lies
below the k best scores so far. Bounds are doubles with room for rounding; scores
are whole numbers.

Queries go in blocks of bounded size, and documents keep only the terms of a block.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import ascii_lower, read_table, stage
from tidepool.llm.words import Words, find_words, text_blocks
from tidepool.session import scratch_path

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII letters and digits, and all else beyond ASCII
ITEMS_PER_BLOCK, BYTES_PER_BLOCK = 1024, 1 << 20

_LEAF = 64  # documents
_TREE_CELLS = 1 << 22  # numbers in the centres of one tree
_TO_TERMS = np.arange(256, dtype=np.uint8)
_TO_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 32
_TO_TERMS[65:91] += 32


def find_terms(texts: pa.Array) -> Words:
    """Terms of each text, A-Z lower-cased; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return find_words(pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_TO_TERMS[data])]))


@dataclass
class Queries:
    """A block of queries over the terms that they use."""

    ids: list
    counts: np.ndarray  # queries x terms
    hashes: np.ndarray  # of the terms, sorted

    @classmethod
    def read(cls, ids: list, texts: list[str | None]) -> Queries:
        terms = [Counter(re.findall(TERM, text or "")) for text in texts]
        known = sorted(set().union(*terms))
        hashes = find_words(pa.array(known, pa.string())).hashes() if known else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        place = {known[t]: i for i, t in enumerate(order.tolist())}
        counts = np.zeros((len(ids), len(known)), np.int64)
        for row, found in zip(counts, terms, strict=True):
            for term, n in found.items():
                row[place[term]] = n
        return cls(ids, counts, hashes[order])


def _profiles(hashes: np.ndarray):
    """doc_id, number of terms, and the places and counts of those among ``hashes``."""
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_blocks(batch["text"]):
                part = batch.slice(*run)
                words = find_terms(part["text"])
                found = words.hashes()
                place = np.searchsorted(hashes, found)
                known = np.flatnonzero(hashes[np.minimum(place, len(hashes) - 1)] == found) if len(hashes) else place[:0]
                doc = np.searchsorted(words.bounds, known, side="right") - 1
                cell, count = np.unique(doc * len(hashes) + place[known], return_counts=True)
                ends = np.searchsorted(cell, np.arange(1, len(part) + 1) * len(hashes))
                terms = (cell % max(1, len(hashes))).astype("<i4")
                count = count.astype("<i4")
                bounds = pa.py_buffer(np.concatenate([[0], ends]).astype("<i8") * 4)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words.counts(), pa.int64())]
                    + [pa.Array.from_buffers(pa.large_binary(), len(part), [None, bounds, pa.py_buffer(c)]).cast(pa.binary())
                       for c in (terms, count)], ["doc_id", "n", "terms", "counts"])

    return profiles


def _document_frequencies(n_terms: int):
    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch["terms"]:
                held[np.frombuffer(terms.as_buffer(), "<i4")] += 1
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(held[place])], ["term", "df"])

    return frequencies


class BallTree:
    """Balls around sparse vectors of whole numbers, halved down to leaves.

    ``scale`` stretches each term for the geometry only: bounds hold for any
    positive values, and are closest when queries and vectors get like shares.
    """

    def __init__(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray):
        sizes = np.diff(rows)
        self.terms, self.values, self.scale = terms, values, scale
        self.order = np.arange(len(sizes))
        self.starts, self.sizes = rows[:-1], sizes
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.nodes: list[tuple] = []  # (left, right) or (documents, starts, terms, values)
        self._build(self.order)
        self.centres_array, self.radii_array = np.array(self.centres), np.array(self.radii)

    def _cells(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors' entries, and where each vector starts among them."""
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        return np.repeat(self.starts[docs] - ends + sizes, sizes) + np.arange(ends[-1]), ends - sizes

    def _build(self, docs: np.ndarray) -> int:
        cells, starts = self._cells(docs)
        terms = self.terms[cells]
        points = self.values[cells] / self.scale[terms]
        centre = np.bincount(terms, points, len(self.scale)) / len(docs)
        squares = np.add.reduceat(points * points, starts)
        norm = float(centre @ centre)
        away = squares - 2 * np.add.reduceat(points * centre[terms], starts) + norm
        slack = 1e-10 * (float(squares.max()) + norm)  # more than the sums above can be wrong
        node = len(self.nodes)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(0.0, float(away.max())) + slack))
        self.nodes.append((docs, starts, terms, self.values[cells]))
        if len(docs) > _LEAF:
            # Between the vector furthest from the centre and the one furthest from that.
            poles = []
            far = int(away.argmax())
            for _ in range(2):
                pole = np.zeros(len(self.scale))
                span = slice(starts[far], starts[far] + self.sizes[docs[far]])
                pole[terms[span]] = points[span]
                poles.append(squares - 2 * np.add.reduceat(points * pole[terms], starts))
                far = int(poles[0].argmax())
            side = np.argsort(poles[0] - poles[1], kind="stable")
            half = len(docs) // 2
            self.nodes[node] = (self._build(docs[side[:half]]), self._build(docs[side[half:]]))
        return node

    def search(self, queries: np.ndarray, found: list[Best], doc_ids: np.ndarray) -> None:
        """Offer each query's best documents to its list in ``found``."""
        stretched = queries * self.scale
        bounds = stretched @ self.centres_array.T + np.linalg.norm(stretched, axis=1)[:, None] * self.radii_array
        bounds = bounds * (1 + 1e-9) + 1
        for query, bound, best in zip(queries, bounds.tolist(), found, strict=True):
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= best.least:
                node = self.nodes[heapq.heappop(heap)[1]]
                if len(node) == 2:
                    for child in node:
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                docs, starts, terms, values = node
                scores = np.add.reduceat(query[terms] * values, starts)
                good = scores >= best.least
                if good.any():
                    best.offer(scores[good], doc_ids[docs[good]])


class Best:
    """The ``k`` highest scores above 0 of a query, equal ones by smaller document id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        top = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[top], docs[top]
        if len(top) == self.k:
            self.least = int(self.scores[-1])


def _search(queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """Each task's ``k`` best documents per query."""
    scale = np.sqrt(np.maximum(weights, 1).astype(float))
    docs_per_tree = _LEAF * max(1, _TREE_CELLS // (2 * max(1, len(weights))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(k) for _ in queries.ids]
        for batch in batches:
            for run in text_blocks(batch["terms"], max_rows=min(8192, docs_per_tree)):
                part = batch.slice(*run)
                terms, tf = (np.frombuffer(b"".join(part[c].to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
                sizes = np.array([len(t.as_buffer()) // 4 for t in part["terms"]])
                length = 75 + 25 * part["n"].to_numpy() * n_docs // n_terms
                values = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, sizes)))
                if len(terms):
                    tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), terms, values, scale)
                    tree.search(queries.counts, found, part["doc_id"].to_numpy())
        for i, best in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i] * len(best.docs), pa.int32()), pa.array(best.docs), pa.array(best.scores)],
                ["item", "doc_id", "score"])

    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item's words best: item_id, rank, doc_id, score.

    A term weighs the more the fewer documents hold it, and counts less in long
    documents. Only scores above 0 are returned, equal ones by smaller doc_id. Items
    without terms find nothing; repeated items are answered each time. Repeated rows of
    ``docs`` are ranked each; rows without an id are left out of all counts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    asked = stage(items.select(F.col(item_col).alias("item_id"), ascii_lower(F.col(item_text_col)).alias("text"))
                  .withColumn("row", F.monotonically_increasing_id()), "items")
    n_items, n_bytes = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-n_items // ITEMS_PER_BLOCK), -(-n_bytes // BYTES_PER_BLOCK))
    output = scratch_path(spark, "ranked")
    for block in range(blocks):
        chosen = asked.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("item_id", "text").toArrow()
        queries = Queries.read(chosen["item_id"].to_pylist(), chosen["text"].to_pylist())
        profiles = stage(texts.mapInArrow(_profiles(queries.hashes), "doc_id long, n long, terms binary, counts binary")
                         .filter("n > 0"), "terms")
        n_docs, n_terms = profiles.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(len(queries.hashes), np.int64)
        held = (profiles.mapInArrow(_document_frequencies(len(frequency)), "term int, df long")
                .groupBy("term").agg(F.sum("df").alias("df")).toArrow())
        frequency[held["term"].to_numpy()] = held["df"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
        best = (profiles.filter(F.octet_length("terms") > 0)
                .mapInArrow(_search(queries, weights, n_docs, n_terms, k), "item int, doc_id long, score long"))
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(chosen)), pa.int32()), "item_id": chosen["item_id"]}))
        (best.withColumn("rank", rank).filter(F.col("rank") <= k).join(names, "item")
         .select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(output))
    return spark.read.parquet(output)


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 ``documents`` that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
