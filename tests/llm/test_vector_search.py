"""Top inner products against scores of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score string, query string"


def _plain(rows, asks, k):
    usable = {(i, tuple(math.floor(x * 256) for x in v)) for i, v, *_ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in usable:
        if asks(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in usable if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 2, 3])
def test_equals_all_pairs(spark, parts):
    # Made up: many equal vectors, ties, negative scores, unusable rows, one repeated row.
    values = [-1.0, -0.5, 0.25, 0.75]
    rows = [(i, [values[(i * p) % 4] for p in (1, 3, 5, 7, 11)], "x", "y") for i in range(300)]
    rows += [(300 + i, [0.5] * 5, "x", "y") for i in range(200)] + [rows[10]]
    rows += [(600, None, "", ""), (601, [], "", ""), (602, [None] * 5, "", ""), (603, [math.nan] + [0.0] * 4, "", ""),
             (604, [math.inf] + [0.0] * 4, "", ""), (None, [0.5] * 5, "", "")]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA).repartition(4),
                                             F.col("vec_id") % 20 == 0, k=5, parts=parts)
    assert sorted(map(tuple, found.collect())) == _plain(rows, lambda i: i % 20 == 0, 5)


def test_real_vectors_in_several_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 4)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    found = vector_search.nearest_vectors(spark, sf001)
    assert sorted(map(tuple, found.collect())) == _plain(rows, lambda i: i % 50 == 0, 5)


def test_fewer_vectors_than_asked_for(spark):
    for rows in ([], [(0, None, "", "")], [(0, [1.0], "", "")], [(0, [1.0], "", ""), (1, [-2.0], "", ""), (50, [0.0], "", "")]):
        found = vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
        assert sorted(map(tuple, found.collect())) == _plain(rows, lambda i: i % 50 == 0, 5)


def test_large_components_stay_exact(spark):
    rows = [(i, [1e6 * i + 0.5, 3e5, -7.0], "", "") for i in range(12)]
    found = vector_search.top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 4, k=11)
    assert sorted(map(tuple, found.collect())) == _plain(
        [(r.vec_id, r.embedding) for r in spark.createDataFrame(rows, SCHEMA).collect()], lambda i: i == 4, 11)


def test_an_id_with_two_vectors_asks_with_both(spark):
    usable = [(0, [1.0, 0.0]), (0, [0.0, 2.0]), (1, [0.5, 0.75]), (2, [-1.0, 1.0]), (3, [3.0, -4.0]), (3, [0.25, 0.125])]
    found = vector_search.top_inner_products(spark.createDataFrame([(*r, "", "") for r in usable], SCHEMA), F.col("vec_id") == 0, k=3)
    scores = {(-sum(int(x * 256) * int(y * 256) for x, y in zip(a, b, strict=True)), i) for q, a in usable if not q for i, b in usable if i}
    assert sorted(map(tuple, found.collect())) == [(0, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:3], 1)]


def test_tasks_pass_on_only_vectors_that_reach_the_score():
    rng = np.random.default_rng(3)
    queries, vectors = rng.integers(-9, 10, (7, 6)), rng.integers(-9, 10, (500, 6))
    scores = queries @ vectors.T
    floor = np.sort(scores, axis=1)[:, -4]
    rows = pa.RecordBatch.from_pydict({"vector": range(500), "first_id": range(1000, 1500), "v": vectors.tolist()})
    found = [r for batch in vector_search._reaching(queries, 2, floor)(iter([rows])) for r in batch.to_pylist()]
    assert sorted((r["query"], r["vector"], r["first_id"], r["score"]) for r in found) == [
        (q, v, 1000 + v, scores[q, v]) for q in range(7) for v in range(500) if scores[q, v] >= floor[q]]
