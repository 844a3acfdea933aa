"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidepool.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, terms string, item string", "item_id long, text string, rank string"


def _terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _plain(docs, items, k=20):
    held = [(i, len(t), Counter(t)) for i, text in docs if i is not None and (t := _terms(text))]
    total = sum(n for _, n, _ in held)
    df = Counter(t for *_, counts in held for t in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, n, counts in held:
            m = 75 + 25 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_plain_scores(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Éa", "中文", "It's", "x_y", "UPPER"]
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.randint(1, 60))) for _ in range(700)]
    texts += [None, "", "?! -", "w1 " * 5000, *["same words here w3"] * 300]
    docs = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, "w1")]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(30)]
    items += [(30, None), (31, "nowhere"), (32, "same words HERE here"), (33, "UPPER upper it s x y 中文 éa Éa")]
    tables = (spark.createDataFrame([(*r, "x", "y") for r in docs], DOCS).repartition(3),
              spark.createDataFrame([(*r, "x") for r in items], ITEMS))
    expected = _plain(docs, items)
    assert sorted(map(tuple, lexical_search.rank_documents(*tables).collect())) == expected
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", 10)
    assert sorted(map(tuple, lexical_search.rank_documents(*tables).collect())) == expected


def test_real_texts(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, sf001).collect())) == _plain(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    assert len(lexical_search.rank_documents(docs, items).collect()) == 1


def test_tree_skips_far_documents():
    """Documents lie in groups; a search for one group must not score all others."""
    n, groups = 2048, 32
    terms = np.repeat(np.arange(n) % groups, 1)
    tree = lexical_search.BallTree(np.arange(n + 1), terms, np.full(n, 1000), np.ones(groups))
    best = lexical_search.Best(5)
    scored = []
    offer = best.offer
    best.offer = lambda scores, docs: (scored.append(len(docs)), offer(scores, docs))
    tree.search(np.eye(groups, dtype=np.int64)[:1], [best], np.arange(n))
    assert best.docs.tolist() == [0, 32, 64, 96, 128]
    assert sum(scored) <= n // groups
