"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon holds words, and beginnings of words, that labelled toxic documents
use and others do not. It is a trie; intersected with the Levenshtein automaton
of one edit it also catches misspelled terms. Each hit is read in its context: a
term inside quotation marks, or near a word of reporting, is likely a quotation
rather than abuse and counts apart. A logistic regression over these counts
gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_table

EDGES = "\"'“”„«»‘’.,;:!?()[]{}*_-"
QUOTES = ("\"", "“", "”", "„", "«", "»")
REPORTING = {"said", "says", "wrote", "writes", "quoted", "quote", "called", "reported", "sagte", "schrieb",
             "dit", "écrit", "dijo", "escribió"}
STEM_LENGTHS = (4, 5, 6)
WINDOW = 6
FEATURES = 4
_CACHED_LETTERS = 1_000_000  # in the words whose verdicts a task remembers
_HELD_TERMS = 100_000  # terms that a task gathers before it passes their counts on


class FuzzyLexicon:
    """Looks words up in a trie of terms, allowing one edit in longer terms.

    A term that ends in ``*`` matches every word that begins with it. The
    product of trie and Levenshtein automaton is made deterministic state by
    state as words are read, so most words are rejected after a few letters.
    """

    def __init__(self, terms: list[str], edits: int = 1, min_fuzzy: int = 5):
        self.edits, self.min_fuzzy = edits, min_fuzzy
        self.children: list[dict[str, int]] = [{}]
        self.length: dict[int, int] = {}
        self.stems: set[int] = set()
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
            if term.endswith("*"):
                self.stems.add(node)
            else:
                self.length[node] = len(term)
        self.states: list[dict[int, int]] = []
        self.number: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        waiting = list(places)
        while waiting:  # a letter of the term may be missing in the word
            node = waiting.pop()
            if places[node] < self.edits:
                for child in self.children[node].values():
                    if places.get(child, self.edits + 1) > places[node] + 1:
                        places[child] = places[node] + 1
                        waiting.append(child)
        key = frozenset(places.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(places)
            self.moves.append({})
        return self.number[key]

    def _move(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.edits and edits < places.get(node, self.edits + 1):
                places[node] = edits

        for node, edits in self.states[state].items():
            reach(node, edits + 1)  # an extra letter in the word
            for own, child in self.children[node].items():
                reach(child, edits + (own != letter))
        return self._state(places)

    def match(self, word: str) -> int | None:
        """Edits between the word and the nearest term, or None if no term is near."""
        state = self.start
        for letter in word:
            known = self.moves[state]
            if letter not in known:
                known[letter] = self._move(state, letter)
            state = known[letter]
            places = self.states[state]
            if not places:
                return None
            if self.stems and any(places.get(stem) == 0 for stem in self.stems.intersection(places)):
                return 0
        found = [edits for node, edits in self.states[state].items() if node in self.length
                 and (edits == 0 or self.length[node] >= self.min_fuzzy)]
        return min(found, default=None)


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    weights: list[float] = field(default_factory=lambda: [0.0] * (FEATURES + 1))


def _words(text: str) -> list[str]:
    return text.lower().split()


def _is_quoted(words: list[str], at: int) -> bool:
    near = words[max(0, at - WINDOW):at + WINDOW + 1]
    own = min(at, WINDOW)
    opened = any(w.startswith(QUOTES) for w in near[:own + 1])
    closed = any(w.rstrip(".,;:!?").endswith(QUOTES) for w in near[own:])
    return (opened and closed) or any(w.strip(EDGES) in REPORTING for w in near)


class _Reader:
    """Features of texts; remembers the verdict on every word it has seen."""

    def __init__(self, terms: list[str]):
        self.lexicon = FuzzyLexicon(terms)
        self.known: dict[str, int | None] = {}
        self.letters = 0

    def features(self, text: str | None) -> list[float]:
        """Logs of 1 + hits: abuse and quotation, each for exact and misspelled terms."""
        words = _words(text or "")
        known = self.known
        if self.letters > _CACHED_LETTERS:
            known.clear()
            self.letters = 0
        for word in set(words).difference(known):
            known[word] = self.lexicon.match(word.strip(EDGES))
            self.letters += len(word)
        counts = [0] * FEATURES
        for at, edits in enumerate(map(known.__getitem__, words)):
            if edits is not None:
                counts[2 * min(edits, 1) + _is_quoted(words, at)] += 1
        return [math.log1p(c) for c in counts]


def _feature_rows(docs: DataFrame, terms: list[str], extra: str) -> DataFrame:
    """doc_id, ``extra`` and the features of each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(terms)
        for batch in batches:
            values = [reader.features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch[extra], pa.array(values, pa.list_(pa.float64()))],
                ["doc_id", extra, "features"])

    return docs.select("doc_id", extra, "text").mapInArrow(
        read, f"doc_id long, {extra} int, features array<double>")


def _term_contexts(docs: DataFrame) -> DataFrame:
    """(term, version, before) of the words and word beginnings in ``docs``.

    Texts with the same words are one version.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = [w.strip(EDGES) for w in _words(text or "")]
                version = int.from_bytes(blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                found = {(t, b) for b, w in zip(["", *words], words, strict=False) for t in _terms(w)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t for t, _ in found], pa.string()), pa.array([version] * len(found), pa.int64()),
                     pa.array([b for _, b in found], pa.string())], ["term", "version", "before"])

    return docs.select("text").mapInArrow(read, "term string, version long, before string")


def _terms(word: str) -> list[str]:
    if not word:
        return []
    return [word, *[word[:n] + "*" for n in STEM_LENGTHS if len(word) > n and word.isalpha()]]


def _documents_with_terms(docs: DataFrame) -> DataFrame:
    """(term, others): how many of ``docs`` hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["term", "n"])
            found.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                own = {w.strip(EDGES) for w in _words(text.as_py() or "")}
                found.update({t for w in own for t in _terms(w)})
                if len(found) >= _HELD_TERMS:
                    yield counted()
        yield counted()

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("others"))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 50_000, min_ratio: float = 20.0) -> ToxicityModel:
    """Learn lexicon and weights from labelled documents.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1, other
    values are ignored). At most ``max_rows`` labelled rows are used, chosen by a
    hash of the id; all their terms are considered. A term must be
    ``min_ratio`` times as common in toxic documents as in others. It must also
    occur in more toxic texts, and after more different words, than any of so many
    terms are likely to by chance; copies of a text count once, or they would teach its
    whole vocabulary. Without toxic or without clean rows all scores are alike.
    """
    chosen = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel()
    if not toxic or not clean:
        model.weights[-1] = 5.0 if toxic else -5.0
        return model
    contexts = _term_contexts(rows.filter("toxic = 1"))
    vocabulary = contexts.agg(F.approx_count_distinct("term")).first()[0]
    by_chance = 0.75 * math.log(vocabulary + 2) / math.log((toxic + clean) / toxic)
    support = (contexts.groupBy("term")
               .agg(F.least(F.countDistinct("version"), F.countDistinct("before")).alias("n"))
               .filter(F.col("n") >= max(3.0, by_chance)))
    others = F.coalesce("others", F.lit(0))
    good = {r.term for r in support.join(_documents_with_terms(rows.filter("toxic = 0")), "term", "left")
            .filter(F.col("n") / toxic >= min_ratio * (others + 0.5) / clean).select("term").collect()}
    model.terms = sorted(t for t in good if not any(t[:n] + "*" in good for n in STEM_LENGTHS if n < len(t.rstrip("*"))))
    table = _feature_rows(rows, model.terms, "toxic").toArrow()
    x = np.array(table["features"].to_pylist()).reshape(-1, FEATURES)
    model.weights = _logistic(x, table["toxic"].to_numpy().astype(float)).tolist()
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; an empty or null text has no hits."""
    rows = _feature_rows(docs.select("doc_id", "text", F.lit(0).alias("none")), model.terms, "none")
    total = sum((F.element_at("features", i + 1) * w for i, w in enumerate(model.weights[:-1])),
                F.lit(model.weights[-1]))
    return rows.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    weights = np.array(model.weights)
    most = math.log(limit / (1 - limit))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model.terms)
        for batch in batches:
            found = [np.dot(weights[:-1], reader.features(t.as_py())) + weights[-1] for t in batch["text"]]
            yield batch.filter(pa.array([total < most for total in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, which training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of ``documents``, learnt from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, base, "documents")
    model = train(docs, read_table(spark, base, "labels").filter(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
