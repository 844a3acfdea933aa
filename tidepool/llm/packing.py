"""Packing tokenised documents into training sequences.

A sequence has several capacities: tokens, documents and attention cost. Each
document goes, largest first, to the open sequence that fits it best under all
of them. Documents are dealt at random into groups that are packed side by
side; a group is large enough that its last, partly filled sequence does not
matter, and small enough for one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read_table
from tidepool.llm.words import find_words, text_blocks

PIECES_PER_GROUP = 20_000
_CACHED_WORDS = 1_000_000
_PORTION = 2_000  # words encoded at a time; the encoder's own records are a hundred times larger than the ids


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold. Attention cost is the sum of squared lengths."""

    tokens: int = 4096
    documents: int = 4096
    cost: int = 4096 * 4096


class WordTokens:
    """Token ids of texts for tokenizers that never join text across white space.

    Every distinct word is encoded once; its ids are looked up from then on.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(path)
        self.words = np.zeros(0, np.uint64)  # sorted hashes
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)  # blocks of text that held the word
        self.ids = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        """Drop the words that came up once, or all if that would not free half of the room."""
        keep = np.flatnonzero(self.uses > 1)
        if len(keep) > _CACHED_WORDS // 2:
            keep = keep[:0]
        sizes = self.sizes[keep]
        begins = np.cumsum(sizes) - sizes
        self.ids = self.ids[np.repeat(self.begins[keep] - begins, sizes) + np.arange(sizes.sum())]
        self.words, self.begins, self.sizes, self.uses = self.words[keep], begins, sizes, np.zeros(len(keep), np.int64)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        ids, sizes = [self.ids], [self.sizes]
        for at in range(0, len(texts), _PORTION):
            portion = texts[at:at + _PORTION]
            # One call for many words, on this thread: Spark already runs a task on every core.
            code = self.encoder.encode(portion, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(code.ids, np.uint32))
            sizes.append(np.bincount(np.array(code.word_ids, np.int64), minlength=len(portion)))
        new = np.concatenate(sizes[1:])
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(new) - new])
        words = np.concatenate([self.words, hashes])
        order = np.argsort(words, kind="stable")
        self.ids = np.concatenate(ids)
        self.words, self.begins, self.sizes = words[order], begins[order], np.concatenate(sizes)[order]
        self.uses = np.concatenate([self.uses, np.zeros(len(hashes), np.int64)])[order]

    def _held(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), bool)
        return self.words[np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)] == hashes

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if len(self.words) > _CACHED_WORDS:
            self._forget()
        words = find_words(texts)
        distinct, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        missing = np.flatnonzero(~self._held(distinct))
        if len(missing):
            data, places = words.data.tobytes(), first[missing]
            self._learn(distinct[missing], [data[a:b].decode("utf-8", "replace") for a, b in zip(
                words.starts[places].tolist(), words.ends[places].tolist(), strict=True)])
        place = np.searchsorted(self.words, distinct)
        self.uses[place] += 1
        place = place[inverse]
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.begins[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[words.bounds]
        return (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokens:
    """One for all tasks of a worker, which goes on with the words it has met."""
    return WordTokens(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int,
             id_col: str = "doc_id", text_col: str = "text", narrow: bool = False) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids: doc_id, piece, start, length, ids.

    Each document ends with ``end_id``; a null text is that id alone. ``ids``
    are little-endian unsigned 32-bit numbers. With ``narrow``, those of a piece
    take 16 bits each where all of them fit.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_blocks(batch["text"]):
                part = batch.slice(*run)
                out: list[tuple] = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), _tokenizer(tokenizer).encode(part["text"]), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(ids), max_tokens)):
                        cut = ids[start:start + max_tokens]
                        width = "<u2" if narrow and cut.max() < 1 << 16 else "<u4"
                        out.append((doc_id, k, start, len(cut), cut.astype(width).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, packed by vector best-fit.

    Pieces come by falling length. Of the open sequences that can take a piece
    under every capacity, the one with the smallest residual norm afterwards
    gets it, each residual taken relative to its capacity. Sequences with equal
    residuals are interchangeable, so they are kept as one entry with a list.
    A piece above a capacity gets a sequence of its own.
    """
    limit = (capacity.tokens, capacity.documents, capacity.cost)
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    residual = np.full((3, 1024), -1.0)
    members: list[list[int]] = []
    entry_of: dict[tuple, int] = {}
    free: list[int] = []
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        tokens, documents, cost = residual[:, :len(members)] - [[n], [1], [n * n]]
        norm = (tokens / limit[0]) ** 2 + (documents / limit[1]) ** 2 + (cost / limit[2]) ** 2
        norm[(tokens < 0) | (documents < 0) | (cost < 0)] = np.inf
        best = int(norm.argmin()) if len(norm) else -1
        if best >= 0 and norm[best] < np.inf:
            left, sequence = (tokens[best], documents[best], cost[best]), members[best].pop()
            if not members[best]:
                del entry_of[tuple(residual[:, best])]
                residual[:, best] = -1
                free.append(best)
        else:
            left, sequence = (limit[0] - n, limit[1] - 1, limit[2] - n * n), opened
            opened += 1
        where[i], offset[i] = sequence, limit[0] - left[0] - n
        if min(left) <= 0:
            continue
        if left not in entry_of:
            if free:
                entry_of[left] = free.pop()
            else:
                entry_of[left] = len(members)
                members.append([])
                if len(members) > residual.shape[1]:
                    residual = np.hstack([residual, np.full_like(residual, -1.0)])
            residual[:, entry_of[left]] = left
        members[entry_of[left]].append(sequence)
    return where, offset


def pack(pieces: DataFrame, groups: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, start, length, ids).

    Pieces are dealt into ``groups`` and moved once. Each comes in two rows, one
    without its ids. Those sort first, so a task knows all lengths of a group before
    the ids pass through it.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: list[np.ndarray] = []
        done = 0  # pieces of the group that have passed with their ids
        for batch in batches:
            if not len(batch):
                continue
            full = batch["ids"].is_valid().to_numpy(zero_copy_only=False)
            part = 2 * batch["group"].to_numpy() + full
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows = batch.slice(a, b - a)
                if not full[a]:
                    if done:
                        lengths, done = [], 0
                    lengths.append(rows["length"].to_numpy())
                    continue
                if not done:
                    where, offset = best_fit(np.concatenate(lengths), capacity)
                    where += rows["group"][0].as_py() << 32
                ids = [np.frombuffer(i, "<u4" if len(i) == 4 * n else "<u2").astype("<u4").tobytes()
                       for i, n in zip(rows["ids"].to_pylist(), rows["length"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in ("doc_id", "piece", "start", "length")), pa.array(ids, pa.binary()),
                     pa.array(where[done:done + b - a]), pa.array(offset[done:done + b - a])],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
                done += b - a

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long"))
    return (dealt.withColumn("row", F.monotonically_increasing_id())
            .withColumn("ids", F.explode(F.array(F.lit(None).cast("binary"), "ids")))
            .repartition(groups, "group")
            .sortWithinPartitions("group", F.col("ids").isNotNull(), "row")
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1,
                   capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise ``docs`` and pack them: the pieces with their sequence and offset.

    Only documents longer than a sequence are cut. Returns doc_id, piece, start,
    length, ids, sequence_id and offset. Rows that repeat an id are packed like
    any others; other columns of ``docs`` are ignored.
    """
    # About as many pieces as there will be; a token has some four bytes.
    about = docs.agg(F.sum(1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (4 * capacity.tokens))).first()[0] or 0
    return pack(tokenize(docs, tokenizer, end_id, capacity.tokens, narrow=True),
                max(1, round(about / PIECES_PER_GROUP)), capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` in sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_summary(pack_documents(read_table(spark, base, "documents"), tokenizer))


def packed_summary(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
