"""Alignment of two tokenizers over the same bytes.

Both tokenizers read a space and the text. Where a token of each ends at the same
byte, the tokens are cut into groups; within a group every pair of tokens that
share bytes is linked. Spans of characters place most tokens; tokens that hold
characters of several bytes, or single bytes of one, are placed by their bytes.

Neither tokenizer joins what a space separates from the word before it, so a task
encodes each distinct word once and puts the documents together from their words. How often the corpus links two ids is counted by Spark
from each block's own counts, which then travel back to the block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.common import read_table, stage
from tidepool.llm.words import Words, text_blocks

_RUN_CHARS, _RUNS = 4096, 16  # characters encoded as one text, and texts encoded at a time
_NEW_WORDS = 1 << 14  # aligned at a time
_BLOCK_BYTES = 1 << 22

# The last two bytes of white space beyond ASCII.
_SPACE_ENDS = np.zeros((256, 256), dtype=bool)
for _char in map(chr, range(128, 0x3001)):
    if _char.isspace():
        _SPACE_ENDS[tuple(_char.encode()[-2:])] = True

BLOCK_SCHEMA = """block long, doc_id array<long>, groups array<string>, n_a array<long>, n_b array<long>,
    n_groups array<long>, n_links array<long>, n_words array<int>, words binary,
    word_links binary, link_pair binary, pair_a array<int>, pair_b array<int>, pair_n array<long>"""
COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class _Side:
    """Decoded bytes of each id of one tokenizer."""

    def __init__(self, decoded: list[bytes]):
        self.decoded = decoded
        self.sizes = np.array([len(d) for d in decoded], np.int64)
        self.wide = np.array([not d.isascii() for d in decoded])

    def joined(self, ids: list[int]) -> bytes:
        return b"".join(map(self.decoded.__getitem__, ids))

    def ends(self, ids: np.ndarray, span_ends: np.ndarray, char_at: np.ndarray | None) -> np.ndarray:
        """Where each token ends, in bytes: by its span, or by decoded bytes if it is not ASCII."""
        if char_at is None:
            return span_ends
        return np.where(self.wide[ids], np.cumsum(self.sizes[ids]), char_at[span_ends])


class Aligner:
    """Aligns a byte-level tokenizer (a) with a sentence-piece model (b)."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.encoder = Tokenizer.from_file(byte_tokenizer)
        self.encoder.encode_special_tokens = True  # their strings in a text are plain text
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        byte_of = byte_alphabet()
        vocabulary = {i: t for t, i in self.encoder.get_vocab(with_added_tokens=False).items()}
        self.a = _Side([bytes(byte_of.get(c, 63) for c in vocabulary.get(i, ""))
                        for i in range(self.encoder.get_vocab_size())])
        self.b = _Side([bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)]) if self.pieces.is_byte(i)
                        else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(self.pieces.get_piece_size())])
        last = max(len(self.a.decoded), len(self.b.decoded))
        self.names = [b"%d%s" % (i, end) for i in range(last) for end in (b",", b"|", b";")]
        self.name_sizes = np.array([len(n) for n in self.names], np.int64)

    def _encode(self, runs: list[list[str]]) -> Iterator[tuple]:
        """Ids and byte ends of both tokenizers per run of words; None where bytes get lost."""
        texts = ["".join(run) for run in runs]
        codes = self.encoder.encode_batch(texts, add_special_tokens=False)
        pieces = self.pieces.encode([t[1:] for t in texts], return_type="offset_mapping", num_threads=1)
        for text, code, piece in zip(texts, codes, pieces, strict=True):
            raw = text.encode()
            if self.a.joined(code.ids) != raw or self.b.joined(piece["ids"]) != raw:
                yield None
                continue
            char_at = None
            if len(raw) > len(text):
                char_at = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))
            a, b = np.array(code.ids, np.int64), np.array(piece["ids"], np.int64)
            a_spans = np.fromiter(chain.from_iterable(code.offsets), np.int64, 2 * len(a))[1::2]
            b_spans = np.fromiter(chain.from_iterable(piece["offsets"]), np.int64, 2 * len(b))[1::2]
            yield a, self.a.ends(a, a_spans, char_at), b, self.b.ends(b, b_spans + 1, char_at), len(raw)

    def align(self, words: list[str]) -> WordLinks:
        """Groups and links of each word; every word begins with a space."""
        runs: list[list[int]] = []
        size = _RUN_CHARS
        for i, word in enumerate(words):
            if size >= _RUN_CHARS:
                runs.append([])
                size = 0
            runs[-1].append(i)
            size = _RUN_CHARS if word[-1].isspace() else size + len(word)
        order: list[int] = []
        parts, base = [], 0
        while runs:
            now, runs = runs[:_RUNS], runs[_RUNS:]
            for run, found in zip(now, self._encode([[words[i] for i in run] for run in now]), strict=True):
                if found is None:
                    runs += [[i] for i in run] if len(run) > 1 else []
                    continue
                a, a_ends, b, b_ends, length = found
                parts.append((a, a_ends + base, b, b_ends + base))
                base += length
                order += run
        none = np.zeros(0, np.int64)
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [none] * 4
        return WordLinks(self, words, np.array(order, np.int64), *columns)


class WordLinks:
    """Per word: its groups as text, its counts and its linked id pairs."""

    def __init__(self, aligner: Aligner, words: list[str], order: np.ndarray,
                 a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray):
        n = len(words)
        self.whole = np.zeros(n, bool)  # false: a tokenizer does not give the word back
        self.whole[order] = True
        word_ends = np.cumsum([len(words[i].encode()) for i in order.tolist()], dtype=np.int64)
        cuts = np.union1d(a_ends, b_ends)  # each stretch between two cuts is one link
        link_a, link_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        shared = cuts[(a_ends[link_a] == cuts) & (b_ends[link_b] == cuts)] if len(cuts) else cuts

        def per_word(ends: np.ndarray) -> np.ndarray:
            counts = np.zeros(n, np.int64)
            counts[order] = np.bincount(np.searchsorted(word_ends, ends), minlength=len(order))
            return counts

        self.counts = np.stack([per_word(ends) for ends in (a_ends, b_ends, shared, cuts)])
        # Links in the order of ``words``.
        word_of = order[np.searchsorted(word_ends, cuts)] if len(cuts) else cuts
        by_word = np.argsort(word_of, kind="stable")
        self.pairs = (a[link_a] << 32 | b[link_b])[by_word] if len(cuts) else cuts

        # Text of the groups: ids of a, then ids of b, each group closed by a semicolon.
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        names = np.concatenate([a * 3 + (shared[a_group] == a_ends), b * 3 + 2 * (shared[b_group] == b_ends)])
        turn = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        names = names[turn]
        text = b"".join(map(aligner.names.__getitem__, names.tolist()))
        size = np.zeros(len(order), np.int64)
        np.add.at(size, np.searchsorted(word_ends, np.concatenate([a_ends, b_ends])[turn]), aligner.name_sizes[names])
        stops = np.cumsum(size)
        self.text = [b""] * n
        for i, start, stop in zip(order.tolist(), (stops - size).tolist(), stops.tolist(), strict=True):
            self.text[i] = text[start:stop]


class Lexicon:
    """What has been aligned so far, so that a worker encodes a word once.

    Words are told apart by 64-bit hashes. When there are too many, those met in a
    single block are forgotten.
    """

    def __init__(self, aligner: Aligner, capacity: int = 400_000):
        self.aligner, self.capacity = aligner, capacity
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.whole, self.blocks = np.zeros(0, bool), np.zeros(0, np.int32)
        self.counts, self.first_link = np.zeros((4, 0), np.int32), np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int64)  # in the order of the words
        self.text: list[bytes] = []

    def _links_of(self, places: np.ndarray) -> np.ndarray:
        sizes = self.counts[3][places].astype(np.int64)
        ends = np.cumsum(sizes)
        return self.links[np.repeat(self.first_link[places] - ends + sizes, sizes) + np.arange(sizes.sum())]

    def _arrange(self, places: np.ndarray) -> None:
        """Keep the words at ``places``, in that order."""
        self.links = self._links_of(places)
        for name in ("hashes", "whole", "blocks"):
            setattr(self, name, getattr(self, name)[places])
        self.counts = self.counts[:, places]
        self.first_link = np.cumsum(self.counts[3], dtype=np.int64) - self.counts[3]
        self.text = list(map(self.text.__getitem__, places.tolist()))

    def find(self, hashes: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Places of distinct words; ``spell`` gives the strings of those not met before."""
        if len(self.hashes) > self.capacity:
            self._arrange(np.flatnonzero(self.blocks > 1))
            self.blocks[:] = 0
            if len(self.hashes) > self.capacity // 2:
                self._arrange(np.zeros(0, np.int64))
        missing = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(missing):
            parts = [self.aligner.align(spell(missing[i:i + _NEW_WORDS])) for i in range(0, len(missing), _NEW_WORDS)]
            counts = np.hstack([self.counts] + [found.counts.astype(np.int32) for found in parts])
            self.links = np.concatenate([self.links] + [found.pairs for found in parts])
            self.counts = counts
            self.first_link = np.cumsum(counts[3], dtype=np.int64) - counts[3]
            self.whole = np.concatenate([self.whole] + [found.whole for found in parts])
            self.blocks = np.concatenate([self.blocks, np.zeros(len(missing), np.int32)])
            self.hashes = np.concatenate([self.hashes, hashes[missing]])
            self.text += chain.from_iterable(found.text for found in parts)
            self._arrange(np.argsort(self.hashes))
        places = np.searchsorted(self.hashes, hashes)
        self.blocks[places] += 1
        return places


@lru_cache(maxsize=2)
def _lexicon(byte_tokenizer: str, piece_model: str) -> Lexicon:
    return Lexicon(Aligner(byte_tokenizer, piece_model))


def find_spaced_words(texts: pa.Array) -> Words:
    """Each text cut where a space follows anything but white space.

    The space is left out. Some characters that are no white space count as such,
    which only makes words longer.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    cuts = np.flatnonzero(data == 32)
    cuts = cuts[~np.isin(cuts, offsets) & ~np.isin(cuts + 1, offsets)]  # no empty word at either end
    last, before = data[cuts - 1], data[cuts - 2]  # of a character beyond ASCII, at least two bytes
    cuts = cuts[((last > 32) & (last < 128)) | ((last >= 128) & ~_SPACE_ENDS[before, last])]
    filled = offsets[1:] > offsets[:-1]
    starts = np.sort(np.concatenate([offsets[:-1][filled], cuts + 1]))
    ends = np.sort(np.concatenate([offsets[1:][filled], cuts]))
    return Words(data, starts, ends, np.concatenate([[0], np.cumsum(
        filled + np.diff(np.searchsorted(cuts, offsets)))]))


def _block(lexicon: Lexicon, block: int, ids: list, texts: pa.Array, describe: Callable[[bytes], str]) -> dict:
    words = find_spaced_words(texts)
    hashes, first, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)

    def spell(missing: np.ndarray) -> list[str]:
        data = words.data.tobytes()
        return [" " + data[a:b].decode() for a, b in zip(
            words.starts[first[missing]].tolist(), words.ends[first[missing]].tolist(), strict=True)]

    places = lexicon.find(hashes, spell)
    lossy = np.concatenate([[0], np.cumsum(~lexicon.whole[places][inverse])])
    whole = lossy[words.bounds[1:]] == lossy[words.bounds[:-1]]
    sizes = np.where(whole, words.counts(), 0)
    inverse = inverse[np.repeat(whole, words.counts())]
    ends = np.cumsum(sizes)
    counts = lexicon.counts[:, places]
    sums = np.zeros((4, len(inverse) + 1), np.int64)
    np.cumsum(counts[:, inverse], axis=1, out=sums[:, 1:])
    pairs, link_pair = np.unique(lexicon._links_of(places), return_inverse=True)
    uses = np.repeat(np.bincount(inverse, minlength=len(places)), counts[3])
    text = list(map(lexicon.text.__getitem__, places.tolist()))
    return {
        "block": block, "doc_id": ids,
        "groups": [describe(b"".join(map(text.__getitem__, inverse[a:b].tolist()))[:-1])
                   for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)],
        **dict(zip(COUNT_COLUMNS, sums[:, ends] - sums[:, ends - sizes], strict=True)),
        "n_words": sizes, "words": inverse.astype("<i4").tobytes(),
        "word_links": counts[3].astype("<i4").tobytes(), "link_pair": link_pair.astype("<i4").tobytes(),
        "pair_a": pairs >> 32, "pair_b": pairs & 0xFFFFFFFF,
        "pair_n": np.bincount(link_pair, uses, len(pairs)).astype(np.int64)}


def sha256_or_empty(groups: bytes) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


def align_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id",
                 text_col: str = "text", describe: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Blocks of documents with their aligned tokens, one row per block.

    ``groups`` holds each document's groups as ``a1,a2|b1;a3|b2,b3`` and is empty
    for texts without tokens; ``describe`` can turn it into something shorter before it
    leaves the task. ``words``, ``word_links`` and ``link_pair`` list the
    documents' words and the id pairs that each word links, as 32-bit numbers.
    """
    lists = {"long": pa.list_(pa.int64()), "int": pa.list_(pa.int32()), "string": pa.list_(pa.string())}
    fields = []
    for field in BLOCK_SCHEMA.replace("\n", " ").split(","):
        name, kind = field.split()
        fields.append((name, lists[kind[6:-1]] if kind.startswith("array") else
                       pa.int64() if kind == "long" else pa.large_binary()))
    schema = pa.schema(fields)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        lexicon = _lexicon(byte_tokenizer, piece_model)
        for batch in batches:
            for run in text_blocks(batch["text"], max_rows=10_000, max_bytes=_BLOCK_BYTES):
                part = batch.slice(*run)
                row = _block(lexicon, number, part["doc_id"].to_pylist(), part["text"], describe)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row[f.name]], f.type) if not pa.types.is_list(f.type) else pa.ListArray.from_arrays(
                        [0, len(row[f.name])], pa.array(row[f.name], f.type.value_type)) for f in schema], schema=schema)
                number += 1

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(blocks, BLOCK_SCHEMA)


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """doc_id and the groups of its tokens, one row per row of ``docs``."""
    found = align_blocks(docs, byte_tokenizer, piece_model)
    return found.select(F.explode(F.arrays_zip("doc_id", "groups")).alias("d")).select("d.doc_id", "d.groups")


def link_counts(blocks: DataFrame) -> DataFrame:
    """How often the whole corpus links each id pair of a block, and if that is b's most.

    Returns block and ``known``, a list of (place of the pair in the block, count, most).
    """
    pairs = (blocks.select("block", F.posexplode(F.arrays_zip("pair_a", "pair_b", "pair_n")).alias("place", "p"))
             .select("block", "place", F.col("p.pair_a").alias("a"), F.col("p.pair_b").alias("b"),
                     F.col("p.pair_n").alias("n")))
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy("b"))  # at most one row per id of a
    return (pairs.join(totals.withColumn("most", F.col("total") == most), ["a", "b"])
            .groupBy("block").agg(F.collect_list(F.struct("place", "total", "most")).alias("known")))


def _link_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            numbers = {c: np.frombuffer(row[c][0].as_buffer(), "<i4") for c in ("words", "word_links", "link_pair")}
            known = row["known"].flatten()
            count, most = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
            place = known.field("place").to_numpy()
            count[place] = known.field("total").to_numpy()
            most[place] = known.field("most").to_numpy(zero_copy_only=False)
            ends = np.cumsum(numbers["word_links"], dtype=np.int64)
            columns = []
            for value in (most, count):  # first per word, then per document
                links = np.concatenate([[0], np.cumsum(value[numbers["link_pair"]])])
                word = links[ends] - links[ends - numbers["word_links"]]
                sums = np.concatenate([[0], np.cumsum(word[numbers["words"]])])
                last = np.cumsum(row["n_words"].flatten().to_numpy(), dtype=np.int64)
                columns.append(np.diff(sums[last], prepend=0))
            yield pa.RecordBatch.from_arrays(
                [row[c].flatten() for c in ("doc_id", *COUNT_COLUMNS)] + [pa.array(c, pa.int64()) for c in columns]
                + [row["groups_sha256"].flatten()],
                ["doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"])


def alignment_summary(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Per row of ``docs``: tokens, groups and links, and how usual its links are.

    ``n_best`` counts the links whose id pair is the commonest of its b id in the
    corpus, ties included; ``count_sum`` adds up the links' corpus-wide counts.
    Texts that are null, empty or changed by a tokenizer have no tokens: zeros and
    an empty digest. Repeated rows count each time.
    """
    blocks = stage(align_blocks(docs, byte_tokenizer, piece_model, describe=sha256_or_empty)
                   .withColumnRenamed("groups", "groups_sha256"), "aligned", large_rows=True)
    columns = ["doc_id", *COUNT_COLUMNS, "groups_sha256", "n_words", "words", "word_links", "link_pair"]
    joined = blocks.select("block", *columns).join(link_counts(blocks), "block", "left")
    known = F.coalesce("known", F.array().cast("array<struct<place:int,total:bigint,most:boolean>>"))
    return joined.select(*columns, known.alias("known")).mapInArrow(
        _link_sums, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                    "count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """``documents`` under the byte-level and the sentence-piece tokenizer."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_summary(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                             os.path.join(folder, "piece_bpe_32k.model"))
