"""Token alignment against a plain byte-by-byte version."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidepool.llm import alignment
from tidepool.llm.common import stage

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up: white space of all kinds, characters of several bytes, control strings.
TEXTS = [None, "", " ", "  two  spaces ", "one", "one two one", "café 中文 \U0001f469‍\U0001f52c end",
         "a▁b keeps no tokens", "plain <|endoftext|> <s> </s>", "tab\there\n \n new\r\nline\n", "　wide   x  ",
         "\u0085 \x1c a", "한글 ไทย don't we'll", "word " * 3000, "x" * 5000, "one", "\x00 nul"]


def _plain(rows):
    """Group and link tokens one by one from the bytes that each token stands for."""
    encoder, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    encoder.encode_special_tokens = True
    alphabet, names = alignment.byte_alphabet(), {i: t for t, i in encoder.get_vocab().items()}
    out, linked = [], Counter()
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        a = encoder.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            out.append((doc_id, 0, 0, [], ""))
            continue
        owners = [[k for k, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes)]
        links = sorted(set(zip(*owners, strict=True)))
        linked.update((a[i], b[j]) for i, j in links)
        groups, first = [], (0, 0)
        for at in range(1, len(raw) + 1):
            if at == len(raw) or all(o[at] != o[at - 1] for o in owners):
                last = owners[0][at - 1] + 1, owners[1][at - 1] + 1
                groups.append(",".join(map(str, a[first[0]:last[0]])) + "|" + ",".join(map(str, b[first[1]:last[1]])))
                first = last
        out.append((doc_id, len(a), len(b), [(a[i], b[j]) for i, j in links], ";".join(groups)))
    top = Counter()
    for (_, j), n in linked.items():
        top[j] = max(top[j], n)
    return [(d, na, nb, g.count(";") + 1 if g else 0, len(links), sum(linked[p] == top[p[1]] for p in links),
             sum(linked[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
            for d, na, nb, links, g in out], {d: g for d, *_, g in out}


@pytest.fixture
def rows():
    return list(enumerate(TEXTS))


def test_equals_plain_alignment(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, block string, words string")
    expected, groups = _plain(rows)
    for parts in (1, 5):
        found = alignment.alignment_summary(docs.repartition(parts), BYTES, PIECES)
        assert sorted(map(tuple, found.collect())) == expected
    assert {r.doc_id: r.groups for r in alignment.aligned_documents(docs, BYTES, PIECES).collect()} == groups


def test_real_texts(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").filter("length(text) < 1500").limit(60)
    rows = [(r.doc_id, r.text) for r in table.collect()]
    found = alignment.alignment_summary(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, PIECES)
    assert sorted(map(tuple, found.collect())) == sorted(_plain(rows)[0])


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert alignment.alignment_summary(spark.createDataFrame([], schema), BYTES, PIECES).collect() == []
    found = alignment.alignment_summary(spark.createDataFrame([(1, "again"), (1, "again"), (None, None)], schema), BYTES, PIECES)
    assert sorted(r.n_a for r in found.collect()) == [0, 1, 1]
    assert alignment.alignment_summary(spark.createDataFrame([(1, None)], schema), BYTES, PIECES).count() == 1


def test_row_groups_of_large_rows_stay_small(spark):
    rows = spark.range(0, 60, numPartitions=1).selectExpr("id", "repeat(sha2(string(id), 512), 16384) AS data")  # 2 MB each
    staged = stage(rows, "large", large_rows=True)
    (path,) = staged.inputFiles()
    file = pq.ParquetFile(path.removeprefix("file://"))
    assert max(file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)) <= 4
    assert staged.count() == 60
