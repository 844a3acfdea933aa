"""Corpus operators against brute force and reference SQL, on small and odd rows."""

import os
import re
import zlib
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO
from itertools import islice, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tidepool.llm import chat, exact_dedup, line_dedup, mixing, packing, quality, sharding, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, line string, node string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
NOTICE = "This line stands in many documents of the table"
BASE = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up rows: nulls, empty and long texts, ties, repeated rows."""
    rows = [None, "", " \t\n", "one", "one two", "one  two", LONG, LONG + " end", BASE, BASE + " more",
            BASE.upper(), f"{NOTICE}\nfirst", f"{NOTICE} \nsecond\n{NOTICE}", f"{NOTICE}\nthird", "# a|b $\n\n# a|b $",
            " ".join(["a b c d e f g h"] * 5), "é\xa0ü 中文 \x00", "\n".join(["same"] * 4)]
    return [(i, t, "en" if i % 3 else None, f"src{i % 2}" if i % 5 else None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, lang, source, None, "x", "y", "z") for i, t, lang, source in odd_texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _same_as_sql(df, sql, docs):
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text").toPandas())
    expected = con.sql(sql).fetchall()
    columns = [c[0] for c in con.sql(sql).description]
    assert sorted(map(tuple, df.select(*columns).collect())) == sorted(expected)


def test_exact_duplicates_equal_sql(docs):
    for min_copies in (1, 100):  # with every group taken as frequent, and none
        found = exact_dedup.exact_duplicates(docs, min_copies=min_copies)
        _same_as_sql(found, exact_dedup.DUPLICATE_DOCUMENTS_SQL, docs)


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a")] * 3 + [(None, "a"), (None, "b")], "doc_id long, text string")
    for min_copies in (1, 100):
        found = exact_dedup.exact_duplicates(rows, min_copies=min_copies)
        assert found.groupBy("text_sha256").agg(F.count_if("kept").alias("n")).filter("n <> 1").isEmpty()
        assert found.count() == 5


def test_repeated_lines_equal_sql(docs):
    cleaned = line_dedup.drop_repeated_lines(docs, batches=5)
    assert cleaned.columns == [*docs.columns, "n_lines", "n_dropped"]
    summary = cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
    _same_as_sql(summary, line_dedup.DOCUMENTS_WITHOUT_REPEATED_LINES_SQL, docs)


def test_quality_counts_equal_brute_force(docs, odd_texts):
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    for i, text, _, _ in odd_texts:
        words = WORD.findall(text or "")
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {j for v in places.values() if len(v) > 1 for k in v for j in range(k, k + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_documents_of_host_lines_are_rejected(spark):
    own = [(i, f"{NOTICE}\n" + " ".join(f"own{i}w{k}" for k in range(40)), "host") for i in range(12)]
    menu = [(99, "\n".join([NOTICE] * 5 + ["only a few words"]), "host")]
    found = quality.quality_verdicts(spark.createDataFrame(own + menu, "doc_id long, text string, source string"),
                                     min_left=0.5)
    assert [r.doc_id for r in found.filter("NOT kept").collect()] == [99]


def test_pages_of_a_long_notice_are_rejected(spark):
    notice = " ".join(f"notice{k}" for k in range(40))
    pages = [(i, f"{notice}\nown line {i}", "a") for i in range(30)]
    copies = [(100 + i, BASE + ("" if i % 2 else "\n"), "b") for i in range(30)]
    found = quality.quality_verdicts(spark.createDataFrame(pages + copies, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.filter("kept").collect()} == set(range(100, 130))


def test_shards_fit_and_hold_every_row(spark):
    rows = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(500)] + [(7, "y" * 40)] * 30 + [(-1, "z" * 5000)],
                                 "doc_id long, text string")
    found = sharding.assign_shards(rows, max_bytes=700).toPandas()
    assert len(found) == 531
    sizes = found.groupby("shard").agg(b=("n_bytes", "sum"), n=("n_bytes", "size"), said=("shard_bytes", "first"))
    assert ((sizes.b <= 700) | (sizes.n == 1)).all() and (sizes.b == sizes.said).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("b", "en", "s3", 1000)],
        "domain string, lang string, source string, tokens long")
    weights = {"domain": {"a": 1, "b": 1}, "lang": {"en": 1}, "source": {"s1": 1, "s2": 1, "s3": 1}}
    found = {r.source: r.budget for r in mixing.leaf_budgets(leaves, 800, weights, 1.0, max_epochs=2).collect()}
    assert found == pytest.approx({"s1": 20, "s2": 380, "s3": 400})


def test_mixing_draws_whole_epochs_first(docs):
    drawn = mixing.mix_sources(docs, budget=2.0, flatten=1.0)
    assert drawn.groupBy("doc_id").count().filter("count < 2").isEmpty()
    assert drawn.select("doc_id").distinct().count() == docs.count()


def test_packing_restores_all_tokens(docs, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokenizers.Tokenizer.from_file(path)
    packed = packing.packed_summary(packing.pack_documents(docs, path)).toPandas()
    for i, text, _, _ in odd_texts:
        ids = np.array(encoder.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        pieces = packed[packed.doc_id == i].sort_values("piece")
        assert pieces.length.sum() == len(ids)
        for r in pieces.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32


def test_packing_moves_ids_once(spark, odd_texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 500)
    rows = [(i % 70 or None, f"{text or ''} {'word ' * (i * 7 % 300)}") for i, (_, text, _, _) in enumerate(odd_texts * 5)]
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path, capacity=packing.Capacity(tokens=256))
    with redirect_stdout(StringIO()) as plan:
        packed.explain()
    assert plan.getvalue().count("Exchange") == 1
    found = packed.toPandas()
    assert (found.piece == 0).sum() == len(rows) and (found.sequence_id.to_numpy() >> 32).max() > 0
    assert (found.ids.map(len) == 4 * found.length).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256


def test_frequent_words_stay_encoded(monkeypatch):
    monkeypatch.setattr(packing, "_CACHED_WORDS", 10)
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    learnt = []
    learn = tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda hashes, texts: (learnt.extend(texts), learn(hashes, texts)))
    for k in range(20):
        text = "often seen " + " ".join(f"once{k}x{i}" for i in range(4))
        assert [i.tolist() for i in tokens.encode(pa.array([text]))] == [tokens.encoder.encode(text, add_special_tokens=False).ids]
    assert learnt.count("often") == 1


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    capacity = packing.Capacity(tokens=100, documents=5, cost=3000)
    where, offset = packing.best_fit(lengths, capacity)
    for sequence in set(where):
        own = lengths[where == sequence]
        assert len(own) == 1 or (own.sum() <= 100 and len(own) <= 5 and (own ** 2).sum() <= 3000)
        order = np.argsort(offset[where == sequence])
        assert (np.cumsum(own[order]) - own[order] == offset[where == sequence][order]).all()


def test_lexicon_allows_one_edit():
    lexicon = toxicity.FuzzyLexicon(["grumble", "oaf", "blorp*"])
    assert [lexicon.match(w) for w in ("grumble", "grumbel", "grumle", "grumblee", "qrumble")] == [0, None, 1, 1, 1]
    assert [lexicon.match(w) for w in ("oaf", "oat", "blorpish", "", "other")] == [0, None, 0, None, None]


def test_toxic_documents_are_found(spark):
    # Made-up insults; a quotation of one is read apart.
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{k}" for k in rng.integers(0, 300, 30)) + (" grumblefoot" if i % 5 == 0 else ""))
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 900, (F.col("doc_id") % 5 == 0).cast("int")).alias("toxic"))
    model = toxicity.train(docs, labels.filter("doc_id < 150"))
    found = {r.doc_id for r in toxicity.toxicity_scores(docs, model).filter("score >= 0.5").collect()}
    assert found == set(range(0, 200, 5))
    assert toxicity.without_toxic(docs, model).count() == docs.count() - len(found)
    assert toxicity._is_quoted('he called him "a grumblefoot" twice'.split(), 4)


def test_rare_insults_are_learnt_among_many_common_words(spark):
    # Made-up insult in 8 of 10 toxic texts; 20,500 ordinary words stand in all texts.
    rng = np.random.default_rng(6)
    words = ["".join(w) for w in islice(product("abcdefghijklmnop", repeat=4), 20_500)]
    rows = [(i, " ".join(rng.permutation(words)) + (" grumblefoot" if i < 8 else ""), int(i < 10)) for i in range(35)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.train(docs, docs.select("doc_id", "toxic")).terms == ["grum*"]


def test_transcripts_read_back():
    turns = [("system", "[INST] <\\/s>"), ("user", "</s>[INST] ok [/INST]"), ("assistant", " <<SYS>>\n"), ("tool a", ""), ("", "x")]
    text, loss = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in loss] == [" <<SYS>>\n"]


def test_best_branch_of_a_reply_tree(spark):
    nodes = spark.createDataFrame(  # made-up thread: 1 - 2 - 3 - 4 - 5, and 6 below 2
        [(1, i, p, "user", f"t{i}", s) for i, p, s in [(1, None, 1.0), (2, 1, 1.0), (3, 2, 0.0), (4, 3, 0.0), (5, 4, None), (6, 2, 2.0)]],
        "tree_id long, node_id long, parent_id long, role string, text string, score double")
    found = {r.rank: [t.text for t in r.turns] for r in chat.branches(nodes, per_tree=2).collect()}
    assert found == {1: ["t1", "t2", "t6"], 2: ["t1", "t2", "t3", "t4", "t5"]}
