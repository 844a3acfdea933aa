"""Line rules and toxicity where all texts share a long notice, and with repeated rows."""

import random

from tidepool.llm import mixing, quality, toxicity

NOTICE = "All pages of this host carry the same long notice about cookies, terms of use, opening hours and contact data"


def test_repeated_rows_change_no_verdict(spark):
    rows = [(i, f"{NOTICE}\n" + " ".join(f"own{i}x{k}" for k in range(30)), "host") for i in range(40)]
    schema = "doc_id long, text string, source string"

    def kept(table):
        return {r.doc_id: (r.kept, r.n_host_words) for r in quality.quality_verdicts(spark.createDataFrame(table, schema)).collect()}

    once = kept(rows)
    assert all(verdict == (True, len(NOTICE.split())) for verdict in once.values())
    assert kept(rows + rows[:5] * 3) == once
    left = {r.doc_id: r.text for r in quality.without_host_lines(spark.createDataFrame(rows + [(99, None, None)], schema)).collect()}
    assert left == {i: text.split("\n")[1] for i, text, _ in rows} | {99: ""}


def test_toxic_texts_below_a_common_notice(spark):
    """Made up: short and long insults, one with a digit, in texts that all begin with the notice."""
    draw = random.Random(3)
    words = [f"plain{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    insults = ["zub", "gr0k", "vermblat"]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=40)
        toxic = i % 10 == 0
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), insults[i // 10 % 3])
        rows.append((i, f"{NOTICE} {NOTICE} {NOTICE}\n" + " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    assert all(any(word == term or (term.endswith("*") and word.startswith(term[:-1])) for term in model.terms) for word in insults)
    wrong = [r.doc_id for r in toxicity.toxicity_scores(docs, model).collect() if (r.score >= 0.5) != (r.doc_id % 10 == 0)]
    assert not wrong


def test_mixing_draws_every_source_at_least_once(spark):
    # Made-up rows: one large source beside many small ones, a null source and a text without words.
    rows = [(i, "a b c d " * 5, "en", "big", i) for i in range(400)]
    rows += [(1000 + i, "a b c", "en" if i % 2 else "fr", f"small{i}", i) for i in range(120)]
    rows += [(3000 + i, "a b c", "en", "tiny", i) for i in range(10)]
    rows += [(2000, "x y", None, None, 0), (2001, "", "en", "big", 0), (2002, None, "de", "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_last long")
    drawn = mixing.mix_sources(docs)
    assert drawn.columns == [*docs.columns, "mix_domain", "mix_epoch", "mix_tokens"]
    times = {r.doc_id: r["count"] for r in drawn.groupBy("doc_id").count().collect()}
    assert set(times) == {r[0] for r in rows}
    assert times[3000] > times[0] == 1 and max(times.values()) <= 4
