"""Learned models: accuracy on documents they never saw, rare classes, and the samples they are fitted on."""

import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language_id, quality_model, quality_rules
from quarry.llm.samples import draw

WORD = re.compile("[^\x20\x09-\x0D]+")


def _prose(seed, letters="abcdefghijklm", n=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


def test_draw_shares_and_repeats(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") < 7, "rare").otherwise("common").alias("kind"))
    rows = rows.union(spark.range(5_000).select(F.lit(None).cast("long"), F.lit("common")))
    got = sorted(map(tuple, draw(rows, 400, "kind").collect()), key=str)
    kinds = [kind for _, kind in got]
    assert kinds.count("rare") == 7 and 150 <= kinds.count("common") <= 200 and len(set(got)) == len(got)
    assert got == sorted(map(tuple, draw(rows.repartition(5), 400, "kind").collect()), key=str)
    assert draw(rows.limit(0), 10).count() == 0 and draw(rows, 3).count() <= 3


def test_rare_languages_are_learned(spark):
    rows = [(i, _prose(i), "common") for i in range(3000)]
    rows += [(i, _prose(i, "nopqrstuvwxyz"), "rare") for i in range(3000, 3012)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network, names = language_id.train(table, limit=200)
    unseen = [(i, _prose(i, "nopqrstuvwxyz" if i % 2 else "abcdefghijklm"), None) for i in range(5000, 5040)]
    got = language_id.identify(spark.createDataFrame(unseen, table.schema), network, names).collect()
    assert all(r.lang_pred == ("rare" if r.doc_id % 2 else "common") for r in got)


def test_languages_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out and lang_pred <> 'und'").join(docs, "doc_id")
    right = got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0]
    assert right >= 0.97


def test_quality_of_unseen_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    got = quality_model.document_scores(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    above = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert above >= 0.95


def test_counts_equal_a_plain_version(spark):
    texts = [_prose(1) + "\n" + _prose(2, n=5) + "\n\n" + _prose(2, n=5), "a b c a b c a b c", "x\n x\nx\n\n \n", "#1 $2 %é% <ok>\x0b中文 &|*",
             "", None, "one", "a a a a"]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    for r in quality_rules.score_documents(table).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_copied_documents_are_kept(spark):
    rows = [(i, _prose(i), "en") for i in range(600)]
    rows += [(i, _prose(7), "en") for i in range(1000, 1060)]  # exact copies
    rows += [(i, _prose(8).replace(" ", f" w{i} ", 1), "en") for i in range(2000, 2060)]  # near copies
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality_rules.score_documents(table).where("not kept").count() == 0


def test_passages_hold_every_byte(spark):
    texts = [_prose(1, n=300), " \n lead" + _prose(2), "é 中文 " * 3, " ", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for text in texts:
        parts = [bytes(r.passage).decode() for r in quality_rules.passages(table.where(F.col("text") == text)).collect()]
        assert all(p in text for p in parts) and sum(map(len, set(parts))) <= len(text or "")
    assert sum(len(r.passage) for r in quality_rules.passages(table.limit(1)).collect()) == len(texts[0])
