"""The whole pipeline on a small invented corpus: what each stage takes out and what it leaves."""

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "this invented notice stands in two of the documents"


def _prose(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklm"), rng.integers(2, 8))) for _ in range(n))


def test_stages_follow_each_other(spark):
    texts = {i: _prose(i) for i in range(40)}
    texts[3] += "\n" + NOTICE
    texts[5] += "\n" + NOTICE
    texts[50] = " ".join(texts[7].split()[:-1]) + " changed in several last words"  # a near copy
    texts |= {60: "again and again " * 40, 61: "few words", 62: "", 63: None}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()], SCHEMA)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "").cache()
        if name != "tokens":
            assert out.columns == docs.columns
        seen[name] = {r.doc_id: r for r in out.collect()}
        docs = out
    clean = set(range(40))
    assert set(seen["quality rules"]) == clean | {50}
    assert set(seen["line dedup"]) == clean | {50}
    assert [NOTICE in seen["line dedup"][i].text for i in (3, 5)] == [True, False]
    assert all(r.n_chars == len(r.text) for r in seen["line dedup"].values())
    assert set(seen["near duplicates"]) == clean
    assert set(seen["tokens"]) == set(seen["source mix"]) <= clean
