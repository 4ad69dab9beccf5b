"""Exact copies, filter audits and target samples against reference SQL and plain versions, on invented rows."""

import hashlib
import math
import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_copies, filter_audit, reference_sql, target_sample
from tests.helpers import as_counter, duck

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, run long, part string, score long"


def table(spark, texts, langs=("en", "de", None)):
    """Invented documents; the last columns are named like columns that the operators use."""
    rows = [(i, t, langs[i % len(langs)], "s", -1, 7, 7, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


TEXTS = [
    "one two three", "one  two\tthree", " one two three\n", "onetwothree", "ONE two three", None, "", " \n", "a|b", "word " * 250,
    " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(300)), "ééé ß 中文 中文", "x" * 100_000, "one two three",
    " ".join(f"Capital{i % 90} $" for i in range(20_000)), "a\x1cb\x85c\xa0d",
]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


def compared(spark, tmp_dir, docs, labels, sql, got):
    docs.coalesce(1).write.parquet(f"{tmp_dir}/documents.parquet")
    labels.coalesce(1).write.parquet(f"{tmp_dir}/labels.parquet")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"create view {name} as select * from read_parquet('{tmp_dir}/{name}.parquet/*.parquet')")
    assert as_counter(got.collect()) == as_counter(con.execute(sql).fetchall())


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 40, 2)] + [(9, 1, None)],
                                 "doc_id long, quality int, toxic int")


def audit(docs, labels):
    cells = filter_audit.mask_cells(filter_audit.failed_filters(docs, filter_audit.TEXT_FILTERS), labels, 16)
    return filter_audit.audit_orders(cells, "ABCDE")


def test_odd_texts_equal_the_sql(spark, docs, labels, tmp_dir):
    compared(spark, f"{tmp_dir}/copies", docs, labels, reference_sql.DOCUMENT_COPIES_SQL, exact_copies.exact_copies(docs))
    compared(spark, f"{tmp_dir}/audit", docs, labels, reference_sql.DOCUMENT_FILTER_AUDIT_SQL, audit(docs, labels))


@pytest.mark.parametrize("query, sql", [
    (exact_copies.document_copies, reference_sql.DOCUMENT_COPIES_SQL),
    (filter_audit.document_filter_audit, reference_sql.DOCUMENT_FILTER_AUDIT_SQL)])
def test_tables_equal_the_sql(spark, data_dir, query, sql):
    folder = f"{data_dir}/sf0.001"
    assert as_counter(query(spark, folder).collect()) == as_counter(duck(folder, sql, ["documents", "labels"]))


def test_a_text_over_many_ranges_is_one_group(spark):
    rows = table(spark, ["the same text"] * 400 + ["another"] * 2 + [f"text {i}" for i in range(50)])
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        marked = exact_copies.sorted_runs(rows).cache()
        assert marked.where(F.col("text_sha256") == hashlib.sha256(b"thesametext").hexdigest()).select("range_no").distinct().count() > 5
        got = exact_copies.exact_copies(rows).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {(r.keep_id, r.group_size) for r in got if r.doc_id < 402} == {(0, 400), (400, 2)}
    assert sorted(r.doc_id for r in got if r.kept) == [0, 400, *range(402, 452)] and len(got) == 452


def test_copies_without_ids_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a b"), (3, "ab"), (3, "ab"), (5, "a b"), (None, None)], "doc_id long, text string")
    got = exact_copies.exact_copies(rows).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.kept)) for r in got) == [
        "(3, 5, 4, False)", "(3, 5, 4, False)", "(5, 5, 4, True)", "(None, 5, 4, False)", "(None, None, 1, True)"]


def test_audit_of_rows_that_share_an_id(spark, labels):
    rows = spark.createDataFrame([(1, "x", "en"), (1, "x", "en"), (2, "x", "en"), (None, "x", "en"), (None, "x", "en")],
                                 "doc_id long, text string, lang string")
    got = audit(rows, labels.union(labels)).where("filter_order = 'EABCD'").orderBy("step").collect()
    assert [(r.kept, r.removed) for r in got] == [(4, 1), (0, 4), (0, 0), (0, 0), (0, 0)]


def test_empty_tables(docs, labels):
    none = docs.limit(0)
    assert exact_copies.exact_copies(none).count() == 0
    assert audit(none, labels.limit(0)).count() == 0
    assert target_sample.resample(none, none).count() == 0
    assert {r.weight for r in target_sample.resample(docs.where("text is null"), none).collect()} == {0}


def plain_sample(texts, target, longest, percent, min_words):
    """The draw, feature by feature."""
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    own, wanted = [features(t) for t in texts], [features(t) for t in target]
    s, t = [0] * 10_000, [0] * 10_000
    for counts, side in ((s, own), (t, wanted)):
        for _, found in side:
            for b in found:
                counts[b] += 1
    rows = []
    for i, (n_words, found) in enumerate(own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for place, row in enumerate(able[:len(able) * percent // 100]):
        row[5] = place + 1
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("longest, most_words", [(1, 1 << 16), (1, 3), (3, 40), (2, 0)])
def test_sample_equals_a_plain_version(spark, docs, monkeypatch, longest, most_words):
    monkeypatch.setattr(target_sample, "MAX_WORDS", most_words)
    target = ["w1 w2 w3 one two", None, "Capital7 capital8 中文"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = target_sample.resample(docs, rows, longest, percent=50, min_words=3).orderBy("doc_id").collect()
    want = plain_sample(TEXTS, target, longest, 50, 3)
    assert [tuple(r) for r in got] == want
    drawn = target_sample.drawn_documents(docs, rows, longest=longest, percent=50, min_words=3)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r[0] for r in want if r[5]}


def test_sample_ranks_repeated_and_unnamed_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2 + [(2, "short")], "doc_id long, text string")
    got = target_sample.resample(rows, rows, percent=70).collect()
    assert sorted((r["rank"] for r in got if r["rank"])) == [1, 2] and len(got) == 6
    assert {r.doc_id for r in got if r["rank"]} == {1}
