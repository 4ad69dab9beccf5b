import os
import random
import tracemalloc

from quarry.operators import text as X


def _words(spark, words):
    return X.clean_words(spark.createDataFrame([(w,) for w in words], "word string"))


def test_neighbours_and_degree(spark):
    # Invented words, plus case, spaces, repeats, empties and nulls.
    words = ["cold", "cord", "card", "ward", "warm", "zinc", " Cold ", "CARD", "", None]
    nb = X.word_neighbors(_words(spark, words))
    pairs = {(r.word, r.neighbour, r.pos) for r in nb.collect()}
    assert len(pairs) == 8
    assert ("cold", "cord", 2) in pairs and ("cord", "cold", 2) in pairs
    counts = {r.word: r.n_neighbours for r in X.neighbour_counts(nb).collect()}
    assert counts == {"cold": 1, "cord": 2, "card": 2, "ward": 2, "warm": 1}


def test_neighbours_against_brute_force(spark):
    rnd = random.Random(3)
    words = sorted({"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 4))) for _ in range(200)})
    got = {(r.word, r.neighbour, r.pos) for r in X.word_neighbors(_words(spark, words)).collect()}
    want = {(a, b, i) for a in words for b in words if a != b and len(a) == len(b)
            for i in range(len(a)) if sum(x != y for x, y in zip(a, b)) == 1 and a[i] != b[i]}
    assert got == want


def test_shortest_chain(spark):
    nb = X.word_neighbors(_words(spark, ["cold", "cord", "card", "ward", "warm", "zinc", "bold", "bord"]))
    chain = [r.word for r in X.shortest_chain(nb, "cold", "warm").orderBy("step").collect()]
    assert chain == ["cold", "cord", "card", "ward", "warm"]
    assert X.shortest_chain(nb, "cold", "zinc").count() == 0
    assert X.shortest_chain(nb, "cold", "cold").count() == 0
    assert X.shortest_chain(nb, "cold", "nope").count() == 0
    # cold -> bold/cord -> bord: the predecessor of bord is the smaller word one step closer.
    assert [r.word for r in X.shortest_chain(nb, "cold", "bord").orderBy("step").collect()] == ["cold", "bold", "bord"]


def test_suffix_arrays(spark):
    docs = spark.createDataFrame([(1, "banana"), (2, "aaaaaa"), (3, ""), (4, None), (5, "x")], "doc_id bigint, text string")
    got = {}
    for r in X.suffix_arrays(docs).orderBy("doc_id", "rank").collect():
        got.setdefault(r.doc_id, []).append((r.pos, r.lcp))
    assert got[1] == list(zip([5, 3, 1, 0, 4, 2], [0, 1, 3, 0, 0, 2]))
    assert got[2] == list(zip([5, 4, 3, 2, 1, 0], [0, 1, 2, 3, 4, 5]))
    assert got[5] == [(0, 0)] and 3 not in got and 4 not in got


def test_suffix_array_brute_force():
    rnd = random.Random(8)
    for _ in range(200):
        t = "".join(rnd.choice("ab😀") for _ in range(rnd.randint(1, 30)))
        sa, lcp = X.suffix_rows(t)
        want = sorted(range(len(t)), key=lambda i: t[i:])
        assert sa.tolist() == want


def test_longest_repeat(spark):
    docs = spark.createDataFrame([(1, "banana"), (2, "abcd"), (3, "abcab_abcab")], "doc_id bigint, text string")
    got = {r.doc_id: (r.length, r.passage, r.first_pos) for r in X.longest_repeats(docs).collect()}
    assert got[1] == (3, "ana", 1)
    assert got[2] == (0, "", None)
    assert got[3] == (5, "abcab", 0)


def test_long_documents_over_many_tasks_give_the_same_rows(spark):
    rnd = random.Random(4)
    texts = ["banana", "a" * 300, "ab" * 90 + "b", "x", "", None, "short",
             "".join(rnd.choice("ab😀é") for _ in range(400)), "a line that is repeated. " * 9 + "the end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for operator in (X.suffix_arrays, X.longest_repeats):
        want = sorted(map(tuple, operator(docs).collect()))
        assert sorted(map(tuple, operator(docs, long_text=5).collect())) == want


def test_suffixes_of_small_and_large_alphabets_share_the_right_prefixes():
    rnd = random.Random(5)
    for letters in (1, 2, 5, 60, 300, 70_000):
        part = "".join(chr(0x10000 + rnd.randrange(letters)) for _ in range(60))
        text = part + part[:41] + "b" + part
        want = sorted(range(len(text)), key=lambda i: text[i:])
        sa, lcp = X.suffix_rows(text)
        assert sa.tolist() == want
        assert lcp.tolist() == [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(want, want[1:])]


def test_suffix_array_memory_of_a_repetitive_text():
    text = "a line that is repeated. " * 4_000
    tracemalloc.start()
    X.suffix_rows(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 170 * len(text)
