"""Each operator on small invented tables: odd rows, ties, and a plain version to compare with."""

import os
import re

import numpy as np
import pytest

from quarry.llm import (
    byte_bpe, embedding_links, minhash, mixing, private_data, quality_rules, sharding,
)

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, finish string, kept string, size string"


def _prose(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklm"), rng.integers(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with nulls, empty, one-word and long texts, copies, and columns named like results."""
    line = "this invented line is long enough to be compared with others"
    texts = [_prose(1), _prose(1), _prose(2) + "\n" + line, _prose(3) + "\n" + line, None, "", "  ", "one", "één ß 中文",
             _prose(4, 20_000), "again and again " * 40, _prose(1) + " more"]
    rows = [(i, t, None if i == 2 else "en", None if i == 3 else f"s{i % 3}", 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def quality_rules_path(spark):
    from quarry.session import scratch_path

    return scratch_path(spark, "slot_map")


@pytest.mark.parametrize("stage", [quality_rules.keep_good, minhash.keep_first, mixing.mixed_documents])
def test_filters_keep_the_columns(docs, stage):
    assert stage(docs).columns == docs.columns
    assert stage(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert [r.taken for r in sorted(rows)] == [r.taken for r in sorted(mixing.mix(docs).collect())]
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)


def test_mix_equals_a_plain_queue(spark):
    # Invented texts of 0 to 39 words, and one that holds most words of its source.
    sizes = [(i * 7) % 40 for i in range(60)] + [900]
    table = spark.createDataFrame([(i, "w " * n, "abc"[i % 3]) for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    rows = mixing.mix(table).collect()
    targets, stream = {r.source: r.target for r in rows}, []
    for source, target in targets.items():
        served = 0
        for r in [r for r in rows if r.source == source] * 2:
            for _ in range(r.size):
                served += 1
                stream.append((served / target, r.doc_id))
    taken = [doc for _, doc in sorted(stream)[:round(1.5 * sum(sizes))]]
    assert sum(abs(r.taken - taken.count(r.doc_id)) for r in rows) <= 2  # words of equal finish time may change places


def test_rebalancing_moves_little():
    held = np.random.default_rng(0).integers(1, 100, (sharding.SLOTS, sharding.GRAINS))
    before = sharding.balance(held, 8)
    after = sharding.balance(held, 9, before)
    size = np.bincount(after.ravel(), held.ravel())
    assert size.max() < 1.02 * size.mean() and held[before != after].sum() < 0.13 * held.sum()


def test_rare_and_unnamed_languages_are_kept(spark):
    # Invented prose; the rare language uses letters that the common one lacks.
    rare = str.maketrans("abcdefghijklm", "nopqrstuvwxyz")
    rows = [(i, _prose(i), "common") for i in range(1100)]
    rows += [(2000, _prose(2000).translate(rare), "rare"), (2001, _prose(2001).translate(rare), None), (2002, "few words", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_rules.score_documents(table).where("kept").collect()}
    assert {2000, 2001} <= kept and 2002 not in kept
    assert {r.doc_id for r in quality_rules.keep_good(table).collect()} == kept


def test_surrogates_hide_and_agree(spark):
    # Invented people, numbers and addresses.
    rows = [(1, "Mrs. Anna Lund, a.lund@mail.example.com, 4000123412341234, +1 (555) 010-0199"),
            (2, "Frau Lund wrote A.Lund@mail.example.com from 10.20.30.40"), (3, "nothing here")]
    out = [r.text for r in private_data.with_surrogates(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for secret in ("Lund", "lund@", "4000123412341234", "010-0199", "10.20.30.40"):
        assert not any(secret in t for t in out)
    assert out[2] == "nothing here"
    mails = [re.search(r"\S+@[\w.]+", t)[0].lower() for t in out[:2]]
    assert mails[0].rstrip(",") == mails[1]
    assert out[0].split(",")[0].split()[-1] == out[1].split()[1]


def test_known_names_go_everywhere(spark):
    # Invented people, numbers and addresses.
    rows = [(1, "Mrs. Anna Lund came. Anna Lund left; Lund's coat stayed."), (2, "Dr. Ola Dahl, 555 010 0199, 2001:db8::17"),
            (None, "Mr. Berg met Berg"), (None, "A Berg is a hill"), (3, "Anna is not named here")]
    out = [r.text for r in private_data.with_surrogates(
        spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()]
    assert not any(w in " ".join(out[:3]) for w in ("Anna", "Lund", "Ola", "Dahl", "0199", "db8", "Berg"))
    given, family = out[0].split()[1:3]
    assert out[0] == f"Mrs. {given} {family} came. {given} {family} left; {family}'s coat stayed."
    assert out[3:] == [rows[3][1], rows[4][1]]
    with pytest.raises(ValueError):
        private_data.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "")


def test_short_addresses_never_run_out(spark):
    rows = spark.range(10_000).selectExpr(
        "id as doc_id", "concat_ws('.', id div 1000, id div 100 % 10, id div 10 % 10, id % 10) as text")
    out = [r.text for r in private_data.with_surrogates(rows, "k").collect()]
    assert len(set(out)) == 10_000 and not set(out) & {r.text for r in rows.collect()}


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [r.text or "" for r in docs.collect()] + ["ΣΑΣ café <|endoftext|>x it's 12'LL", "a\x1cb\x85c\xa0d"]
    own = byte_bpe.Encoder(byte_bpe.read_definition()).encode(texts)
    for text, (ids, decoded) in zip(texts, own):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("block", [minhash.BLOCK, 4])
def test_near_duplicates_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(120):
        words = _prose(i % 6, 60).split()
        for at in rng.integers(0, 60, i % 9):
            words[at] = "changed"
        rows.append((i, " ".join(words)))
    sets = [frozenset(zip(w, w[1:])) for w in (WORD.findall(t) for _, t in rows)]
    root = list(range(120))
    for _ in range(120):
        new = [min(root[j] for j in range(120) if 100 * len(a & sets[j]) >= 80 * len(a | sets[j])) for a in sets]
        if new == root:
            break
        root = new
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash.near_duplicates(table, size=2, block=block).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 8)).repeat(5, 0) + rng.normal(size=(200, 8)) * 0.1
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = ((unit @ unit.T) >= 0.9).sum(1) - 1
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    got = embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert sum(r.n_links for r in got[:200]) >= 0.97 * want.sum()
    assert all(r.n_links <= w for r, w in zip(got, want)) and all(r.kept and r.n_links == 0 for r in got[200:])


def test_links_count_for_both_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 16)).repeat(4, 0)
    x += rng.normal(size=x.shape) * rng.uniform(0.05, 0.35, (len(x), 1))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = np.concatenate([(part @ unit.T >= 0.9).sum(1) for part in np.array_split(unit, 12)]) - 1
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    got = np.array([r.n_links for r in embedding_links.near_vectors(table).orderBy("vec_id").collect()])
    assert (got <= want).all() and got.sum() >= 0.97 * want.sum() and got.sum() % 2 == 0


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, i / 100, 0.0, 0.0]) for i in range(6)] + [(i, [1.0, i / 100, 0.0]) for i in range(10, 13)]
    rows += [(20, [2.0]), (21, [3.0]), (22, [-1.0]), (30, [1.0, 0.0])]
    got = embedding_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (5, 0) for i in range(6)}, **{i: (2, 10) for i in range(10, 13)},
        20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (0, 30)}
