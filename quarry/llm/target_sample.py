"""Draw documents that resemble a target collection, by importance weights over hashed n-grams.

Runs of one to ``longest`` consecutive words are features, each hashed into a
bucket by the CRC-32 of its bytes.  A bucket gains as its share among the target
texts exceeds its share among the documents; a document weighs the mean gain of
its features, and noise that depends on its ``doc_id`` alone turns the highest
scores into a weighted draw without replacement.

Words are looked up by an Aho-Corasick automaton.  Its entries are distinct words
between delimiters and carry CRC and length, from which the CRC of a longer run
follows without touching its bytes.  The automaton holds the most frequent words
of the corpus, ``MAX_WORDS`` at most, so its size does not grow with the input;
the CRC of any other word is taken from its bytes, with the same result.

Null and empty texts have no features, weigh 0 and are too short to be drawn.
A row without a ``doc_id`` is scored, but cannot be drawn and does not count
towards the number of draws.  Rows that share a ``doc_id`` share their noise and
are ranked one after another.  Without target texts every bucket counts as equally
rare there.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.wordhash import per_text, pieces
from quarry.session import cut_lineage
from quarry.sources.tables import load

BUCKETS = 10_000
MIN_WORDS = 20
DRAW_PERCENT = 10
SEED = "2024"
# The automaton's bounds: words in it, and bytes in one of them.
MAX_WORDS = 1 << 16
MAX_WORD_BYTES = 64
# Distinct words that one task counts before it hands them on.
COUNTED_AT_ONCE = 1 << 18
PIECE_BYTES = 1 << 20

# Lower-case ASCII letters, digits and all bytes of other characters stay; the rest are delimiters.
DELIMITED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
IN_WORD = np.frombuffer(DELIMITED, np.uint8) != 32


def delimited(texts: pa.Array) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of whole texts as ``(first, end, bytes, starts)``: lower case, a delimiter around every text."""
    for lo, hi, data, offs in pieces(texts, PIECE_BYTES):
        raw = data.tobytes()
        joined = b" ".join([b"", *(raw[a:b] for a, b in zip(offs[:-1], offs[1:])), b""])
        yield lo, hi, joined.translate(DELIMITED), offs[:-1] + np.arange(1, hi - lo + 1)


def _byte_shifts(n: int) -> list[np.ndarray]:
    """Tables that carry a CRC over 1, 2, 4, ... following bytes, ``n`` of them; each has a row per byte of the CRC."""
    byte = np.arange(256, dtype=np.uint32)
    crc = byte.copy()
    for _ in range(8):
        crc = np.where(crc & 1, (crc >> 1) ^ np.uint32(0xEDB88320), crc >> 1)
    tables = [np.stack([crc, byte, byte << 8, byte << 16]).astype(np.uint32)]
    while len(tables) < n:
        tables.append(_carry(tables[-1], tables[-1]))
    return tables


def _carry(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


class WordCodes:
    """CRC and length of every word of a text, and the buckets of runs of words."""

    def __init__(self, words: list[bytes], longest: int = 1):
        self.longest = longest
        self.shifts = _byte_shifts(32) if longest > 1 else []
        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 8 | len(word))
        self.automaton.make_automaton()

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(crc, length, start)`` of the words of a delimited text."""
        inside = IN_WORD[np.frombuffer(text, np.uint8)]
        edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edge[::2], edge[1::2]
        crc, length = np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.int64)
        if len(self.automaton):
            found = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, found[:, 0])
            crc[at], length[at] = found[:, 1] >> 8, found[:, 1] & 255
        for i in np.flatnonzero(length == 0).tolist():
            word = text[starts[i]:ends[i]]
            crc[i], length[i] = zlib.crc32(word), len(word)
        return crc, length, starts

    def _append(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The CRC of two byte strings in a row, from the CRC of each and the length of the second."""
        for k, table in enumerate(self.shifts[:int(length.max(initial=0)).bit_length()]):
            left = np.where(length >> k & 1, _carry(left, table), left)
        return left ^ right

    def buckets(self, text: bytes, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(bucket, text index)`` of every feature, and the words of each text; ``first`` holds where texts start."""
        crc, length, starts = self.words(text)
        doc = np.searchsorted(first, starts, "right") - 1
        found, owner, run = [crc], [doc], crc
        space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
        spaced = self._append(space, crc, length) if self.longest > 1 else crc
        for size in range(2, min(self.longest, len(crc)) + 1):
            run = self._append(run[:-1], spaced[size - 1:], length[size - 1:] + 1)
            whole = doc[size - 1:] == doc[:len(run)]
            found.append(run[whole])
            owner.append(doc[:len(run)][whole])
        return np.concatenate(found) % BUCKETS, np.concatenate(owner), per_text(np.ones(len(doc)), doc, len(first))


def frequent_words(texts: DataFrame) -> list[bytes]:
    """The most frequent words of the ``text`` column, ``MAX_WORDS`` at most.

    All distinct words are counted.  Which of them are returned decides how fast
    texts are read, never what is found in them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for _, _, text, _ in delimited(batch.column("text")):
                seen.update(text.split())
                if len(seen) > COUNTED_AT_ONCE:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    counts = cut_lineage(texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).withColumn("rank_class", F.floor(4 * F.log2("n"))))
    held, least = 0, None
    for row in counts.groupBy("rank_class").count().orderBy(F.desc("rank_class")).collect():
        held += row["count"]
        if held > MAX_WORDS:
            break
        least = row.rank_class
    if least is None:
        return []
    return [bytes(row.word) for row in counts.where(F.col("rank_class") >= least).select("word").collect()]


def _counted(seen: Counter) -> pa.RecordBatch:
    kept = {word: n for word, n in seen.items() if len(word) <= MAX_WORD_BYTES}
    return pa.RecordBatch.from_arrays(
        [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], names=["word", "n"])


def bucket_counts(texts: DataFrame, words: list[bytes], longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task hands on one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = WordCodes(words, longest), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, text, first in delimited(batch.column("text")):
                total += np.bincount(codes.buckets(text, first)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share among the target to that among the documents."""
    own, target = float(held.sum() + BUCKETS), float(wanted.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * target)))
                     for s, t in zip(held.tolist(), wanted.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, words: list[bytes], longest: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``, the weight being the mean gain of the features, rounded down."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(words, longest)
        for batch in batches:
            for lo, hi, text, first in delimited(batch.column("text")):
                bucket, doc, n_words = codes.buckets(text, first)
                n = per_text(np.ones(len(doc)), doc, hi - lo)
                weight = per_text(gains[bucket], doc, hi - lo) // np.maximum(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[lo:hi], pa.array(n_words), pa.array(n), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def add_noise(weighed: DataFrame) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise from a hash of the ``doc_id``, in thousandths."""
    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))


def rank_highest(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Add ``rank`` to the highest ``percent`` of the rows with enough words; all other rows have none.

    Scores are whole numbers in a range of under 100,000 values, whatever the
    input, so a count per score tells where each score's ranks begin and only rows
    of one score are put in order together.
    """
    able = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    per_score = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(per_score.withColumn("higher", F.coalesce(F.sum("n").over(higher), F.lit(0))))
    draws = (starts.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0] * percent) // 100
    starts = starts.where(F.col("higher") < draws).select("score", "higher")
    lowest = starts.agg(F.min("score")).head()[0]
    top = able & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    ranked = scored.where(top).join(F.broadcast(starts), "score").withColumn("rank", F.when(place <= draws, place).cast("long"))
    rest = scored.where(~top).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(rest.columns).unionByName(rest)


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, percent: int = DRAW_PERCENT,
             min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every row of ``docs``; drawn rows have a rank."""
    words = frequent_words(docs)
    gains = bucket_gains(bucket_counts(docs, words, longest), bucket_counts(target, words, longest))
    return rank_highest(cut_lineage(add_noise(weigh(docs, gains, words, longest))), percent, min_words)


def drawn_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the draw takes, with all their columns; rows that share a ``doc_id`` come together."""
    drawn = resample(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def document_target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by their likeness to the benchmark texts, and rank the tenth that is drawn."""
    return resample(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
