"""Quality rules: plain text statistics and n-gram perplexity bands per language.

A modified Kneser-Ney model over four-grams of character classes is counted by
Spark from every text.  Clean prose of one language has nearly the same
perplexity everywhere, while markup, tables, shouting and loops fall outside
that band on one side or the other, so each language gets a lower and an upper
bound from the quartiles of its own documents, however few they are.  Documents
without a language have no band, and the base rule alone decides on them.

The model counts each different passage once, so that neither copies, near copies
nor loops become more predictable than other prose, and clean documents stay
however often they occur.

There are 64 character classes, so at most 64**4 four-grams exist whatever the
size of the corpus; that bounds the model that is sent to the executors.

Null and empty texts have no words, fail the base rule and are not kept.  Input
columns pass through; the statistics take the names in ``STATISTICS``, and an
input column of such a name is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import wordhash as H
from quarry.session import cut_lineage
from quarry.sources.tables import load

ORDER = 4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A passage ends after one word in so many, chosen by the word itself, so that near copies share their passages.
PASSAGE_WORDS = 16
# Half-width of a band beyond the quartiles: so many interquartile ranges, and at least this share of the median.
BAND_RANGES = 5.0
BAND_LEAST = 0.08
# So many bands are sent to every executor; more are joined by language.
SENT_BANDS = 100_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (*COUNTS, "log_perplexity")


def _classes() -> np.ndarray:
    """Character class of each byte: letters by case, digits, a few marks, symbols, and five for other scripts."""
    out = np.full(256, 58, np.uint32)
    out[97:123] = np.arange(26)
    out[65:91] = np.arange(26, 52)
    out[48:58] = 52
    out[[9, 11, 12, 13, 32]] = 53
    out[10] = 54
    out[ord(".")] = 55
    out[ord(",")] = 56
    out[[ord(c) for c in "'\"-:;?()"]] = 57
    out[128:192] = 59 + np.arange(64) % 4
    out[192:] = 63
    return out


CLASSES = _classes()
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def four_grams(data: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """The class four-gram ending at each byte, 24 bits; what precedes a text counts as blanks."""
    n = len(data)
    padded = np.full(n + ORDER - 1, 53, np.uint32)
    padded[ORDER - 1:] = CLASSES[data]
    code = np.zeros(n, np.uint32)
    for i in range(ORDER):
        code = code * np.uint32(64) + padded[i:i + n]
    starts = offs[:-1][np.diff(offs) > 0]
    for k in range(ORDER - 1):  # the first bytes of a text must not see the text before
        at = starts[starts + k < n] + k
        own = np.uint32((1 << (6 * (k + 1))) - 1)
        blanks = sum(53 << (6 * j) for j in range(k + 1, ORDER))
        code[at] = (code[at] & own) | np.uint32(blanks)
    return code


def passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(passage)``: the different passages of all texts; every byte of a text lies in one."""

    def cut(batches):
        table = H.Powers()
        for batch in batches:
            for _, _, data, offs in H.pieces(batch.column(0)):
                starts, ends, _ = H.runs(~H.SPACE[data], offs)
                last = H.span_hashes(data, starts, ends, table) % np.uint64(PASSAGE_WORDS) == 0
                edges = np.unique(np.concatenate([offs, starts[1:][last[:-1]]])).astype(np.int32)
                own = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([own], ["passage"])

    return docs.select(text).mapInArrow(cut, "passage binary").distinct()


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n)``: how often each four-gram occurs in the different passages of all texts."""

    def count(batches):
        for batch in batches:
            found = [np.unique(four_grams(data, offs), return_counts=True)
                     for _, _, data, offs in H.pieces(batch.column(0))]
            grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            n = np.bincount(where, weights=np.concatenate([c for _, c in found]), minlength=len(grams))
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.astype(np.int32)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return passages(docs, text).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted grams with their interpolated, modified Kneser-Ney log-probabilities."""
    order = np.argsort(grams)
    levels = {ORDER: (grams[order].astype(np.int64), counts[order].astype(float))}
    for k in range(ORDER - 1, 0, -1):  # below the top, a gram counts the different symbols seen before it
        seen, n = np.unique(levels[k + 1][0] & ((1 << 6 * k) - 1), return_counts=True)
        levels[k] = seen, n.astype(float)
    keys, n = levels[1]
    p = (n + 0.5) / (n.sum() + 32)
    for k in range(2, ORDER + 1):
        lower_keys, lower_p = keys, p
        keys, n = levels[k]
        n1, n2, n3, n4 = (max(1, int((n == i).sum())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        steps = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        discount = np.clip(steps, 0.1, [0.9, 1.8, 2.7])[np.minimum(n, 3).astype(int) - 1]
        _, context = np.unique(keys >> 6, return_inverse=True)
        total = np.bincount(context, weights=n)
        spare = np.bincount(context, weights=discount) / total
        below = lower_p[np.searchsorted(lower_keys, keys & ((1 << 6 * (k - 1)) - 1))]
        p = (n - discount) / total[context] + spare[context] * below
    return keys.astype(np.uint32), np.log(p).astype(np.float32)


def train(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The perplexity model of a corpus; the grams brought back are bounded by 64**4."""
    counted = count_grams(docs, text).toPandas()
    if counted.empty:
        return np.zeros(1, np.uint32), np.zeros(1, np.float32)
    return kneser_ney(counted["gram"].to_numpy(), counted["n"].to_numpy())


def text_statistics(data: np.ndarray, offs: np.ndarray, table: H.Powers) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a piece."""
    n = len(offs) - 1
    blank = H.SPACE[data]
    starts, ends, doc = H.runs(~blank, offs)
    words = H.span_hashes(data, starts, ends, table)
    sums = np.zeros((3, len(data) + 1), np.int64)
    np.cumsum(~blank & ((data & 0xC0) != 0x80), out=sums[0, 1:])
    np.cumsum(SYMBOLS[data], out=sums[1, 1:])
    np.cumsum(~blank, out=sums[2, 1:])

    windows, at = H.window_hashes(words, doc, 3)
    again = np.zeros(len(words), bool)
    if len(at):
        keys = H.mix(windows + doc[at].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.flatnonzero(np.append(same, False) | np.append(False, same))]]
        for i in range(3):
            again[twice + i] = True

    first, last, owner = H.runs(data != 10, offs)
    lines = np.flatnonzero(sums[2][last] > sums[2][first])
    keys = H.mix(H.span_hashes(data, first[lines], last[lines], table) + owner[lines].astype(np.uint64))
    order = np.argsort(keys)
    repeated = lines[order[1:][keys[order][1:] == keys[order][:-1]]]
    return {
        "n_words": np.bincount(doc, minlength=n),
        "word_chars": sums[0][offs[1:]] - sums[0][offs[:-1]],
        "n_symbols": sums[1][offs[1:]] - sums[1][offs[:-1]],
        "n_dup_lines": np.bincount(owner[repeated], minlength=n),
        "n_repeat_words": np.bincount(doc[again], minlength=n),
    }


def with_statistics(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS``; ``keep`` names the input columns to carry along."""
    keep = [c for c in (docs.columns if keep is None else keep) if c not in STATISTICS]
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField("log_perplexity", T.DoubleType())])

    def score(batches):
        grams, logs = shipped.value
        table = H.Powers()
        for batch in batches:
            for lo, hi, data, offs in H.pieces(batch.column(len(keep))):
                stats = text_statistics(data, offs, table)
                at = np.minimum(np.searchsorted(grams, four_grams(data, offs)), len(grams) - 1)
                total = np.zeros(len(data) + 1)
                np.cumsum(logs[at], dtype=float, out=total[1:])
                stats["log_perplexity"] = (total[offs[:-1]] - total[offs[1:]]) / np.maximum(np.diff(offs), 1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(lo, hi - lo).columns[:len(keep)], *(pa.array(stats[c]) for c in STATISTICS)],
                    [*keep, *STATISTICS])

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("_scored")).mapInArrow(score, schema)


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def perplexity_bands(scored: DataFrame, lang: str = "lang") -> DataFrame:
    """``(band_lang, lowest, highest)`` per language from documents that pass the base rule."""
    good = scored.where(~base_failed() & F.col(lang).isNotNull())
    q = good.groupBy(F.col(lang).alias("band_lang")).agg(
        F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q"))
    width = F.greatest(BAND_RANGES * (F.col("q")[2] - F.col("q")[0]), BAND_LEAST * F.col("q")[1])
    return cut_lineage(q.select("band_lang", (F.col("q")[0] - width).alias("lowest"), (F.col("q")[2] + width).alias("highest")))


def judge(scored: DataFrame, bands: DataFrame, lang: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: the base rule holds and the perplexity lies in the band of the language, if any."""
    if bands.count() <= SENT_BANDS:
        bands = F.broadcast(bands)
    inside = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return (scored.join(bands, F.col(lang) == F.col("band_lang"), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .drop("band_lang", "lowest", "highest"))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics, whether the base rule failed, and whether it is kept."""
    scored = cut_lineage(with_statistics(docs, train(docs), keep=["doc_id", "lang"]))
    return judge(scored, perplexity_bands(scored)).select(
        "doc_id", *STATISTICS, "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns; texts are scored again rather than shuffled."""
    model = train(docs)
    bands = perplexity_bands(with_statistics(docs, model, keep=["lang"]))
    own = docs.columns
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), "text", "lang")
    judged = judge(with_statistics(packed, model, keep=["row", "lang"]), bands)
    return judged.where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return score_documents(load(spark, tables_dir, "documents"))
