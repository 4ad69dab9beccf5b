"""Quality scores from histogram gradient-boosted trees over text statistics.

The statistics of every text are computed once, in vectorised passes.  The
trees are fitted with numpy on at most ``TRAINING_ROWS`` labelled documents and
flattened into arrays, so that scoring walks all rows of a batch down all trees
level by level.

Labels serve only for fitting; language, source and identifier are never
inputs.  Null and empty texts are scored by statistics of zero.  Without any
label every score is one half.  Repeated rows are each scored, alike; copies with
the same statistics and label count once in fitting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import wordhash as H
from quarry.llm.quality_rules import text_statistics
from quarry.llm.samples import draw
from quarry.session import cut_lineage
from quarry.sources.tables import load

TRAINING_ROWS = 40_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
THRESHOLD = 0.3

_UPPER, _DIGIT, _MARK, _LOUD = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LOUD[[33, 63]] = True

FEATURES = (
    "log_words", "letters_a_word", "symbols_a_word", "repeated_lines", "repeated_words", "capitals", "digits", "marks",
    "loud_marks", "other_scripts", "distinct_words", "same_as_last_word", "words_a_line", "log_lines",
)


def features(data: np.ndarray, offs: np.ndarray, table: H.Powers) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares are of words, lines or bytes."""
    n = len(offs) - 1
    counted = text_statistics(data, offs, table)
    starts, ends, doc = H.runs(~H.SPACE[data], offs)
    words = H.span_hashes(H.LOWER[data], starts, ends, table)
    order = np.lexsort((words, doc))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    echo = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    lines = np.bincount(H.runs(data != 10, offs)[2], minlength=n)

    def bytes_in(kind: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(kind, out=total[1:])
        return total[offs[1:]] - total[offs[:-1]]

    n_words = np.maximum(counted["n_words"], 1)
    size = np.maximum(np.diff(offs), 1)
    return np.stack([
        np.log1p(counted["n_words"]), counted["word_chars"] / n_words, counted["n_symbols"] / n_words,
        counted["n_dup_lines"] / np.maximum(lines, 1), counted["n_repeat_words"] / n_words, bytes_in(_UPPER[data]) / size,
        bytes_in(_DIGIT[data]) / size, bytes_in(_MARK[data]) / size, bytes_in(_LOUD[data]) / size,
        bytes_in(data > 127) / size, np.bincount(doc[order][new], minlength=n) / n_words,
        np.bincount(doc[1:][echo], minlength=n) / n_words, counted["n_words"] / np.maximum(lines, 1), np.log1p(lines)], 1)


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, features)`` for every document."""

    def run(batches):
        table = H.Powers()
        for batch in batches:
            for lo, hi, data, offs in H.pieces(batch.column(1)):
                x = features(data, offs, table)
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[lo:hi], lists], ["doc_id", "features"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, features array<double>")


class Trees:
    """Boosted trees of one depth as flat arrays; node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, rate: float = RATE):
        inner, self.depth = 2 ** depth - 1, depth
        self.feature = np.zeros((trees, inner), np.int64)
        self.limit = np.full((trees, inner), np.inf)
        self.value = np.zeros((trees, inner + 1))
        share = np.clip(y.mean(), 0.001, 0.999) if len(y) else 0.5
        self.base = float(np.log(share / (1 - share)))
        if len(y) < 2 or y.min() == y.max():
            return
        edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(x.shape[1])]
        binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
        score = np.full(len(y), self.base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                self._split(t, level, node, binned, edges, slope, bend)
                at = node + 2 ** level - 1
                right = x[np.arange(len(x)), self.feature[t, at]] > self.limit[t, at]
                node = 2 * node + right
            width = 2 ** depth
            self.value[t] = rate * np.bincount(node, slope, width) / (np.bincount(node, bend, width) + 1)
            score += self.value[t, node]

    def _split(self, t, level, node, binned, edges, slope, bend) -> None:
        """Give every node of a level the split with the largest gain over the bin histograms."""
        width = 2 ** level
        best = np.full(width, 1e-6)
        for f, edge in enumerate(edges):
            if not len(edge):
                continue
            cell = node * BINS + binned[:, f]
            g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS) for v in (slope, bend))
            left_g, left_h = g.cumsum(1)[:, :len(edge)], h.cumsum(1)[:, :len(edge)]
            all_g, all_h = g.sum(1)[:, None], h.sum(1)[:, None]
            gain = left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g ** 2 / (all_h + 1)
            gain[(left_h < 1) | (all_h - left_h < 1)] = 0
            at = gain.argmax(1)
            top = gain[np.arange(width), at]
            won = np.flatnonzero(top > best)
            best[won] = top[won]
            self.feature[t, won + width - 1] = f
            self.limit[t, won + width - 1] = edge[at[won]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        tree, row = np.arange(len(self.value))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.value)), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - len(self.feature[0])].sum(1)))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its identifier, never serves for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per document, from labels ``(doc_id, quality)``."""
    described = cut_lineage(with_features(docs))
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").alias("label"))
    rows = draw(described.where(~held_out()).join(known, "doc_id").select("features", "label"), training_rows).toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    model = Trees(x, rows["label"].to_numpy().astype(float))
    arrays = (model.depth, model.base, model.feature, model.limit, model.value)
    shipped = docs.sparkSession.sparkContext.broadcast(arrays)

    def run(batches):
        trees = Trees.__new__(Trees)
        trees.depth, trees.base, trees.feature, trees.limit, trees.value = shipped.value
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                own = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(trees.predict(own))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(run, f"doc_id {kind}, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return score(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
