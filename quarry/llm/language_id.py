"""Language identification with a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the
strongest response of each filter in a window feeds a softmax over the
languages.  A convolution over one-hot bytes is a sum of table rows, so both
training and prediction are table look-ups in numpy.

Every text is cut into windows from its first to its last byte, and its score
is the mean over them, weighted by their length.  The network is fitted on at
most ``TRAINING_DOCUMENTS`` labelled texts, with equal shares for all languages,
so that rare ones are learned too.  Texts without a letter, null ones included,
are ``und`` with score 0.  Without any labelled text all are ``und``.  Repeated
rows are each predicted, alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import wordhash as H
from quarry.llm.quality_model import held_out
from quarry.llm.samples import draw
from quarry.sources.tables import load

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
TRAINING_DOCUMENTS = 4_000
STEPS = 700
BATCH = 128
RATE = 0.01
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def windows(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a piece as rows padded with zero bytes, with their text index and length."""
    sizes = np.diff(offs)
    count = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(sizes)), count)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    starts = offs[doc] + place * WINDOW
    length = np.minimum(WINDOW, offs[doc + 1] - starts)
    at = starts[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    return np.where(inside, H.LOWER[data[np.minimum(at, len(data) - 1)]], 0).astype(np.uint8), doc, length


class Network:
    """Filter tables of 256 rows for each place of each width, then one dense layer."""

    def __init__(self, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), classes)).astype(np.float32)
        self.shift = np.zeros(classes, np.float32)

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        out = []
        for table in self.filters:
            w = len(table)
            total = table[0][x[:, :WINDOW - w + 1]]
            for i in range(1, w):
                total += table[i][x[:, i:WINDOW - w + 1 + i]]
            out.append(total)
        return out

    def head(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest + self.bias, 0) @ self.dense + self.shift
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def predict(self, x: np.ndarray, at_once: int = 64) -> np.ndarray:
        """Class probabilities of each window."""
        parts = [np.concatenate([r.max(1) for r in self.responses(x[i:i + at_once])], 1) for i in range(0, len(x), at_once)]
        return self.head(np.concatenate(parts))

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Minimise cross-entropy with Adam over random batches."""
        rng = np.random.default_rng(seed)
        values = [*self.filters, self.bias, self.dense, self.shift]
        first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), BATCH)
            rows, responses = x[pick], self.responses(x[pick])
            peak = [r.argmax(1) for r in responses]
            strongest = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, peak)], 1)
            error = self.head(strongest)
            error[np.arange(BATCH), y[pick]] -= 1
            error /= BATCH
            hidden = np.maximum(strongest + self.bias, 0)
            back = (error @ self.dense.T) * (hidden > 0)
            slopes = []
            for k, (table, p) in enumerate(zip(self.filters, peak)):  # only the strongest place of a filter learns
                slope = np.zeros_like(table)
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    np.add.at(slope[i], (np.take_along_axis(rows, p + i, 1), np.arange(FILTERS)[None, :]), own)
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            for v, g, m, s in zip(values, slopes, first, second):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def train(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[Network | None, list[str]]:
    """Fit a network on labelled texts; also returns the languages in class order."""
    rows = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    rows = draw(rows, limit, "lang").toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return None, names
    data, offs = H.text_buffers(rows["text"].combine_chunks())
    x, doc, length = windows(data[offs[0]:offs[-1]], offs - offs[0])
    y = np.array([names.index(v) for v in rows["lang"].to_pylist()])[doc]
    whole = (length >= WINDOW // 4) | (np.diff(offs)[doc] < WINDOW)
    network = Network(len(names))
    network.fit(x[whole], y[whole])
    return network, names


def identify(docs: DataFrame, network: Network | None, names: list[str], text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document."""
    if network is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shipped = docs.sparkSession.sparkContext.broadcast((network.filters, network.bias, network.dense, network.shift, names))

    def run(batches):
        own = Network.__new__(Network)
        own.filters, own.bias, own.dense, own.shift, languages = shipped.value
        for batch in batches:
            for lo, hi, data, offs in H.pieces(batch.column(1)):
                n = hi - lo
                mean = np.zeros((n, len(languages)))
                if len(data):
                    x, doc, length = windows(data, offs)
                    p = own.predict(x) * length[:, None]
                    for k in range(len(languages)):
                        mean[:, k] = np.bincount(doc, p[:, k], n)
                mean /= np.maximum(np.diff(offs), 1)[:, None]
                letters = np.zeros(len(data) + 1, np.int64)
                np.cumsum(_LETTER[data], out=letters[1:])
                lettered = letters[offs[1:]] > letters[offs[:-1]]
                for i in np.flatnonzero(~lettered & (np.diff(offs) > 0)).tolist():
                    lettered[i] = any(c.isalpha() for c in data[offs[i]:offs[i + 1]].tobytes().decode("utf-8", "replace"))
                best = mean.argmax(1)
                chosen = [languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())]
                scores = np.where(lettered, np.minimum(mean[np.arange(n), best], 1.0), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(chosen, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = load(spark, tables_dir, "documents")
    network, names = train(docs.where(~held_out()))
    return identify(docs, network, names).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
