"""BPE encoding and decoding by guessing the tokens of a word and verifying the guess.

A sequence of tokens is the encoding of a word exactly when every two
neighbours are, taken alone, encoded as themselves.  So each new word is first
cut greedily into the longest known tokens, all neighbouring pairs of a batch
are checked at once against the pairs already judged, and only words with a
failing pair go through the merge rules one by one.

The vocabulary file is read as data: a lower-casing BPE with word ends and
byte-level symbols.  Special tokens are recognised in the text as such.  Null
texts are encoded as empty ones, which have no tokens.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.wordhash import pieces
from quarry.sources.tables import load

# The split pattern of the vocabulary's word pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Words remembered by a task before it starts afresh; bounds its memory.
REMEMBERED = 250_000
# Bytes of texts encoded at once.
PIECE_BYTES = 1 << 22


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on, in byte order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _held(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Encoder:
    """Encodes and decodes texts with one vocabulary, remembering the words it has met."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(a, b): r for r, (a, b) in enumerate(pairs)}
        self.size = max(self.strings) + 1
        self.longest = max(map(len, self.ids))
        self.symbols = byte_symbols()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.good = self.bad = np.zeros(0, np.int64)  # sorted pairs of ids, judged compatible or not
        self.usable = {s for s in self.ids if self.merge(self._letters(s)) == [s]}
        # What a token adds to the encoded bytes and to the decoded text, which has a blank before each token.
        self.output = {i: (i.to_bytes(4, "little"), " " + s) for i, s in self.strings.items()}
        self.pieces: dict[str, tuple[bytes, str]] = {s: self.output[i] for s, i in self.special.items()}

    @staticmethod
    def _letters(token: str) -> list[str]:
        if token.endswith(WORD_END) and token != WORD_END:
            body = token[:-len(WORD_END)]
            return [*body[:-1], body[-1] + WORD_END]
        return list(token)

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merge rules exactly: the earliest rule first, leftmost first."""
        parts, rank, never = list(parts), self.rank.get, len(self.rank)
        ranks = [rank(p, never) for p in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), never)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), never)
        return parts

    def _guess(self, letters: str) -> list[int] | None:
        """Cut a word, with its end mark, into the longest usable tokens from the left."""
        out, at, n = [], 0, len(letters)
        usable, ids = self.usable, self.ids
        while at < n:
            whole = letters[at:] + WORD_END
            if len(whole) <= self.longest and whole in usable:
                out.append(ids[whole])
                return out
            for end in range(min(n - 1, at + self.longest), at, -1):
                if letters[at:end] in usable:
                    out.append(ids[letters[at:end]])
                    at = end
                    break
            else:
                return None
        return out

    def _judge(self, pairs: np.ndarray) -> None:
        """Learn which of these pairs of tokens are encoded as themselves."""
        fits = np.zeros(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            a, b = self.strings[pair // self.size], self.strings[pair % self.size]
            fits[i] = self.merge(self._letters(a) + self._letters(b)) == [a, b]
        self.good = np.sort(np.concatenate([self.good, pairs[fits]]))
        self.bad = np.sort(np.concatenate([self.bad, pairs[~fits]]))

    def learn(self, pieces: list[str]) -> None:
        """Encode word pieces that have not been met."""
        mapped = ["".join([self.symbols[b] for b in p.encode()]) for p in pieces]
        guesses = [self._guess(m) for m in mapped]
        flat = np.array([i for g in guesses for i in (g or ())], np.int64)
        sizes = np.array([len(g or ()) for g in guesses], np.int64)
        owner = np.repeat(np.arange(len(guesses)), sizes)
        inner = owner[1:] == owner[:-1]
        pairs, of = (flat[:-1] * self.size + flat[1:])[inner], owner[1:][inner]
        new = np.unique(pairs[~(_held(pairs, self.good) | _held(pairs, self.bad))])
        if len(new):
            self._judge(new)
        wrong = sizes == 0
        wrong[of[_held(pairs, self.bad)]] = True
        for i in np.flatnonzero(wrong).tolist():
            m = mapped[i]
            merged = self.merge([*m[:-1], m[-1] + WORD_END])
            guesses[i] = [self.ids[s] for s in merged if s in self.ids]
        self.pieces.update(zip(pieces, map(self._joined, guesses)))

    def _joined(self, ids: list[int]) -> tuple[bytes, str]:
        if len(ids) == 1:
            return self.output[ids[0]]
        found = [self.output[i] for i in ids]
        return b"".join([f[0] for f in found]), "".join([f[1] for f in found])

    def cut(self, text: str) -> list[str]:
        """The word pieces and special tokens of a text, lower-cased and composed."""
        if self.split_special and "<" in text:
            parts = self.split_special.split(text)
            if len(parts) > 1:
                return [p for part in parts for p in ((part,) if part in self.special else self.cut(part))]
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "\u03a3" in text:  # letter by letter, as a final sigma must not depend on its place
                return PIECE.findall("".join(map(str.lower, text)))
        return PIECE.findall(text.lower())

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and the text decoded from them."""
        cut = [self.cut(t) for t in texts]
        met = set().union(*cut)
        if len(self.pieces) > REMEMBERED:
            self.pieces = {p: self.pieces[p] for p in met if p in self.pieces}
            self.pieces.update((s, self.output[i]) for s, i in self.special.items())
        if new := met - self.pieces.keys():
            self.learn(list(new))
        known = self.pieces
        out = []
        for pieces in cut:
            found = [known[p] for p in pieces]
            out.append((b"".join([f[0] for f in found]), "".join([f[1] for f in found])[1:]))
        return out


def read_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> dict:
    """The vocabulary file from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return json.load(file)


def with_tokens(docs: DataFrame, folder: str | None = None, text: str = "text", digest: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, or with ``digest`` only ``n_tokens`` and SHA-256 digests of the two.

    Input columns pass through; one with the name of a new column is replaced.
    """
    new = [T.StructField("n_tokens", T.LongType())]
    new += ([T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())] if digest
            else [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    names = [f.name for f in new]
    keep = [c for c in docs.columns if c not in names]
    shipped = docs.sparkSession.sparkContext.broadcast({"definition": read_definition(folder)})

    def run(batches):
        kept = shipped.value  # stays in the Python worker between tasks, and so do the words met
        if "encoder" not in kept:
            kept["encoder"] = Encoder(kept.pop("definition"))
        encoder = kept["encoder"]
        for batch in batches:
            for lo, hi, _, _ in pieces(batch.column(len(keep)), PIECE_BYTES):
                part = batch.slice(lo, hi - lo)
                counts, first, second = [], [], []
                for ids, decoded in encoder.encode([t or "" for t in part.column(len(keep)).to_pylist()]):
                    counts.append(len(ids) // 4)
                    first.append(hashlib.sha256(ids).hexdigest() if digest else np.frombuffer(ids, "<i4"))
                    second.append(hashlib.sha256(decoded.encode()).hexdigest() if digest else decoded)
                kinds = (pa.string(), pa.string()) if digest else (pa.list_(pa.int32()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(counts, pa.int64()), pa.array(first, kinds[0]),
                     pa.array(second, kinds[1])], [*keep, *names])

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text).alias("_encoded")).mapInArrow(
        run, T.StructType([docs.schema[c] for c in keep] + new))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return with_tokens(load(spark, tables_dir, "documents").select("doc_id", "text"), digest=True).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
