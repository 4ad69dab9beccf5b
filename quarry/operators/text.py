"""Word-ladder graphs and per-document suffix arrays.

Word neighbours are found by blocking: each word is written once per position
with that position blanked out, and words sharing ``(position, prefix,
suffix)`` differ exactly there.  A block holds at most one word per letter, so
the self-join emits only true neighbour pairs.

Suffix arrays of documents up to ``LONG_TEXT`` characters are built inside tasks
with NumPy (several characters packed into one number, prefix doubling, then the longest
common prefixes from the stored rank levels), so they need no shuffle.  Longer documents are spread
over many tasks by ``quarry.operators.suffixes``.  Every text is processed whole.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.suffixes import long_suffix_arrays
from quarry.session import cut_lineage as _cut

# Functions of this module run inside Python tasks; ship them with the tasks by
# value so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters up to which one task handles a document on its own.
LONG_TEXT = 1 << 20


def clean_words(words: DataFrame, col: str = "word") -> DataFrame:
    """Words trimmed of white space and lower-cased; nulls, empty strings and repeats dropped."""
    w = F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))
    return words.select(w.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def word_neighbors(words: DataFrame) -> DataFrame:
    """``(word, neighbour, pos)`` for distinct equal-length words differing at exactly one position."""
    w = words.select("word", F.char_length("word").alias("n"))
    blanks = w.select("word", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
    blanks = blanks.select("word", "pos", F.substring("word", 1, F.col("pos")).alias("pre"),
                           F.expr("substring(word, pos + 2)").alias("post"))
    a = blanks.alias("a")
    b = blanks.select(F.col("word").alias("neighbour"), "pos", "pre", "post")
    return a.join(b, ["pos", "pre", "post"]).where(F.col("word") != F.col("neighbour")).select(
        "word", "neighbour", F.col("pos").cast("int").alias("pos"))


def neighbour_counts(neighbours: DataFrame) -> DataFrame:
    return neighbours.groupBy("word").agg(F.count(F.lit(1)).alias("n_neighbours"))


def shortest_chain(neighbours: DataFrame, first: str, second: str) -> DataFrame:
    """``(step, word)`` of a fewest-hop chain from ``first`` to ``second``; empty when none or equal.

    Breadth-first levels from ``first`` are frontier joins against the edge
    table with an anti join against visited words.  Walking back from
    ``second``, each word's predecessor is the smallest word one level closer.
    """
    spark = neighbours.sparkSession
    first, second = first.strip().lower(), second.strip().lower()
    schema = "step int, word string"
    if first == second:
        return spark.createDataFrame([], schema)
    present = neighbours.select("word").union(neighbours.select("neighbour")).where(
        F.col("word").isin(first, second)).distinct().count()
    if present < 2:
        return spark.createDataFrame([], schema)
    e = neighbours.select("word", "neighbour")
    level = spark.createDataFrame([(first, 0)], "word string, level int")
    visited = level
    frontier = level
    depth = 0
    found = False
    while True:
        depth += 1
        nxt = frontier.join(e, "word").select(F.col("neighbour").alias("word")).distinct()
        nxt = nxt.join(visited, "word", "left_anti").withColumn("level", F.lit(depth))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        visited = _cut(visited.unionByName(nxt))
        frontier = nxt
        if not nxt.where(F.col("word") == second).isEmpty():
            found = True
            break
    if not found:
        return spark.createDataFrame([], schema)
    chain = [second]
    cur = second
    for lv in range(depth - 1, -1, -1):
        prev = (e.where(F.col("neighbour") == cur).join(visited.where(F.col("level") == lv), "word")
                .agg(F.min("word")).collect()[0][0])
        chain.append(prev)
        cur = prev
    chain.reverse()
    return spark.createDataFrame(list(enumerate(chain)), schema)


# --- suffix arrays -------------------------------------------------------------

def _packed(codes: np.ndarray) -> tuple[np.ndarray, int, int]:
    """The first characters of every suffix in one number that sorts as they do, how many those are, and their bits.

    One more number, for the empty suffix, is 0, as is the place of each character after the end.
    """
    letters, inner = np.unique(codes, return_inverse=True)
    bits = len(letters).bit_length()
    width = 64 // bits
    padded = np.zeros(len(codes) + width, np.uint64)
    padded[:len(codes)] = inner + 1
    keys = np.zeros(len(codes) + 1, np.uint64)
    for i in range(width):
        keys = keys << np.uint64(bits) | padded[i:i + len(keys)]
    return keys, width, bits


def _suffix_array(keys: np.ndarray, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling; also the ranks by the first ``width``, 2 * ``width``, ... characters.

    A rank is the place of the first suffix that begins alike.  Each round sorts only
    the suffixes that still share theirs.
    """
    n = len(keys) - 1
    sa = np.argsort(keys[:n])
    order, at, suffixes = keys[sa], np.arange(n), sa
    rank = np.full(n + 1, -1, np.int32)
    levels = []
    while True:
        first = np.ones(len(at) + 1, bool)
        first[1:-1] = order[1:] != order[:-1]
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(first[:-1], at, 0))
        shared = ~(first[:-1] & first[1:])
        if not shared.any():
            return sa, levels
        levels.append(rank)
        at, suffixes = at[shared], suffixes[shared]
        following = rank[np.minimum(suffixes + (width << len(levels) - 1), n)]
        order = rank[suffixes].astype(np.int64) * (n + 1) + following + 1
        by_order = np.argsort(order)
        order, suffixes = order[by_order], suffixes[by_order]
        sa[at] = suffixes


def _lcp(sa: np.ndarray, levels: list[np.ndarray], keys: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Common prefix length of each suffix with the one before it: in ever shorter steps, then inside the keys."""
    a, b = sa[1:].copy(), sa[:-1].copy()
    if levels:
        alike = np.flatnonzero(levels[0][a] == levels[0][b])
        i, j = a[alike], b[alike]
        for h in range(len(levels) - 1, -1, -1):
            step = np.where(levels[h][i] == levels[h][j], width << h, 0)
            i, j = i + step, j + step
        a[alike], b[alike] = i, j
    differ = keys[a] ^ keys[b]
    lcp = np.zeros(len(sa), np.int64)
    lcp[1:] = a - sa[1:]
    for left in range(1, width):
        lcp[1:] += differ < np.uint64(1 << bits * left)
    return lcp


def code_points(text: str) -> np.ndarray:
    """The Unicode code points of ``text`` as an integer array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)


def suffix_rows(text: str) -> tuple[np.ndarray, np.ndarray]:
    keys, width, bits = _packed(code_points(text))
    sa, levels = _suffix_array(keys, width)
    return sa, _lcp(sa, levels, keys, width, bits)


def _long_texts(docs: DataFrame, id_col: str, text_col: str, long_text: int) -> DataFrame | None:
    """``(text_no, doc_id, text)`` of the texts over ``long_text`` characters, or None if there are none."""
    found = docs.where(F.char_length(text_col) > long_text)
    if found.isEmpty():
        return None
    return _cut(found.select(F.monotonically_increasing_id().alias("text_no"), F.col(id_col).cast("bigint").alias("doc_id"),
                             F.col(text_col).alias("text")))


def suffix_arrays(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_text: int = LONG_TEXT) -> DataFrame:
    """``(doc_id, rank, pos, lcp)`` for every suffix of every non-empty text."""
    rows = _suffix_arrays_in_tasks(docs.where(F.char_length(text_col) <= long_text), id_col, text_col)
    long = _long_texts(docs, id_col, text_col, long_text)
    if long is None:
        return rows
    numbered = long_suffix_arrays(long).join(long.select("text_no", "doc_id"), "text_no")
    return rows.unionByName(numbered.select("doc_id", "rank", "pos", "lcp"))


def _suffix_arrays_in_tasks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def build(batches):
        import pyarrow as pa

        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            for doc_id, text in zip(ids, texts):
                if text is None or len(text) == 0:
                    continue
                sa, lcp = suffix_rows(text)
                n = len(sa)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc_id, dtype=np.int64)), pa.array(np.arange(n, dtype=np.int64)),
                     pa.array(sa.astype(np.int64)), pa.array(lcp)], names=["doc_id", "rank", "pos", "lcp"])

    schema = "doc_id bigint, rank bigint, pos bigint, lcp bigint"
    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(build, schema)


def _long_repeats(long: DataFrame) -> DataFrame:
    """The longest repeat of each long text, from the first suffix that shares most with the one before it."""
    best = long_suffix_arrays(long).groupBy("text_no").agg(F.max(F.struct("lcp", -F.col("rank"), "pos")).alias("best"))
    found = long.join(best, "text_no").select(
        "doc_id", "text", F.col("best.lcp").alias("length"), F.expr("substring(text, int(best.pos) + 1, int(best.lcp))").alias("passage"))
    return found.select("doc_id", "length", "passage", F.when(
        F.col("length") > 0, F.expr("instr(text, passage) - 1").cast("bigint")).alias("first_pos"))


def longest_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_text: int = LONG_TEXT) -> DataFrame:
    """``(doc_id, length, passage, first_pos)``: the longest substring occurring twice (smallest on ties)."""
    rows = _longest_repeats_in_tasks(docs.where(F.char_length(text_col) <= long_text), id_col, text_col)
    long = _long_texts(docs, id_col, text_col, long_text)
    return rows if long is None else rows.unionByName(_long_repeats(long))


def _longest_repeat(text: str) -> tuple[int, str, int | None]:
    sa, lcp = suffix_rows(text)
    best = int(lcp.max())
    if best == 0:
        return 0, "", None
    hi = r = int(np.argmax(lcp == best))
    while hi + 1 < len(lcp) and lcp[hi + 1] >= best:
        hi += 1
    return best, text[sa[r]: sa[r] + best], int(sa[r - 1:hi + 1].min())


def _longest_repeats_in_tasks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def build(batches):
        import pyarrow as pa

        for batch in batches:
            found = [_longest_repeat(text.as_py()) for text in batch.column(1)]  # one text at a time in Python's memory
            columns = list(zip(*found)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, (pa.int64(), pa.string(), pa.int64()))],
                names=["doc_id", "length", "passage", "first_pos"])

    schema = "doc_id bigint, length bigint, passage string, first_pos bigint"
    return docs.where(F.char_length(text_col) > 0).select(
        F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(build, schema)
