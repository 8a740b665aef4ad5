"""Finds benchmark test strings inside training documents.

Every run of ``window`` consecutive words of a benchmark item is a pattern, and
a shorter item is one pattern as a whole.  Documents are searched for all
patterns at once in the manner of Wu and Manber, with words as the letters:

* a shift table says, for the last two words of the window under the cursor,
  how far the cursor may jump because no pattern can end earlier;
* where the jump is zero, the same two words select a bucket of patterns;
* the bytes of those patterns are compared with the document.

The search needs no shuffle.  Patterns are sent to the tasks in blocks of
bounded size; a benchmark larger than one block is searched block by block,
each pass adding to what the passes before it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.llm.words import PLAIN, Words, find_words, mixed, ragged, text_chunks, whole_windows
from marklake.session import materialize

WINDOW = 13
BLOCK_BYTES = 16 << 20
#: Window ends that one cursor walks over; cursors advance side by side.
CURSOR_REACH = 64

FOUND = [
    T.StructField("n_words", T.LongType(), False),
    T.StructField("hit_from", T.ArrayType(T.LongType(), False), False),
    T.StructField("hit_to", T.ArrayType(T.LongType(), False), False),
    T.StructField("items", T.ArrayType(T.StringType(), False), False),
]


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0x9FB21C651E98DF25) + second)


class SamePatterns:
    """Search tables for patterns that all have ``length`` words."""

    def __init__(self, words: Words, hashes: np.ndarray, first: np.ndarray, length: int):
        self.words, self.hashes, self.length = words, hashes, length
        self.block = min(2, length)
        last = first + length - 1
        suffix = self._blocks(hashes, last)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.first = suffix[order], first[order]
        bits = max(10, int(8 * len(first)).bit_length())
        self.drop = np.uint64(64 - bits)
        self.shift = np.full(1 << bits, length - self.block + 1, np.int64)
        for back in range(length - self.block, -1, -1):
            self.shift[self._blocks(hashes, last - back) >> self.drop] = back

    def _blocks(self, hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
        return hashes[last] if self.block == 1 else _pair(hashes[last - 1], hashes[last])

    def search(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts in ``words`` that hold a pattern, with the pattern's place."""
        ends = np.maximum(words.counts() - self.length + 1, 0)
        cursors = -(-ends // CURSOR_REACH)
        row = np.repeat(np.arange(len(ends)), cursors)
        nth = ragged(np.zeros(len(ends), np.int64), cursors)
        at = words.at[:-1][row] + self.length - 1 + nth * CURSOR_REACH
        stop = np.minimum(at + CURSOR_REACH, words.at[1:][row])
        stops_at = []
        while len(at):
            jump = self.shift[self._blocks(hashes, at) >> self.drop]
            stops_at.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        last = np.concatenate(stops_at) if stops_at else np.zeros(0, np.int64)
        suffix = self._blocks(hashes, last)
        low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, side="right")
        start = np.repeat(last - self.length + 1, high - low)
        pattern = self.first[ragged(low, high - low)]
        for k in range(self.length):
            same = hashes[start + k] == self.hashes[pattern + k]
            start, pattern = start[same], pattern[same]
        same = self._same_bytes(words, start, pattern)
        return start[same], pattern[same]

    def _same_bytes(self, words: Words, start: np.ndarray, pattern: np.ndarray) -> np.ndarray:
        same = np.ones(len(start), bool)
        for k in range(self.length):
            mine, theirs = start + k, pattern + k
            size = words.end[mine] - words.start[mine]
            same &= size == self.words.end[theirs] - self.words.start[theirs]
            size = np.where(same, size, 0)
            unlike = (words.data[ragged(words.start[mine], size)]
                      != self.words.data[ragged(self.words.start[theirs], size)])
            same[np.repeat(np.arange(len(size)), size)[unlike]] = False
        return same


class PatternBlock:
    """All patterns of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items = np.array([i for i, _ in items], dtype=object)
        column = pa.array([t for _, t in items], pa.large_string())
        (_, _, data, offsets), = text_chunks(column, limit=1 << 62)
        words = find_words(data, offsets, PLAIN, lower=True)
        hashes = words.hashes()
        self.row = words.row_of_word()
        self.searches = []
        counts = words.counts()
        whole = np.flatnonzero(whole_windows(words, window))
        if len(whole):
            self.searches.append(SamePatterns(words, hashes, whole, window))
        for n in np.unique(counts[(counts > 0) & (counts < window)]):
            self.searches.append(SamePatterns(words, hashes, words.at[:-1][counts == n], int(n)))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences as (first word, end word, item row)."""
        hashes = words.hashes()
        found = [(*s.search(words, hashes), s.length) for s in self.searches]
        return (np.concatenate([np.zeros(0, np.int64), *(a for a, _, _ in found)]),
                np.concatenate([np.zeros(0, np.int64), *(a + n for a, _, n in found)]),
                np.concatenate([np.zeros(0, np.int64), *(self.row[p] for _, p, _ in found)]))


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _pattern_blocks(benchmark: DataFrame, item: str, text: str, window: int,
                    block_bytes: int) -> Iterator[PatternBlock]:
    rows: list[tuple[str | None, str]] = []
    size = 0
    source = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.col(text).isNotNull())
    for row in source.toLocalIterator():
        if rows and size + len(row[1]) > block_bytes:
            yield PatternBlock(rows, window)
            rows, size = [], 0
        rows.append((row[0], row[1]))
        size += len(row[1])
    if rows:
        yield PatternBlock(rows, window)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, keep: list[str], *, text: str = "text",
                         item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Marks the words of every document that stand inside a benchmark pattern.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowered.  Returns one row per row of ``docs`` (repeated rows stay) with the
    columns ``keep`` and

    * ``n_words``: words of the text; a null or empty text has none,
    * ``hit_from``, ``hit_to``: the merged word ranges that patterns cover,
    * ``items``: the distinct ids of the items found, as text.  An item without
      an id marks words but is not listed.

    An empty benchmark marks nothing.  Columns in ``keep`` that carry the name
    of a result column are replaced by it.
    """
    spark = docs.sparkSession
    keep = [c for c in keep if c not in {f.name for f in FOUND}]
    kept = docs.select(*keep).schema.fields
    empty = "cast(array() as array<{}>)"
    state = docs.select(*keep, F.col(text).alias("__text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr(empty.format("bigint")).alias("hit_from"),
                        F.expr(empty.format("bigint")).alias("hit_to"),
                        F.expr(empty.format("string")).alias("items"))
    carried = T.StructType([*kept, T.StructField("__text", T.StringType()), *FOUND])
    blocks = _pattern_blocks(benchmark, item, item_text, window, block_bytes)
    block = next(blocks, None) or PatternBlock([(None, "")], window)
    while following := next(blocks, None):
        # What is found so far is stored, so that no worker ever holds more than one block.
        sent = spark.sparkContext.broadcast(block)
        state = materialize(state.mapInArrow(_searcher(sent, len(kept), False), carried), "benchmark-words")
        sent.destroy()
        block = following
    return state.mapInArrow(_searcher(spark.sparkContext.broadcast(block), len(kept), True), T.StructType([*kept, *FOUND]))


def _searcher(block, n_kept: int, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns: PatternBlock = block.value
        for batch in batches:
            column = batch.column(n_kept)
            before = [batch.column(n_kept + 2 + k) for k in range(3)]
            counts, starts, ends, items = [], [], [], []
            for first, end, data, offsets in text_chunks(column):
                words = find_words(data, offsets, PLAIN, lower=True)
                counts.append(words.counts())
                a, b, item = patterns.search(words)
                row = np.searchsorted(words.at, a, side="right") - 1
                order = np.argsort(row, kind="stable")
                a, b, item, row = a[order], b[order], item[order], row[order]
                cut = np.searchsorted(row, np.arange(end - first + 1))
                for r in range(end - first):
                    old = [before[k][first + r].as_py() for k in range(3)] if len(before[0][first + r]) else ([], [], [])
                    lo, hi = cut[r], cut[r + 1]
                    if lo == hi:
                        spans, ids = zip(old[0], old[1]), old[2]
                    else:
                        base = words.at[r]
                        spans = _merged([*zip(old[0], old[1]),
                                         *zip((a[lo:hi] - base).tolist(), (b[lo:hi] - base).tolist())])
                        ids = sorted({*old[2], *(i for i in patterns.items[np.unique(item[lo:hi])] if i is not None)})
                    spans = list(spans)
                    starts.append([s[0] for s in spans])
                    ends.append([s[1] for s in spans])
                    items.append(list(ids))
            found = [pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                     pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
                     pa.array(items, pa.list_(pa.string()))]
            kept = [batch.column(i) for i in range(n_kept + (not last))]
            names = [*batch.schema.names[:n_kept + (not last)], *(f.name for f in FOUND)]
            yield pa.RecordBatch.from_arrays([*kept, *found], names=names)
    return run


def with_contamination(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` (marked words) and ``contaminated``: a twentieth of the words or more are marked."""
    hit = F.aggregate(F.zip_with("hit_to", "hit_from", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, x: s + x)
    return (found.withColumn("n_hit", hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination of every document, with the items found summed up in one digest."""
    return with_contamination(find_benchmark_words(docs, benchmark, ["doc_id"])).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("items")), 256).alias("items_sha256"), "contaminated")
