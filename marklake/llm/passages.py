"""Removes passages that occur more than once in a corpus, word by word.

A window of ``length`` consecutive words is repeated if the same words start at
another place as well, in the same text or another one.  Finding them takes two
passes over the texts:

1. Count-min sketch.  Every window is represented by its anchor, the group of
   eight words in it with the smallest hash.  Equal windows have equal anchors at
   different places, so the count of an anchor is never below that of its windows.
   Each task counts its anchors in a sketch, and the merged sketch says which
   anchors may occur twice.
2. Exact grouping.  Only windows whose anchor may occur twice are grouped by
   their own hash.  They travel in packed arrays, one for each batch of texts and
   range of hashes and each hash once, so a passage that a third of all texts
   share is no larger than any other.

The sketch prunes less as it fills up, but never loses a window.  Windows are
compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.llm.words import SPACED, WORD_BASES, Words, find_words, mixed, ragged, text_chunks, whole_windows, window_hashes
from marklake.session import materialize

LENGTH = 35
ANCHOR = 8
#: A row of the sketch has a cell for so many bytes of text, and at most 2 ** MOST_CELL_BITS cells.
BYTES_PER_CELL, MOST_CELL_BITS = 16, 29
SLICE_BITS = 22
#: Text whose windows are grouped together in one task.
BYTES_PER_RANGE = 8 << 20
ROWS = (0x9E3779B97F4A7C15, 0xA24BAED4963EE407)
FLUSH = 4_000_000


def anchored_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the place of each one's anchor, and the hashes of all places."""
    hashes = words.hashes()
    start = np.flatnonzero(whole_windows(words, length))
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    groups = window_hashes(hashes, ANCHOR, WORD_BASES[1])
    place = np.uint64((1 << 30) - 1)
    least = (groups & ~place) | np.arange(len(groups), dtype=np.uint64)
    span, reach = length - ANCHOR + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < span:
        least = np.minimum(least[:reach - span], least[span - reach:])
    return start, (least[start] & place).astype(np.int64), groups


def _cells(anchors: np.ndarray, row: int, cell_bits: int) -> np.ndarray:
    return mixed(anchors * np.uint64(ROWS[row])) >> np.uint64(64 - cell_bits)


def _sketch_parts(anchors: np.ndarray, cell_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Cells that hold one anchor and cells that hold more, by slice of the sketch."""
    within = min(SLICE_BITS, cell_bits)
    for row in range(len(ROWS)):
        cells, counts = np.unique(_cells(anchors, row, cell_bits), return_counts=True)
        slices = (cells >> np.uint64(within)).astype(np.int64)
        local = (cells & np.uint64((1 << within) - 1)).astype(np.uint32)
        first = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]]) if len(cells) else []
        for a, b in zip(first, [*first[1:], len(cells)]):
            once = counts[a:b] == 1
            yield (row << 32) + int(slices[a]), local[a:b][once].tobytes(), local[a:b][~once].tobytes()


def repeated_anchors(texts: DataFrame, length: int, cell_bits: int) -> np.ndarray:
    """The merged sketch as bits: for each row and cell whether two anchors may have met there."""
    within = min(SLICE_BITS, cell_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            rows = list(zip(*_sketch_parts(np.concatenate(seen), cell_bits)))
            return pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.binary()), pa.array(rows[2], pa.binary())],
                names=["slice", "once", "more"])

        seen, size = [], 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                _, at, groups = anchored_windows(find_words(data, offsets, SPACED), length)
                seen.append(groups[np.unique(at)])
                size += len(seen[-1])
                if size > FLUSH:
                    yield parts()
                    seen, size = [], 0
        if size:
            yield parts()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, once, more in zip(*(c.to_pylist() for c in batch.columns)):
                cells = merged.setdefault(key, np.zeros(1 << within, np.uint8))
                once = np.frombuffer(once, np.uint32)
                cells[once] = np.minimum(cells[once] + 1, 2)
                cells[np.frombuffer(more, np.uint32)] = 2
        for key, cells in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([np.packbits(cells == 2).tobytes()])],
                                             names=["slice", "bits"])

    slices = len(ROWS) << (cell_bits - within)
    merged = (texts.mapInArrow(count, "slice long, once binary, more binary")
              .repartition(slices, "slice").mapInArrow(merge, "slice long, bits binary"))
    out = np.zeros((len(ROWS), 1 << max(cell_bits - 3, 0)), np.uint8)
    for key, bits in merged.toLocalIterator():
        at = (key & 0xFFFFFFFF) << (within - 3)
        out[key >> 32, at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _may_repeat(sketch: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bits = int(sketch.shape[1] * 8).bit_length() - 1
    out = np.ones(len(anchors), bool)
    for row in range(len(ROWS)):
        cell = _cells(anchors, row, bits)
        out &= (sketch[row][cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out


PACKED = "batch string, range long, size long, hashes binary, twice binary, keys binary, windows binary, starts binary, places binary"


def _candidates(sketch, length: int, ranges: int):
    """Packs the windows of each batch that may repeat: a row for each range of hashes, and one (range -1)
    that says where the windows stand."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, _, data, offsets in text_chunks(batch.column(1)):
                words = find_words(data, offsets, SPACED)
                start, at, groups = anchored_windows(words, length)
                if len(start):
                    chosen = _may_repeat(sketch.value, groups[at])
                    start = start[chosen]
                    row = np.searchsorted(words.at, start, side="right") - 1
                    found.append((window_hashes(words.hashes(), length)[start], first + row, start - words.at[row]))
            if not found or not sum(len(f[0]) for f in found):
                continue
            hashes, rows, starts = map(np.concatenate, zip(*found))
            hashes, places, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            bound = (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cut = np.flatnonzero(np.r_[True, bound[1:] != bound[:-1], True])
            name, out = uuid.uuid4().hex, []
            for a, b in zip(cut[:-1], cut[1:]):
                out.append((name, int(bound[a]), int(b - a), hashes[a:b].tobytes(), np.packbits(counts[a:b] > 1).tobytes(),
                            b"", b"", b"", b""))
            row, windows = np.unique(rows, return_counts=True)
            keys = batch.column(0).to_numpy(zero_copy_only=False)[row]
            out.append((name, -1, len(hashes), b"", b"", keys.astype(np.int64).tobytes(), windows.astype(np.int64).tobytes(),
                        starts.astype(np.int64).tobytes() if len(starts) and starts.max() >= 1 << 31
                        else starts.astype(np.int32).tobytes(), places.astype(np.int32).tobytes()))
            kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.binary()] * 6]
            names = [c.split()[0] for c in PACKED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
    return run


def _group_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Marks the hashes of one range that several batches hold, or one batch twice."""
    hashes = np.frombuffer(b"".join(rows["hashes"]), np.uint64)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    repeated = np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    bits, at = [], 0
    for size, twice in zip(rows["size"], rows["twice"]):
        own = np.unpackbits(np.frombuffer(twice, np.uint8), count=size).astype(bool)
        bits.append(np.packbits(repeated[at:at + size] | own).tobytes())
        at += size
    return pd.DataFrame({"batch": rows["batch"], "range": rows["range"], "size": rows["size"], "bits": bits})


def _place(length: int):
    def run(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Word ranges that repeated windows cover, for each text of one batch."""
        answers = answers.sort_values("range")
        bits = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n)
                               for b, n in zip(answers["bits"], answers["size"])]).astype(bool)
        row = batch.iloc[0]
        places = np.frombuffer(row["places"], np.int32)
        starts = np.frombuffer(row["starts"], np.int32 if len(row["starts"]) == len(row["places"]) else np.int64)
        text = np.repeat(np.arange(len(row["keys"]) // 8), np.frombuffer(row["windows"], np.int64))
        keep = bits[places]
        starts, text = starts[keep].astype(np.int64), text[keep]
        new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (starts[1:] > starts[:-1] + length)]) if len(text) else []
        end = np.r_[new[1:], len(text)].astype(np.int64) - 1 if len(text) else []
        spans = pd.DataFrame({"key": np.frombuffer(row["keys"], np.int64)[text[new]] if len(text) else [],
                              "text": text[new] if len(text) else [],
                              "from": starts[new] if len(text) else [], "to": starts[end] + length if len(text) else []})
        return spans.groupby("text").agg(key=("key", "first"), cut_from=("from", list), cut_to=("to", list))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, totals, removed = [], [], []
        texts, froms, tos = (batch.column(batch.num_columns - k) for k in (3, 2, 1))
        for first, end, data, offsets in text_chunks(texts):
            words = find_words(data, offsets, SPACED)
            change = np.zeros(len(words.start) + 1, np.int64)
            for column, step in ((froms, 1), (tos, -1)):
                part = column.slice(first, end - first)
                sizes = np.array(part.value_lengths().fill_null(0))
                np.add.at(change, np.array(part.flatten(), np.int64) + np.repeat(words.at[:-1], sizes), step)
            stay = np.cumsum(change)[:-1] == 0
            before = np.r_[0, np.cumsum(stay)][words.at]
            size = (words.end - words.start)[stay]
            at = np.r_[0, np.cumsum(size + 1)]
            text = np.full(at[-1], 0x20, np.uint8)
            text[ragged(at[:-1], size)] = words.data[ragged(words.start[stay], size)]
            text, at = text.tobytes(), at[before]
            kept.extend(text[a:max(a, b - 1)].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist()))
            totals.append(words.counts())
            removed.append(words.counts() - np.diff(before))
        counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in (totals, removed)]
        n = batch.num_columns - 3
        yield pa.RecordBatch.from_arrays([*batch.columns[:n], *counts, pa.array(kept, pa.string())],
                                         names=[*batch.schema.names[:n], "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, keep: list[str], *, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Drops every word that a repeated window of ``length`` words covers.

    Words stand between white space and are compared unchanged.  Returns one row
    per row of ``docs`` with the columns ``keep``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words that stay with one space between them.  Null texts
    have no words.  Repeated rows are repeated texts: both lose their windows.
    Columns in ``keep`` named like a result are replaced by it.
    """
    if length < ANCHOR:
        raise ValueError(f"windows have at least {ANCHOR} words")
    keep = [c for c in keep if c not in ("n_words", "n_removed", "kept_text")]
    texts = docs.select(F.col(text).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    cell_bits = min(MOST_CELL_BITS, max(16, (total // BYTES_PER_CELL).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(texts, length, cell_bits))

    own_key = F.xxhash64(*keep, F.col(text)) if keep else F.xxhash64(text)
    keyed = docs.select(own_key.alias("key"), F.col(text).alias("text"))
    packed = materialize(keyed.mapInArrow(_candidates(sketch, length, 1 + total // BYTES_PER_RANGE), PACKED), "windows")
    answers = (packed.where("range >= 0").select("batch", "range", "size", "hashes", "twice").groupBy("range")
               .applyInPandas(_group_range, "batch string, range long, size long, bits binary"))
    cuts = (packed.where("range < 0").select("batch", "keys", "windows", "starts", "places").groupBy("batch")
            .cogroup(answers.groupBy("batch"))
            .applyInPandas(_place(length), "key long, cut_from array<long>, cut_to array<long>"))
    cuts = materialize(cuts.dropDuplicates(["key"]), "passages").toDF("__found", "__from", "__to")
    source = docs.select(*keep, F.col(text).alias("__text"), own_key.alias("__key"))
    joined = source.join(cuts, source["__key"] == cuts["__found"], "left").select(*keep, "__text", "__from", "__to")
    return joined.mapInArrow(_cut, T.StructType([
        *joined.schema.fields[:-3], T.StructField("n_words", T.LongType(), False),
        T.StructField("n_removed", T.LongType(), False), T.StructField("kept_text", T.StringType(), False)]))
