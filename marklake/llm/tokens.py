"""Counts the tokens that a byte-pair vocabulary with word ends gives a text.

Texts are split into pre-tokens, and each distinct pre-token is merged once per
task.  New pre-tokens of a batch lie one after the other in a single array of
symbols.  In every round each sequence finds its pair of lowest rank, all
sequences merge that pair at the same time, and those without a pair left drop
out; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.llm.words import text_chunks

NO_PAIR = np.iinfo(np.int64).max
#: Characters of one text that are split into pre-tokens at a time.
PIECE = 1 << 20
#: Pre-tokens whose counts a task remembers.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordPairs:
    """Merge table and splitting rule of a vocabulary file.

    Reads files of the ``tokenizers`` library whose model is a byte-level BPE
    with a word-end suffix, lower-cased, with white space dropped.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"].get("pretokenizers", [])
        norms = [n["type"] for n in spec["normalizer"].get("normalizers", [])]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or norms != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"]):
            raise ValueError(f"{path}: not a lower-casing byte-pair vocabulary with word ends")
        self.pattern = steps[0]["pattern"]["Regex"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        ids = model["vocab"]
        self.size = len(ids)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        rank = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[rank], rank
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + model["end_of_word_suffix"]] for c in letters], np.int64)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        counts = sizes.copy()
        data = np.frombuffer(b"".join(coded), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbols) > 1:
            rank = self._ranks(symbols, owner)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            per_row = np.diff(np.r_[first, len(owner)])
            least = np.repeat(lowest, per_row)
            join = np.flatnonzero((rank == least) & (rank != NO_PAIR))
            join = join[_every_other(join)]
            symbols[join] = self.merged[rank[join]]
            stays = np.repeat(lowest != NO_PAIR, per_row)
            stays[join + 1] = False
            np.subtract.at(counts, owner[join], 1)
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of the pair that each symbol forms with the next one of its sequence."""
        key = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (owner[:-1] == owner[1:])
        return np.append(np.where(known, self.rank[at], NO_PAIR), NO_PAIR)


def _every_other(positions: np.ndarray) -> np.ndarray:
    """Of positions in a row picks the first, third and so on: their pairs do not overlap."""
    if not len(positions):
        return np.zeros(0, bool)
    new = np.r_[True, np.diff(positions) > 1]
    start = np.flatnonzero(new)
    return (np.arange(len(positions)) - np.repeat(start, np.diff(np.r_[start, len(positions)]))) % 2 == 0


class TokenCounter:
    """Token counts of texts, remembering the counts of pre-tokens seen before."""

    def __init__(self, pairs: WordPairs):
        self.pairs = pairs
        self.split = regex.compile(pairs.pattern).findall
        self.special = re.compile("|".join(map(re.escape, pairs.special))) if pairs.special else None
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        totals, waiting, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            for piece in _pieces(text):
                if self.special:
                    piece, specials = self.special.subn(" ", piece)
                    totals[i] += specials
                if not unicodedata.is_normalized("NFC", piece):
                    piece = unicodedata.normalize("NFC", piece)
                waiting.append((i, self.split(piece.replace("Σ", "σ").lower())))
                size += len(piece)
                if size >= PIECE:
                    self._add(totals, waiting)
                    waiting, size = [], 0
        self._add(totals, waiting)
        return totals

    def _add(self, totals: list[int], waiting: list[tuple[int, list[str]]]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(words for _, words in waiting)).difference(self.known))
        if new:
            self.known.update(zip(new, self.pairs.count(new).tolist()))
        for i, words in waiting:
            totals[i] += sum(map(self.known.__getitem__, words))


def _pieces(text: str) -> Iterator[str]:
    """Cuts a long text at white space, which no pre-token or special token holds."""
    at = 0
    while len(text) - at > PIECE:
        space = re.compile(r"[ \n\t]").search(text, at + PIECE)
        if not space:
            break
        yield text[at:space.start()]
        at = space.start()
    yield text[at:] if at else text


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str], *, text: str = "text") -> DataFrame:
    """Adds ``n_bytes`` (UTF-8) and ``n_tokens`` to the columns ``keep``.

    ``vocabulary`` is the path of a vocabulary file, read once where the job
    starts.  Special strings inside a text count as one token each; none are
    added.  A null text counts as empty, with no tokens.  Columns in ``keep``
    named like a result are replaced by it.
    """
    added = [T.StructField("n_bytes", T.LongType(), False), T.StructField("n_tokens", T.LongType(), False)]
    keep = [c for c in keep if c not in ("n_bytes", "n_tokens")]
    shared = docs.sparkSession.sparkContext.broadcast(WordPairs(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in batches:
            column, sizes, counts = batch.column(len(keep)), [], []
            for first, end, _, offsets in text_chunks(column):
                sizes.extend(np.diff(offsets).tolist())
                counts.extend(counter.count([t or "" for t in column.slice(first, end - first).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(keep))), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[*batch.schema.names[:len(keep)], "n_bytes", "n_tokens"])

    source = docs.select(*keep, F.col(text).alias("__text"))
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *added]))
