"""Stores the token ids of a corpus in compressed binary files, and reads them back.

A file holds the ids of whole documents one after the other, in blocks of equal size.
Ids of one block are laid out by byte planes (all lowest bytes, then all second bytes,
and so on), and every plane is compressed with zstandard by itself: the upper planes of
small ids are nearly constant and cost almost nothing.  An index of the blocks stands at
the end of the file, so a reader opens only the blocks that it needs.

Tasks write one file each into a shared folder, under a name of their own for every
attempt.  The document index, a table that Spark stores, names the files that count; a
lost executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.session import materialize

BLOCK_IDS = 1 << 16
PLANES = 4
MAGIC = b"idplanes"
BLOCK = np.dtype([("offset", "<u8"), ("first", "<u8"), ("ids", "<u4"), ("planes", "<u4", (PLANES,))])
TAIL = struct.Struct("<Q8s")

#: A text may be cut before a space that follows a visible character: no token of a byte-level vocabulary crosses it.
CUT = re.compile(r"(?<=\S)(?= )")
#: Without white space before a space, every space is such a place.
LOOSE = re.compile(r"\s ")
#: Ids that are handed on together when files are read.
BATCH_BYTES = 16 << 20
#: Pieces whose ids a worker remembers before it starts afresh, and texts that it encodes together.
REMEMBERED = 1 << 20
ROWS_AT_ONCE = 32
PIECES_AT_ONCE = 256


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The bytes of 32-bit ids by their place in the id, lowest first, each plane compressed."""
    squeeze = zstandard.ZstdCompressor().compress
    return [squeeze(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes], ids: int) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    out = np.empty((ids, PLANES), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(expand(plane), np.uint8)
    return out.view("<u4").reshape(-1)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


class IdWriter:
    """Writes ids to one new file; ``close`` adds the block index."""

    def __init__(self, path: str, block_ids: int = BLOCK_IDS):
        self.system, self.place = _located(path)
        self.out = self.system.open_output_stream(self.place)
        self.out.write(MAGIC)
        self.block_ids, self.waiting, self.held = block_ids, [], 0
        self.offset, self.written, self.blocks = len(MAGIC), 0, []

    @property
    def length(self) -> int:
        return self.written + self.held

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block_ids:
            self._flush(self.held - self.held % self.block_ids)

    def _flush(self, upto: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        for first in range(0, upto, self.block_ids):
            block = ids[first:min(first + self.block_ids, upto)]
            planes = to_planes(block)
            self.blocks.append((self.offset, self.written, len(block), tuple(map(len, planes))))
            self.out.write(b"".join(planes))
            self.offset += sum(map(len, planes))
            self.written += len(block)
        self.waiting, self.held = [ids[upto:]], len(ids) - upto

    def close(self) -> None:
        self._flush(self.held)
        self.out.write(np.array(self.blocks, BLOCK).tobytes() + TAIL.pack(self.offset, MAGIC))
        self.out.close()

    def discard(self) -> None:
        """Removes the unfinished file."""
        self.out.close()
        self.system.delete_file(self.place)


class IdReader:
    """Ids of one file by their place in it; keeps the block that it has read last."""

    def __init__(self, path: str):
        system, place = _located(path)
        self.source = system.open_input_file(place)
        size = self.source.size()
        index, magic = TAIL.unpack(self.source.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a finished file of token ids")
        self.blocks = np.frombuffer(self.source.read_at(size - TAIL.size - index, index), BLOCK)
        self.last, self.ids = -1, np.zeros(0, np.uint32)

    def _block(self, k: int) -> np.ndarray:
        if k != self.last:
            block = self.blocks[k]
            size = block["planes"].astype(np.int64)
            data = self.source.read_at(int(size.sum()), int(block["offset"]))
            at = np.r_[0, np.cumsum(size)]
            self.last, self.ids = k, from_planes([data[a:b] for a, b in zip(at, at[1:])], int(block["ids"]))
        return self.ids

    def read(self, start: int, stop: int) -> np.ndarray:
        k, parts = int(np.searchsorted(self.blocks["first"], start, side="right")) - 1, []
        while start < stop:
            first = int(self.blocks["first"][k])
            parts.append(self._block(k)[start - first:stop - first])
            start, k = start + len(parts[-1]), k + 1
        return np.concatenate([np.zeros(0, np.uint32), *parts])


class PieceEncoder:
    """Encodes texts with a tokenizer file, each different piece between spaces once."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on every core already
        self.tokenizer, self.known = Tokenizer.from_file(tokenizer), {}
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)  # a byte-level vocabulary spells every byte as one character

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = list(map(self._pieces, texts))
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = set(chain.from_iterable(cut)).difference(self.known)
        words = [p for p in new if type(p) is str and p and not p[-1].isspace()]
        self._learn([[p] for p in new.difference(words)])
        self._learn([words[k:k + PIECES_AT_ONCE] for k in range(0, len(words), PIECES_AT_ONCE)])
        for pieces in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)

    @staticmethod
    def _pieces(text: str) -> list[str | tuple[str]]:
        """A string stands for a space and that string, a tuple for just the string in it."""
        if LOOSE.search(text):
            return [(p,) for p in CUT.split(text)]
        first, *rest = text.split(" ")
        return [(first,), *rest] if first else rest

    def _learn(self, groups: list[list[str | tuple[str]]]) -> None:
        """Encodes each group of pieces as one text; the lengths of the tokens tell where each piece ends."""
        spelled = [[" " + p if type(p) is str else p[0] for p in group] for group in groups]
        encoded = self.tokenizer.encode_batch_fast(list(map("".join, spelled)), add_special_tokens=False)
        for pieces, strings, found in zip(groups, spelled, encoded):
            ids = np.array(found.ids, np.uint32)
            piece_ends = np.cumsum([len(p.encode()) for p in strings])
            ends = np.cumsum(self.bytes[ids])
            cut = np.searchsorted(ends, piece_ends)
            if ends[-1] != piece_ends[-1] or (ends[cut] != piece_ends).any():
                raise ValueError("the tokenizer does not keep the bytes of a text")
            first, raw = 0, ids.tobytes()
            for piece, last in zip(pieces, (4 * (cut + 1)).tolist()):
                self.known[piece] = raw[first:last]
                first = last


@lru_cache(maxsize=1)
def encoder_of(tokenizer: str) -> PieceEncoder:
    """One encoder for each worker process, which serves many tasks."""
    return PieceEncoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, *, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = 0, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Writes the ids of all documents to files in ``folder``, in ascending order of document id.

    Needs a tokenizer file with a byte-level vocabulary.  Each document's ids are
    followed by ``end_id``; a null or empty text has only that one.  Documents without
    an id come first, and rows that share an id are ordered by a hash of their text.  All
    rows are written, repeated ones too.  Other columns are not read.

    Returns the stored document index: the id, the ``file`` with the document, where its
    ids begin ``at`` in that file and ``start`` in the whole corpus, and ``n_tokens``.
    ``folder`` must be visible to all executors, by a path or address that pyarrow can write to.
    """
    order = ["id", F.xxhash64("text")]
    source = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("file", T.StringType()), source.schema["id"],
                           T.StructField("at", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, end = TaskContext.get().partitionId(), None, np.array([end_id], np.uint32)
        encoder = encoder_of(tokenizer)
        path = f"{folder.rstrip('/')}/ids-{part:06d}-{uuid.uuid4().hex}.planes"
        try:
            for batch in filter(len, batches):
                at = []
                out = out or IdWriter(path, block_ids)
                for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for ids in encoder.encode(batch.column(1).slice(first, ROWS_AT_ONCE).to_pylist()):
                        at.append(out.length)
                        out.add(ids)
                        out.add(end)
                ends = [*at[1:], out.length]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(at), pa.int32()), pa.array([path] * len(at), pa.string()), batch.column(0),
                     pa.array(at, pa.int64()), pa.array(np.subtract(ends, at), pa.int64())], names=schema.names)
            if out:
                out.close()
        except BaseException:
            if out:
                out.discard()
            raise

    system, place = _located(folder)
    system.create_dir(place, recursive=True)
    ordered = source.repartitionByRange(*order).sortWithinPartitions(*order)
    index = materialize(ordered.mapInArrow(run, schema), "token-index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").select(F.col("id").alias(doc_id), "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens")


def read_token_ids(index: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of a document index, with ``ids`` from the files: little-endian 32-bit numbers."""
    source = index.select(*keep, F.col("file").alias("__file"), F.col("at").alias("__at"), F.col("n_tokens").alias("__length"))
    kept = [f for f in source.schema.fields[:len(keep)] if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            ids, first, size = [], 0, 0
            for row, (file, at, length) in enumerate(zip(*(batch.column(len(keep) + k).to_pylist() for k in range(3))), 1):
                if file != path:
                    path, reader = file, IdReader(file)
                ids.append(reader.read(at, at + length).tobytes())
                size += len(ids[-1])
                if size >= BATCH_BYTES or row == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([*(batch.column(f.name).slice(first, row - first) for f in kept), pa.array(ids, pa.binary())],
                                                     names=[*(f.name for f in kept), "ids"])
                    ids, first, size = [], row, 0

    return source.mapInArrow(run, T.StructType([*kept, T.StructField("ids", T.BinaryType())]))
