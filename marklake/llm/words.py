"""Words of many texts at once, as numpy arrays over an Arrow string column.

Tasks receive Arrow batches; a batch is cut into chunks of whole rows of a few
megabytes, and each chunk becomes one :class:`Words`: the bytes of its texts,
where every word starts and ends, and which words belong to which row.  No
Python object is made for a word.  Memory is a small multiple of the chunk, or
of the longest single text if that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: Letters that are hashed together.
LETTERS_AT_ONCE = 1 << 17

#: Odd multipliers of the polynomial hashes of words in a window.
WORD_BASES = (0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F)


def _table(inside) -> np.ndarray:
    return np.array([inside(b) for b in range(256)], dtype=bool)


#: Bytes of words that white space separates.
SPACED = _table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
PLAIN = _table(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """Words of a run of rows.

    ``data`` holds the bytes of all texts one after the other; row ``r`` owns
    the bytes ``bytes_at[r]:bytes_at[r + 1]`` and the words
    ``at[r]:at[r + 1]``; word ``w`` is ``data[start[w]:end[w]]``.
    """

    data: np.ndarray
    bytes_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    at: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.at)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.at) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word: the sum of a random-looking value for each letter in its place."""
        ends = np.cumsum(self.end - self.start)
        out = np.empty(len(ends), np.uint64)
        first = 0
        while first < len(ends):  # some words at a time, which keeps the arrays of letters small
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + LETTERS_AT_ONCE)))
            start, size = self.start[first:last], self.end[first:last] - self.start[first:last]
            upto = np.cumsum(size)
            within = np.arange(upto[-1]) - np.repeat(upto - size, size)
            letter = self.data[within + np.repeat(start, size)]
            total = np.zeros(len(within) + 1, np.uint64)
            np.cumsum(mixed((within << 8).view(np.uint64) + letter + np.uint64(1)), out=total[1:])
            out[first:last] = mixed(total[upto] - total[upto - size])
            first = last
        return out


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for ``i <= n``."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)

        def series(factor: int) -> np.ndarray:
            out = np.full(size, factor, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        known = series(base), series(pow(base, -1, 1 << 64))
        if size <= 4 * CHUNK_BYTES:
            _POWERS[base] = known
    return known


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges ``start[i] .. start[i] + length[i] - 1``, one after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(word_hash: np.ndarray, length: int, base: int = WORD_BASES[0]) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by its first position.

    Runs may cross row borders; callers drop those.
    """
    n = len(word_hash)
    if n < length:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(base, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(word_hash * power[:n], out=total[1:])
    return mixed((total[length:] - total[:n - length + 1]) * inverse[:n - length + 1])


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Mask over window starts: true where ``length`` words lie in one row."""
    n = len(words.start)
    if n < length:
        return np.zeros(0, bool)
    left = np.repeat(words.at[1:], words.counts())[:n - length + 1] - np.arange(n - length + 1)
    return left >= length


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets); null texts have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[r]:offsets[r + 1]]``: runs of bytes in ``inside``."""
    if lower:
        data = LOWER[data]
    mask = inside[data]
    starts, ends = mask.copy(), mask.copy()
    starts[1:] &= ~mask[:-1]
    ends[:-1] &= ~mask[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts[filled] = mask[filled]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = mask[last]
    start = np.flatnonzero(starts)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def same_words(one: Words, i: np.ndarray, other: Words, j: np.ndarray) -> np.ndarray:
    """Mask over pairs of words: true where word ``i`` of ``one`` is spelled like word ``j`` of ``other``."""
    size = one.end[i] - one.start[i]
    same = size == other.end[j] - other.start[j]
    size = np.where(same, size, 0)
    unlike = one.data[ragged(one.start[i], size)] != other.data[ragged(other.start[j], size)]
    same[np.repeat(np.arange(len(size)), size)[unlike]] = False
    return same
