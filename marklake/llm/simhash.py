"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits have at least five of
their eight bytes in common, each in its place.  The fingerprints are therefore
posted in an inverted index under bytes with their positions.  Single bytes make
long lists, so a posting holds four of them: the positions whose numbers xor to
zero form 14 such sets, and every five positions contain exactly one of them.
A list that is still long is split once more, by each of the four bytes that its key
leaves open: two close fingerprints share at least one of these as well.
For two fingerprints that meet in a posting the shared bytes are tallied, pairs
below the guaranteed minimum are dropped, and the bits of the others compared.
Only as many links leave a task as join its fingerprints into the same groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from marklake.llm.components import connected_components, thin_out
from marklake.llm.words import SPACED, find_words, ragged, text_chunks
from marklake.session import materialize

SHINGLE = 3
MOST_BITS = 3
SEED = 42
#: Fingerprints in a list from which on it is split by a fifth byte.
LONG_LIST = 1000
POSTED = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of every text: a bit is set if more than half of the shingle hashes set it."""
    words = find_words(data, offsets, SPACED, lower=True)
    size = words.end - words.start
    spaced = np.full(int(size.sum()) + len(size), 0x20, np.uint8)
    start = np.cumsum(size + 1) - size - 1
    spaced[ragged(start, size)] = words.data[ragged(words.start, size)]
    end, text = start + size, spaced.tobytes()
    out = np.zeros(len(offsets) - 1, np.uint64)
    for row in np.flatnonzero(words.counts()):
        a, b = words.at[row], words.at[row + 1]
        last = min(a + shingle, b) - 1
        spans = zip(start[a:a + b - last].tolist(), end[last:b].tolist())
        hashes = np.array([xxh64_intdigest(text[i:j], SEED) for i, j in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(2 * bits > len(hashes)).view(np.uint64)[0]
    return out


def with_fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """Rows (id, ``bits``) with the fingerprint as a signed 64-bit number."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprints(data, offsets, shingle) for _, _, data, offsets in text_chunks(batch.column(1))]
            bits = np.concatenate([np.zeros(0, np.uint64), *bits]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["id", "bits"])

    return source.mapInArrow(run, T.StructType([source.schema["id"], T.StructField("bits", T.LongType(), False)]))


def _byte(bits: Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(255)


def _postings(prints: DataFrame, long_list: int) -> DataFrame:
    """Rows (``key``, ``bits``, ``id``): the fingerprints of each list of the index."""
    keys = [F.lit(k << 32).bitwiseOR(sum((F.shiftleft(_byte(F.col("bits"), p), 8 * i) for i, p in enumerate(places)),
                                         F.lit(0).cast("long")))
            for k, places in enumerate(POSTED)]
    posted = prints.select(F.explode(F.array(*keys)).alias("key"), "bits", "id")
    long = materialize(posted.groupBy("key").count().where(F.col("count") >= long_list).select(F.col("key").alias("long")), "long-lists")
    left_open = F.array(*(F.array(*(F.lit(p) for p in range(8) if p not in places)) for places in POSTED))
    finer = F.transform(F.get(left_open, F.shiftright("key", 32).cast("int")), lambda p: (
        F.col("key") + (p + 1) * F.lit(1 << 36)
        + F.call_function("shiftrightunsigned", F.col("bits"), 8 * p).bitwiseAND(255) * F.lit(1 << 40)))
    return (posted.join(long, F.col("key") == F.col("long"), "left")
            .select(F.explode(F.when(F.col("long").isNull(), F.array("key")).otherwise(finer)).alias("key"), "bits", "id"))


def close_prints(prints: DataFrame, most_bits: int = MOST_BITS, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs (``a_id``, ``b_id``) of distinct fingerprints at most ``most_bits`` apart; pairs may repeat."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the index guarantees pairs up to 3 bits apart")
    postings = _postings(prints, long_list)
    a, b = (postings.toDF(*(f"{side}_{c}" for c in postings.columns)) for side in "ab")
    unlike = F.col("a_bits").bitwiseXOR(F.col("b_bits"))
    shared = sum(((_byte(unlike, p) == 0).cast("int") for p in range(8)), F.lit(0))
    return a.join(b, (F.col("a_key") == F.col("b_key")) & (F.col("a_bits") < F.col("b_bits"))
                  & (shared >= 8 - most_bits) & (F.bit_count(unlike) <= most_bits)).select("a_id", "b_id")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Words stand between white space, with A-Z lowered.  A text of fewer words
    than a shingle is one shingle; null, empty and blank texts have fingerprint
    zero and are linked like any other.  ``component_id`` is the smallest id
    that links reach.  Copies share one fingerprint, which is compared once.
    Rows without an id get the component of their fingerprint, null if no row with
    an id has it.
    """
    marked = materialize(with_fingerprints(docs, doc_id, text, shingle), "fingerprints")
    prints = materialize(marked.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    components = connected_components(thin_out(close_prints(prints.where("id is not null"), most_bits)), "a_id", "b_id")
    groups = materialize(prints.join(components, prints["id"] == components["node"], "left")
                         .select("bits", F.coalesce("component", "id").alias("component_id")), "fingerprint-groups")
    return marked.join(groups, "bits").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
