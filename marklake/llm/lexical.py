"""Ranks documents for text queries by term weights.

An index keeps, for each document, the query terms it holds and how often.  Runs of
index rows become lists of documents by falling impact, one for each term, and every
query reads its lists from the top, step by step and all together ("no random access").
What has been read gives a document's score a lower bound; the impacts at which the
unread parts begin give an upper one.  Reading ends when every document that can still
be among the best has one exact score, so that ties are settled too, or when
none of the run can reach the scores that earlier runs have set.

Terms are looked up for a block of queries at a time, which bounds what the tasks are
sent; each block reads the documents once.  No step gathers the documents of a term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marklake.llm.words import PLAIN, Words, find_words, ragged, same_words, text_chunks
from marklake.session import materialize

BEST = 20
BLOCK_BYTES = 4 << 20
#: Postings that one step reads from each list at first; every further step reads four times as many.
FIRST_READ = 64
#: Rows that are turned into lists together.
RUN_ROWS = 4096
#: Parts in which the best documents of a query are picked before the last pick.
SLICES = 32


def _words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for first, end, data, offsets in text_chunks(column):
        yield first, end, find_words(data, offsets, PLAIN, lower=True)


class QueryTerms:
    """The different terms of a block of query texts, and each query's terms with their repeats."""

    def __init__(self, texts: list[str | None]):
        column = pa.array(texts, pa.large_string())
        (_, _, data, offsets), = text_chunks(column, limit=1 << 62)
        words = find_words(data, offsets, PLAIN, lower=True)
        spelled = [words.data[a:b].tobytes() for a, b in zip(words.start.tolist(), words.end.tolist())]
        known: dict[bytes, int] = {}
        term = np.array([known.setdefault(w, len(known)) for w in spelled], np.int64)
        (_, _, self.words), = _words(pa.array([b" ".join(known).decode()], pa.large_string()))
        hashes = self.words.hashes()
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]
        self.queries = [np.unique(term[a:b], return_counts=True) for a, b in zip(words.at[:-1], words.at[1:])]

    def __len__(self) -> int:
        return len(self.order)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Words that are terms, with their terms."""
        hashes = words.hashes()
        low = np.searchsorted(self.hashes, hashes)
        number = np.searchsorted(self.hashes, hashes, side="right") - low
        word, term = np.repeat(np.arange(len(hashes)), number), self.order[ragged(low, number)]
        same = same_words(words, word, self.words, term)
        return word[same], term[same]


def index_terms(docs: DataFrame, terms: QueryTerms, doc_id: str, text: str) -> DataFrame:
    """Rows (``id``, ``length``, ``terms``, ``times``): all terms of a document, and those of the queries."""
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("length", T.LongType(), False),
                           T.StructField("terms", T.ArrayType(T.IntegerType(), False), False),
                           T.StructField("times", T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words in _words(batch.column(1)):
                word, term = terms.find(words)
                row = np.searchsorted(words.at, word, side="right") - 1
                held, times = np.unique(row * len(terms) + term, return_counts=True)
                cut = pa.array(np.searchsorted(held, np.arange(end - first + 1) * len(terms)), pa.int32())
                lists = [pa.ListArray.from_arrays(cut, pa.array(v, pa.int32())) for v in (held % max(1, len(terms)), times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(words.counts(), pa.int64()), *lists],
                                                 names=["id", "length", "terms", "times"])

    return source.mapInArrow(run, schema)


class ImpactLists:
    """For each term the documents of one run by falling impact."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.docs = doc[order], impact[order], docs
        self.at = np.searchsorted(term[order], np.arange(terms + 1))

    def best(self, terms: np.ndarray, weight: np.ndarray, most: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` best documents that score ``floor`` or more, with their scores; the first of equals wins."""
        start, length = self.at[terms], self.at[terms + 1] - self.at[terms]
        used = (length > 0) & (weight > 0)
        start, length, weight = start[used], length[used], weight[used]
        low = np.zeros(self.docs, np.int64)
        unread = np.ones((self.docs, len(start)), np.int64)
        depth, step = 0, FIRST_READ
        while True:
            number = np.clip(length - depth, 0, step)
            place, which = ragged(start + depth, number), np.repeat(np.arange(len(start)), number)
            np.add.at(low, self.doc[place], weight[which] * self.impact[place])
            unread[self.doc[place], which] = 0
            depth, step = depth + step, 4 * step
            left = length > depth
            next_impact = np.zeros(len(start), np.int64)
            next_impact[left] = weight[left] * self.impact[start[left] + depth]
            high = low + unread @ next_impact
            least = max(floor, 1)
            if self.docs > most:
                least = max(least, int(np.partition(low, -most)[-most]))
            rivals = np.flatnonzero(high >= least)
            if (low[rivals] == high[rivals]).all():
                rivals = rivals[np.argsort(-low[rivals], kind="stable")][:most]
                return rivals, low[rivals]


def _rank_runs(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weight: np.ndarray, docs: int, words: int,
               most: int) -> DataFrame:
    """Rows (``query``, ``id``, ``score``): the best documents of every run of index rows."""
    schema = T.StructType([T.StructField("query", T.IntegerType(), False), index.schema["id"],
                           T.StructField("score", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_so_far = np.zeros((len(queries), most), np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, RUN_ROWS):
                batch = whole.slice(first, RUN_ROWS)
                batch = batch.take(pc.sort_indices(batch.column(0)))  # the first of equals is the smallest id
                length = batch.column(1).to_numpy()
                held = np.diff(batch.column(2).offsets.to_numpy())
                doc = np.repeat(np.arange(len(length)), held)
                times = batch.column(3).flatten().to_numpy().astype(np.int64)
                slope = 75 + 25 * length * docs // words
                lists = ImpactLists(doc, batch.column(2).flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 12 * slope[doc]),
                                    len(length), len(weight))
                found = []
                for q, (terms, repeats) in enumerate(queries):
                    rows, scores = lists.best(terms, weight[terms] * repeats, most, int(best_so_far[q, 0]))
                    best_so_far[q] = np.sort(np.r_[best_so_far[q], scores])[-most:]
                    found.append((np.full(len(rows), q, np.int32), rows, scores))
                query, rows, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(query), batch.column(0).take(pa.array(rows)), pa.array(scores)],
                                                 names=["query", "id", "score"])

    return index.where(F.size("terms") > 0).mapInArrow(run, schema)


def _query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for row in queries.toLocalIterator():
        length = len(row[1] or "")
        if rows and size + length > block_bytes:
            yield rows
            rows, size = [], 0
        rows.append(tuple(row))
        size += length
    if rows:
        yield rows


def rank_documents(docs: DataFrame, queries: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", most: int = BEST,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``most`` best documents of every query: query id, ``rank`` from 1, document id, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowered.  A term counts more the fewer documents hold it, the more often it
    occurs in the document, and the shorter the document is; scores are
    integers, so every run gives the same ones.  Only documents that score above 0
    are ranked, and equal scores by ascending id, rows without an id last.

    Every row is a document or query of its own, repeated ones too.  Null and
    empty texts have no terms: such documents are never ranked and such queries
    get no rows, nor does any query if the documents are empty.  Other columns
    are not read.
    """
    spark = docs.sparkSession
    source = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("query_text"))
    id_type, ranked = source.schema["query_id"], []
    for block in _query_blocks(source, block_bytes):
        ids = spark.createDataFrame([(q, row[0]) for q, row in enumerate(block)],
                                    T.StructType([T.StructField("query", T.IntegerType()), id_type]))
        best = _rank_block(docs, QueryTerms([row[1] for row in block]), doc_id, text, most)
        ranked.append(materialize(best.join(F.broadcast(ids), "query").select(
            F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score"), "ranked"))
    if not ranked:
        return spark.createDataFrame([], T.StructType([
            T.StructField(query_id, id_type.dataType), T.StructField("rank", T.IntegerType()),
            T.StructField(doc_id, docs.schema[doc_id].dataType), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionByName, ranked)


def _rank_block(docs: DataFrame, terms: QueryTerms, doc_id: str, text: str, most: int) -> DataFrame:
    index = materialize(index_terms(docs, terms, doc_id, text), "term-index")
    filled, words = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.zeros(len(terms), np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[term] = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding + 1)))
    runs = _rank_runs(index, terms.queries, weight, filled, max(words, 1), most)
    by_score = [F.desc("score"), F.asc_nulls_last("id")]
    slices = Window.partitionBy("query", F.pmod(F.xxhash64("id"), F.lit(SLICES))).orderBy(*by_score)
    best = runs.withColumn("rank", F.row_number().over(slices)).where(F.col("rank") <= most)
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*by_score))).where(F.col("rank") <= most)
