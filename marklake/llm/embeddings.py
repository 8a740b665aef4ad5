"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated random hashes (on which side
of random planes it lies), sorts the vectors by that key, and compares each with a
bounded number of neighbours.  Vectors at a small angle share a long prefix of
bits, so in one pass or another they come to stand close together.  How soon depends
on how crowded the place is: each pass tells from the keys around a vector how likely
it has met any vector at the least cosine.  Vectors for which that is not yet likely
enough go through further passes among themselves, or are all compared with one
another once that costs less.  Pairs that reach the wanted cosine are united over all
passes.  A group can have more members than a window, so links are counted in a last
step.  Members so close to the middle of a large group that any two of them must be
linked are counted without comparing them; the others are compared with all members, in
tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.llm.components import connected_components, forest
from marklake.session import materialize

LEAST_COSINE = 0.9
WINDOW = 512
#: Chance that a pair just at the least cosine is brought together, wherever it lies.
RECALL = 0.97
TILE = 2048
#: Windows in each sorted range; neighbours across the border of two ranges are not compared.
LEAST_WINDOWS = 32
#: Passes that are sorted at once; more follow in turn.
MOST_AT_ONCE = 16


def _same_side(cosine: float) -> float:
    """Chance that a random plane leaves two vectors at ``cosine`` on one side."""
    return 1 - math.acos(cosine) / math.pi


def planned_passes(vectors: int, cosine: float, window: int, recall: float) -> int:
    """Passes after which evenly spread vectors have met those at ``cosine`` with probability ``recall``."""
    if vectors <= window:
        return 1
    together = _same_side(cosine) ** (math.log2(vectors / window) + 1.5)
    return 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def _vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded to one width, and their lengths."""
    lengths = np.array(column.value_lengths(), np.int64)
    out = np.zeros((len(column), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.array(column.flatten(), np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True)), lengths


def _alike(a: np.ndarray, b: np.ndarray, a_len: np.ndarray, b_len: np.ndarray, cosine: float) -> np.ndarray:
    return (a @ b.T >= cosine) & (a_len[:, None] == b_len)


def _planes(nth: int, width: int, seed: int) -> np.ndarray:
    """Random planes of a pass, as columns; vectors of any width meet the same ones."""
    return np.random.default_rng((seed, nth)).standard_normal((width, 63))


def _project(first_pass: int, passes: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                vectors, _ = _vectors(part.column(1))
                for nth in range(first_pass, first_pass + passes):
                    key = ((vectors @ _planes(nth, vectors.shape[1], seed) > 0) @ (1 << np.arange(62, -1, -1))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), nth, np.int32)), pa.array(key), *part.columns],
                        names=["pass", "key", "id", "vector"])
    return run


def _stay_together(vectors: np.ndarray, nth: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Chance that a vector at ``cosine`` in a random direction shares the first 0, 1, 2, ... bits of each key.

    The farther a vector lies from a plane, the less likely the plane parts the two.
    """
    out = np.ones((len(vectors), 64), np.float32)
    for k in np.unique(nth):
        away = np.abs(vectors[nth == k] @ _planes(k, vectors.shape[1], seed)) * (cosine / math.sqrt(max(1e-12, 1 - cosine * cosine)))
        away = np.minimum(away, 8)
        # The normal distribution function, to within 0.0002.
        out[nth == k, 1:] = np.cumprod(1 / (1 + np.exp(-1.5976 * away - 0.07056 * away ** 3)), axis=1)
    return out


def _surety(nth: np.ndarray, key: np.ndarray, together: np.ndarray, window: int) -> np.ndarray:
    """How surely each vector met one at the least cosine: the negative log of the chance that it did not.

    All vectors whose keys share more bits with its own than the nearest keys outside
    its window do were compared with it.  The rows may be a part of all: past the first
    and the last one, vectors can follow that were not compared.
    """
    at = np.arange(len(key))
    first, last = np.searchsorted(nth, nth), np.searchsorted(nth, nth, side="right") - 1
    bits = np.zeros(len(key), np.int64)
    for outside, unseen in ((at - window - 1, first == 0), (at + window + 1, last == len(key) - 1)):
        there = unseen | (outside >= first) & (outside <= last)
        unlike = (key ^ key[np.clip(outside, first, last)]) >> 10
        bits = np.maximum(bits, np.where(there, 54 - np.frexp(unlike.astype(float))[1], 0))
    return -np.log(np.maximum(1 - together[at, bits].astype(float), 1e-9))


def _compare_neighbours(cosine: float, window: int, seed: int):
    """Compares each vector with the ``window`` before it; a group found in one block gives one link a member.

    Rows with ``surety`` instead of ``b`` tell how surely ``a`` met all that is like it.
    """
    names = ["a", "b", "surety"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail, seen = None, []
        for batch in batches:
            for first in range(0, batch.num_rows, window):
                block = pa.Table.from_batches([batch.slice(first, window)])
                joined = block if tail is None else pa.concat_tables([tail, block])
                vectors, lengths = _vectors(joined["vector"].combine_chunks())
                nth, ids = joined["pass"].to_numpy(), joined["id"].to_numpy()
                new = len(joined) - len(block)
                alike = _alike(vectors[new:], vectors, lengths[new:], lengths, cosine) & (nth[new:, None] == nth)
                a, b = np.nonzero(alike)
                near = (b < a + new) & (a + new - b <= window)
                root = forest(a[near] + new, b[near], len(joined))
                hung = np.flatnonzero(root != np.arange(len(joined)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[root[hung]]), pa.array(ids[hung]), pa.nulls(len(hung), pa.float64())], names=names)
                seen.append((ids[new:], nth[new:], block["key"].to_numpy(), _stay_together(vectors[new:], nth[new:], cosine, seed)))
                tail = joined.slice(max(0, len(joined) - window))
        if seen:
            ids, nth, key, together = map(np.concatenate, zip(*seen))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.nulls(len(ids), pa.int64()), pa.array(_surety(nth, key, together, window))], names=names)
    return run


def _count_links(cosine: float):
    """Counts links between two tiles of a group."""
    def count(rows: pa.Table) -> pa.RecordBatch:
        vectors, lengths = _vectors(rows["vector"].combine_chunks())
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        tile = rows["tile"].to_numpy()
        if rows["one"][0] == rows["other"][0]:
            alike = _alike(vectors, vectors, lengths, lengths, cosine)
            np.fill_diagonal(alike, False)
            links = alike @ copies
        else:
            left = tile == rows["one"][0].as_py()
            alike = _alike(vectors[left], vectors[~left], lengths[left], lengths[~left], cosine)
            links = np.zeros(len(ids), np.int64)
            links[left], links[~left] = alike @ copies[~left], copies[left] @ alike
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64))], names=["id", "links"])
    return count


def _find_links(cosine: float):
    """Finds the groups that links between two tiles form, with one link a member."""
    def find(rows: pa.Table) -> pa.RecordBatch:
        vectors, lengths = _vectors(rows["vector"].combine_chunks())
        ids, tile = rows["id"].to_numpy(), rows["tile"].to_numpy()
        left = np.flatnonzero(tile == rows["one"][0].as_py())
        right = np.flatnonzero(tile == rows["other"][0].as_py())
        a, b = np.nonzero(_alike(vectors[left], vectors[right], lengths[left], lengths[right], cosine))
        root = forest(left[a], right[b], len(ids))
        hung = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[root[hung]]), pa.array(ids[hung])], names=["a", "b"])
    return find


def _each_meeting(handle):
    """Applies ``handle`` to the rows of each two tiles that meet; rows come sorted by meeting."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            keys = np.stack([rows[c].to_numpy() for c in ("component", "one", "other")])
            cut = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
            for a, b in zip(cut[:-1], cut[1:]):
                yield handle(rows.slice(a, b - a))
            waiting = rows.slice(cut[-1])
        if waiting is not None and len(waiting):
            yield handle(waiting)
    return run


def _sum_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the unit vectors of each component in a batch."""
    for batch in batches:
        component, at = np.unique(batch.column(0).to_numpy(), return_inverse=True)
        widths = np.array(batch.column(1).value_lengths(), np.int64)
        sums, width = np.zeros((len(component), widths.max(initial=0))), np.zeros(len(component), np.int64)
        np.add.at(sums, at, _vectors(batch.column(1))[0])
        width[at] = widths
        yield pa.RecordBatch.from_arrays([pa.array(component), pa.array([s[:w] for s, w in zip(sums, width)], pa.list_(pa.float64()))],
                                         names=["component", "direction"])


def _mark_inner(cosine: float):
    """Marks members within half the angle of a link from the middle of their group: any two of them are linked."""
    least = math.sqrt((1 + cosine) / 2) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (vectors, _), (middles, _) = _vectors(batch.column(3)), _vectors(batch.column(4))
            inner = (vectors * middles).sum(axis=1) >= least
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(inner)], names=["component", "id", "copies", "inner"])
    return run


def _members(vectors: DataFrame, groups: DataFrame, cosine: float, tile: int) -> DataFrame:
    """Members of all groups with the tiles they are dealt to and the number of tiles these meet.

    ``sure`` counts the links that need no comparison, copies of the member itself aside.
    The first tiles of a group hold its outer members and meet all others; the tiles of
    inner members meet only these.
    """
    grouped = vectors.join(groups, vectors["id"] == groups["node"]).select("component", "id", "copies", "vector")
    large = materialize(groups.groupBy("component").count().where(F.col("count") > tile).select("component"), "large-groups")
    middles = materialize(
        grouped.select("component", "vector").join(large, "component").mapInArrow(_sum_directions, "component long, direction array<double>")
        .groupBy("component").agg(vector_to_array(Summarizer.sum(array_to_vector("direction"))).alias("middle")), "group-middles")
    marked = grouped.join(middles, "component").select("component", "id", "copies", "vector", "middle")
    inner = materialize(marked.mapInArrow(_mark_inner(cosine), "component long, id long, copies long, inner boolean").where("inner"), "inner-members")
    counts = materialize(groups.groupBy("component").agg(F.count("*").alias("all")).join(
        inner.groupBy("component").agg(F.count("*").alias("n_inner"), F.sum("copies").alias("inner_copies")), "component", "left")
        .select("component", F.ceil((F.col("all") - F.coalesce("n_inner", F.lit(0))) / tile).alias("outer_tiles"),
                F.ceil(F.coalesce("n_inner", F.lit(0)) / tile).alias("inner_tiles"), "inner_copies"), "group-tiles")
    own = F.when(F.col("inner"), F.col("inner_tiles")).otherwise(F.col("outer_tiles"))
    return (grouped.join(inner.select("id", "inner"), "id", "left").join(counts, "component")
            .withColumn("tile", F.pmod(F.xxhash64("id"), own) + F.when(F.col("inner"), F.col("outer_tiles")).otherwise(0))
            .withColumn("meets", F.col("outer_tiles") + F.when(F.col("inner"), 0).otherwise(F.col("inner_tiles")))
            .withColumn("sure", F.when(F.col("inner"), F.col("inner_copies") - F.col("copies")).otherwise(0)))


def _meetings(members: DataFrame) -> DataFrame:
    """Brings each ``tile`` of a component together with the first ``meets`` tiles of it."""
    met = (members.where("meets > 0")
           .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1)))
           .select("component", F.least("tile", "with").alias("one"), F.greatest("tile", "with").alias("other"),
                   "tile", "id", "copies", "vector"))
    return met.repartition("component", "one", "other").sortWithinPartitions("component", "one", "other")


def _links(vectors: DataFrame, cosine: float, window: int, recall: float, tile: int, seed: int) -> DataFrame:
    """Links (``a``, ``b``) that join the vectors at ``cosine`` or more into groups.

    A pair is sure to have met once one of its vectors is, so that only vectors that
    are not go on, and only among themselves.
    """
    enough, done = -math.log(1 - recall), 0
    left = vectors.select("id", "copies", "vector", F.lit(0.0).alias("sure"))
    count = left.count()
    needed = planned_passes(count, cosine, window, recall)
    found = []
    while count and (not done or 4 * needed * window < count):
        passes = min(needed, MOST_AT_ONCE)
        met = materialize(
            left.select("id", "vector")
            .mapInArrow(_project(done, passes, seed), f"pass int, key long, id long, vector {vectors.schema['vector'].dataType.simpleString()}")
            .repartitionByRange(max(1, count * passes // (LEAST_WINDOWS * window)), "pass", "key", "id").sortWithinPartitions("pass", "key", "id")
            .mapInArrow(_compare_neighbours(cosine, window, seed), "a long, b long, surety double"), "vector-passes")
        found.append(met.where("b is not null").select("a", "b"))
        done += passes
        gained = met.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("surety").alias("gained"))
        left = materialize(left.drop("gained").join(gained, "id").withColumn("sure", F.col("sure") + F.col("gained"))
                           .where(F.col("sure") < enough), "vectors-left")
        more = F.ceil((enough - F.col("sure")) * passes / F.greatest("gained", F.lit(1e-9)))
        count, needed = left.agg(F.count("*"), F.coalesce(F.percentile_approx(more, 0.5), F.lit(0))).first()
    if count:
        tiles = max(math.ceil(count / tile), min(16, math.ceil(count / window)))
        crowd = (left.withColumn("component", F.lit(0).cast("long")).withColumn("meets", F.lit(tiles).cast("long"))
                 .withColumn("tile", F.pmod(F.xxhash64("id"), "meets")))
        found.append(_meetings(crowd).mapInArrow(_each_meeting(_find_links(cosine)), "a long, b long"))
    return reduce(DataFrame.unionByName, found) if found else vectors.select(F.col("id").alias("a"), F.col("id").alias("b"))


def near_duplicate_vectors(table: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding",
                           cosine: float = LEAST_COSINE, window: int = WINDOW, recall: float = RECALL,
                           tile: int = TILE, seed: int = 0) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors at ``cosine`` or more, ``component_id``
    is the smallest id that links reach, and ``kept`` marks the vector that bears
    it.  Vectors that are null, empty or zero, or that hold a null or a value that
    is not finite, have no links, nor do vectors of different lengths.  Copies are
    compared once.  Ids are whole numbers and are taken to be unique.
    """
    values = F.col(vector)
    sound = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(values, lambda x: x != 0), F.lit(False))
    content = F.when(sound, F.xxhash64(values))
    vectors = materialize(table.where(sound).groupBy(content.alias("content")).agg(
        F.min(vec_id).cast("long").alias("id"), F.count("*").alias("copies"), F.first(values).alias("vector")), "vectors")
    links = _links(vectors, cosine, window, recall, tile, seed)
    groups = materialize(connected_components(links, "a", "b"), "vector-groups")
    members = _members(vectors, groups, cosine, tile)
    counted = (_meetings(members).mapInArrow(_each_meeting(_count_links(cosine)), "id long, links long")
               .unionByName(members.where("sure > 0").select("id", F.col("sure").alias("links")))
               .groupBy("id").agg(F.sum("links").alias("links")))
    known = materialize(vectors.drop("vector").join(groups, vectors["id"] == groups["node"], "left").drop("node")
                        .join(counted, "id", "left"), "vector-links")
    rows = table.select(F.col(vec_id).alias("__id"), content.alias("__content"))
    component = F.coalesce("component", "id", "__id")
    return rows.join(known, rows["__content"] == known["content"], "left").select(
        F.col("__id").alias(vec_id), (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("__id"), F.lit(False)).alias("kept"))
