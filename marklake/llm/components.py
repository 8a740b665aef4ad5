"""Connected components of a graph held as an edge table.

Alternates the large-star and small-star steps of Kiveris and others ("Connected
Components in MapReduce and Beyond", 2014): each hangs the neighbours of a node
on the smallest node near it, until every component is one star around its
smallest node.  Each step is an aggregate and a join of stored tables, so the
planner may split the edges of a hub, and a lost executor costs one step at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.session import materialize


#: Links that a task holds at once when it thins them out.
LINKS_AT_ONCE = 1 << 20


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions by the links (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def thin_out(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Joins the same nodes by fewer links: of those that a task holds at once, each node keeps one, to a node of its group.

    ``links`` has two columns of one type, without nulls.
    """
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= at_once:
                yield hung(held)
                held = []
        if held:
            yield hung(held)

    def hung(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes = pa.concat_arrays([b.column(k) for k in (0, 1) for b in held]).dictionary_encode()
        at = nodes.indices.to_numpy()
        root = forest(at[:len(at) // 2], at[len(at) // 2:], len(nodes.dictionary))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([nodes.dictionary.take(pa.array(root[moved])), nodes.dictionary.take(pa.array(moved))],
                                          names=held[0].schema.names)

    return links.mapInArrow(thin, links.schema)


def _hang_on_smallest(edges: DataFrame) -> DataFrame:
    """Edges (node, near) with the smallest of the node and all that is near it."""
    least = materialize(edges.groupBy("node").agg(F.min("near").alias("least")), "star-least")
    least = least.select(F.col("node").alias("__node"), F.least("__node", "least").alias("least"))
    return edges.join(least, edges["node"] == least["__node"]).drop("__node")


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("node", "near")
    return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(mark.bitwiseAND(0xFFFFFFFF)), F.lit(0)),
                           F.coalesce(F.sum(F.shiftrightunsigned(mark, 32)), F.lit(0))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (``node``, ``component``) for every node that a link joins to another one.

    ``component`` is the smallest node that can be reached.  Links may repeat,
    stand in either direction or join a node to itself; links with a null are ignored.
    """
    edges = materialize(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("near"))
                        .where((F.col(left) != F.col(right))).distinct(), "links")
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = materialize(_hang_on_smallest(both).where("near > node")
                            .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct(), "large-star")
        hung = _hang_on_smallest(large)
        edges = materialize(hung.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("near")),
            F.struct(F.col("near").alias("node"), F.col("least").alias("near")))).alias("e"))
            .select("e.*").where("node != near").distinct(), "small-star")
        before, now = now, _state(edges)
    stars = edges.select("node", F.col("near").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
