"""Near-duplicate groups with many members: all links count, and the work does not grow with the square of a group."""

import random

import numpy as np

from marklake.llm import embeddings, simhash
from marklake.llm.components import connected_components, thin_out


def test_long_lists_of_fingerprints_lose_no_pair(spark):
    draw = random.Random(4)
    # All share their upper half; every second one is a few bits from the one before.
    prints = [0x5AA5C33C << 32 | draw.getrandbits(32) for _ in range(400)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for p in prints]
    prints = [p - (1 << 64) if p >> 63 else p for p in dict.fromkeys(prints)]
    want = {(a, b) for a, x in enumerate(prints) for b, y in enumerate(prints)
            if x < y and ((x ^ y) & (1 << 64) - 1).bit_count() <= 3}
    table = spark.createDataFrame(list(enumerate(prints)), "id long, bits long")
    for long_list in (5, 1000):
        assert {tuple(r) for r in simhash.close_prints(table, long_list=long_list).collect()} == want


def test_fewer_links_join_the_same_nodes(spark):
    draw = random.Random(5)
    links = [(f"{g}-{draw.randrange(20)}", f"{g}-{draw.randrange(20)}") for g in range(30) for _ in range(100)]
    table = spark.createDataFrame(links, "a string, b string").coalesce(2)
    groups = lambda rows: sorted(map(tuple, connected_components(rows, "a", "b").collect()))
    fewer = thin_out(table, at_once=500)
    assert groups(fewer) == groups(table) and fewer.count() < len(links) / 2
    assert thin_out(table.limit(0)).count() == 0


def test_members_near_the_middle_are_counted_without_meeting(spark):
    draw = np.random.default_rng(6)
    middle = draw.standard_normal(24)
    met = []
    for size in (400, 1600):
        near = middle + 0.1 * draw.standard_normal((size, 24))
        # A few lie at the edge of the group, linked with some members only.
        edge = middle + 0.45 * draw.standard_normal((20, 24))
        vectors = np.r_[near, edge, draw.standard_normal((50, 24))]
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = embeddings.near_duplicate_vectors(table, window=64, tile=50).orderBy("vec_id").toPandas()
        assert got.n_links.tolist() == ((units @ units.T >= 0.9).sum(axis=1) - 1).tolist()
        group = spark.createDataFrame([(i, 0) for i in range(size + 20)], "node long, component long")
        rows = table.select(table.vec_id.alias("id"), table.embedding.alias("vector")).selectExpr("id", "1L as copies", "vector")
        met.append(embeddings._meetings(embeddings._members(rows, group, 0.9, 50)).count())
    assert met[1] < 5 * met[0]
