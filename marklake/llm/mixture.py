"""Mixes the documents of several sources so that each fills its share of a budget.

A source's budget is met in whole documents.  Documents are counted by exact
length, whole rounds of the source are taken as long as they fit, a seeded
proportional draw over the length counts covers most of what remains, and a
bounded-knapsack table over the lengths left fits the last words.  Only then are
documents picked: of each length as many as the plan says, in an order that a
hash of the id and the seed fixes.  Reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklake.session import materialize

WEIGHTS = (1, 2, 3)
MOST_ROUNDS = 3
#: Mean documents' worth of words that the proportional draw leaves for the exact fit.
ROOM = 16
#: Documents of one source and length are ranked in so many separate slices.
SLICES = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most_rounds`` times its source's
    size; what is cut off goes to the others by weight.  The sources that end at
    their limit are those with the least limit per weight, so one ordered pass
    over the sources finds the share per weight that the others get.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sources.withColumn("__weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
               .withColumn("__limit", most_rounds * F.col("source_size")))
    by_limit = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(before), F.lit(0)))
             / F.sum("__weight").over(after))
    shared = weighed.withColumn("__share", share)
    free = F.when(F.col("__share") * F.col("__weight") <= F.col("__limit"), F.col("__share"))
    return (shared.withColumn("__level", F.max(free).over(everything))
            .withColumn("target", F.least(F.col("__limit").cast("double"),
                                          F.coalesce(F.col("__level") * F.col("__weight"), F.lit(0.0))))
            .select("source", "source_size", "target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum to ``budget``.

    Falls short of the budget only where no choice of the documents left can fill it.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    draw = np.random.default_rng(seed)
    take = np.minimum(counts, np.floor(counts * (budget / total) + draw.random(len(counts))).astype(np.int64))
    order = draw.permutation(len(lengths))
    room = ROOM * total // int(counts.sum())
    over = int((lengths * take).sum()) - budget + min(budget, room)
    for i in order:
        if over <= 0:
            break
        drop = min(int(take[i]), -(-over // int(lengths[i])))
        take[i] -= drop
        over -= drop * int(lengths[i])
    left = budget - int((lengths * take).sum())
    reached, item, units = np.zeros(left + 1, bool), np.full(left + 1, -1), np.zeros(left + 1, np.int64)
    reached[0] = True
    for i in order:
        spare, unit = min(int(counts[i] - take[i]), left // int(lengths[i])), 1
        while spare > 0 and not reached[left]:
            unit = min(unit, spare)
            size = unit * int(lengths[i])
            new = np.flatnonzero(reached[:left + 1 - size] & ~reached[size:]) + size
            reached[new], item[new], units[new] = True, i, unit
            spare, unit = spare - unit, 2 * unit
        if reached[left]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, n = item[at], units[at]
        take[i] += n
        at -= int(n * lengths[i])
    return take


def _source_fitter(seed: int):
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        rounds = int(target // size)
        rest = int(round(target - rounds * size))
        picked = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), rest, seed)
        return pd.DataFrame({"source": rows["source"], "size": rows["size"], "rounds": rounds, "picked": picked})
    return fit


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most_rounds: int = MOST_ROUNDS, seed: int = 0,
                keep: Sequence[str] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per row of ``docs``: the id, ``size`` (words between white
    space; a null or empty text has none), ``source_size``, ``target`` of its
    source, ``taken`` and ``times``: the mix takes the whole document so many times,
    at most ``most_rounds``.  The columns ``keep`` follow; their names must not clash.
    Null sources form one source.  Of repeated rows each counts as a document.

    The sources are taken to be few enough for one task to order their names;
    all that grows with the documents is dealt by source, length and slice.
    """
    order = F.xxhash64(F.lit(seed), F.col(doc_id))
    row = F.lit(0).cast("long")
    if keep:  # these columns stay out of the counting and come back by row
        row = F.col("__row")
        docs = materialize(docs.select(*dict.fromkeys([doc_id, text, source, *keep])).withColumn("__row", F.monotonically_increasing_id()),
                           "mixture-rows")
    sized = materialize(docs.select(
        F.col(doc_id).alias("__id"), F.col(source).alias("source"), order.alias("__order"), row.alias("__row"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    ).withColumn("__slice", F.pmod(F.col("__order"), F.lit(SLICES))), "mixture-sizes")
    slices = materialize(sized.groupBy("source", "size", "__slice").agg(F.count("*").alias("n")), "mixture-counts")
    sources = materialize(source_targets(
        slices.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
        weights, most_rounds), "mixture-targets")

    same = lambda a, b, *columns: [a[c].eqNullSafe(b[c]) for c in columns]
    lengths = slices.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    plan = (lengths.join(sources, same(lengths, sources, "source")).drop(sources["source"])
            .groupBy("source").applyInPandas(_source_fitter(seed),
                                             "source string, size long, rounds int, picked long"))
    earlier = Window.partitionBy("source", "size").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("__before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    quota = materialize(placed.join(plan, same(placed, plan, "source", "size"))
                        .select(placed["source"], placed["size"], "__slice", "rounds",
                                F.greatest(F.lit(0), F.col("picked") - F.col("__before")).alias("__quota")),
                        "mixture-quota")
    ranked = sized.withColumn("__rank", F.row_number().over(
        Window.partitionBy("source", "size", "__slice").orderBy("__order", "__id")))
    fitted = ranked.join(quota, same(ranked, quota, "source", "size", "__slice"), "left").select(
        "__id", "__row", ranked["source"], ranked["size"],
        F.coalesce(F.col("rounds") + (F.col("__rank") <= F.col("__quota")).cast("int"), F.lit(0)).alias("__times"))
    mixed = fitted.join(sources, same(fitted, sources, "source"), "left").select(
        "__row", F.col("__id").alias(doc_id), "size", "source_size", "target", (F.col("size") * F.col("__times")).alias("taken"),
        F.col("__times").cast("int").alias("times"))
    if keep:
        mixed = mixed.join(docs.select("__row", *(c for c in keep if c != doc_id)), "__row")
    return mixed.drop("__row")
