"""Ranking within groups.

Positions run from 0 by descending score; ties are broken by an ascending
text column, so positions are distinct.  A plain ``row_number`` window sorts
a whole group in one task, and a group can be huge (a program holding a
third of all students).  ``rank_in_group`` therefore never sorts a group as
a unit:

1. rows are counted per (group, score) -- one row per distinct score -- and
   a running sum over those counts gives each score the number of rows
   ranked above it;
2. rows with the same score are counted per prefix of the tie-break column,
   and a running sum within the tie gives each prefix its offset; this splits
   even a huge set of exact ties;
3. the final ``row_number`` runs inside (group, score, prefix) only.

The position is the sum of the two offsets and that row number.  With a
limit, scores and prefixes that start at or after it are dropped before any
row is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of the tie-break column that split a set of exact ties.
TIE_PREFIX = 6


def _preceding_sum(partition: Sequence[str], order) -> Window:
    return (Window.partitionBy(*partition).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))


def rank_in_group(df: DataFrame, keys: Sequence[str], score: str, tiebreak: str,
                  position: str = "position", limit: int | None = None,
                  tie_prefix: int | None = TIE_PREFIX) -> DataFrame:
    """Adds ``position`` (INT, from 0) by descending ``score`` then ascending
    ``tiebreak`` within each group of ``keys``; keeps positions below
    ``limit`` when given.  ``tie_prefix=None`` ranks each group with a single
    window instead (for groups known to be small).

    The input is read several times; pass a stored table, not an expensive
    lazy plan.
    """
    keys = list(keys)
    order = [F.col(score).desc(), F.col(tiebreak).asc()]
    if tie_prefix is None:
        ranked = df.withColumn(
            position, (F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
            .cast("int"))
        return ranked if limit is None else ranked.where(F.col(position) < limit)

    rows = df.withColumn("_p", F.substring(F.col(tiebreak), 1, tie_prefix))
    by_score = (rows.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_n"))
                .withColumn("_above", F.coalesce(
                    F.sum("_n").over(_preceding_sum(keys, F.col(score).desc())), F.lit(0)))
                .drop("_n"))
    by_prefix = (rows.groupBy(*keys, score, "_p").agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_before", F.coalesce(
                     F.sum("_n").over(_preceding_sum([*keys, score], F.col("_p").asc())),
                     F.lit(0)))
                 .drop("_n"))
    if limit is not None:
        by_score = by_score.where(F.col("_above") < limit)
    offsets = by_prefix.join(by_score, [*keys, score])
    if limit is not None:
        offsets = offsets.where(F.col("_above") + F.col("_before") < limit)
    inner = Window.partitionBy(*keys, score, "_p").orderBy(F.col(tiebreak).asc())
    ranked = (rows.join(offsets, [*keys, score, "_p"])
              .withColumn(position, (F.col("_above") + F.col("_before")
                                     + F.row_number().over(inner) - 1).cast("int"))
              .select(*df.columns, position))
    return ranked if limit is None else ranked.where(F.col(position) < limit)


def collect_ranking(ranked: DataFrame, keys: Sequence[str], fields: Sequence[str],
                    name: str = "ranking") -> DataFrame:
    """One row per group with its rows as a list ordered by the first field.

    The first field is the numeric position, so position 2 precedes 10.
    """
    entry = F.struct(*[F.col(c) for c in fields])
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias(name))
