"""Grouped rates and means.

All of them are sums and counts, so Spark computes them as a partial
aggregate before the shuffle and a final one after it: a hot group (the
seminar every student takes) costs one partial row per task, not one row
per mark.

With ``summed`` the input holds the totals of smaller groups instead of marks.
Several reports can then share totals that were read from the marks once, and
since totals are integers, their results stay the same to the last digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.expressions import exact_mean, mean_passes, passed


def pass_totals(df: DataFrame, keys: Sequence[str], grade: str = "grade_centi",
                summed: bool = False) -> DataFrame:
    """Number of passing marks and of all marks per group."""
    passes, marks = ((F.sum("passes"), F.sum("marks")) if summed
                     else (F.count_if(passed(grade)), F.count(F.lit(1))))
    return df.groupBy(*keys).agg(passes.alias("passes"), marks.alias("marks"))


def grouped_pass_rate(df: DataFrame, keys: Sequence[str], grade: str = "grade_centi",
                      summed: bool = False) -> DataFrame:
    """Share of marks that reach the pass mark, per group."""
    return (pass_totals(df, keys, grade, summed)
            .select(*keys, (F.col("passes") / F.col("marks")).alias("pass_rate")))


def grouped_mean(df: DataFrame, keys: Sequence[str], grade: str = "grade_centi",
                 name: str = "avg_grade") -> DataFrame:
    """Exact mean mark in points per group: integer sum over 100 x count."""
    return (df.groupBy(*keys)
            .agg(exact_mean(F.sum(grade), F.count(F.lit(1))).alias(name)))


def member_totals(df: DataFrame, keys: Sequence[str], grade: str = "grade_centi",
                  summed: bool = False) -> DataFrame:
    """Integer sum and count of marks per group."""
    total, marks = (F.sum("total"), F.sum("marks")) if summed else (F.sum(grade), F.count(F.lit(1)))
    return df.groupBy(*keys).agg(total.cast("long").alias("total"), marks.alias("marks"))


def member_pass_rate(df: DataFrame, keys: Sequence[str], member: str,
                     grade: str = "grade_centi", summed: bool = False) -> DataFrame:
    """Two levels: each member passes when their mean reaches the pass mark,
    then the share of passing members per group.  With ``summed`` the input has
    one row of totals per member and group, which needs no grouping by member."""
    per_member = df if summed else member_totals(df, [*keys, member], grade)
    return (per_member.groupBy(*keys)
            .agg((F.count_if(mean_passes("total", "marks")) / F.count(F.lit(1)))
                 .alias("pass_rate")))
