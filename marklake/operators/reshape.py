"""Nesting long rows into maps and back (dynamic pivots without ``pivot``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_to_map(df: DataFrame, keys: Sequence[str], map_key: Column, value: Column,
                name: str) -> DataFrame:
    """One row per group with a map of ``map_key`` to ``value``.

    Keys within a group must be unique (Spark raises on a duplicate).  The
    set of map keys is open-ended, which is why this is not a ``pivot``.
    """
    entry = F.struct(map_key.alias("k"), value.alias("v"))
    return df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def unnest_map(df: DataFrame, keys: Sequence[str], column: str, key_name: str,
               value_name: str) -> DataFrame:
    """One row per map entry."""
    return df.select(*keys, F.explode(column).alias(key_name, value_name))


def fan_out(df: DataFrame, array_col: str, name: str) -> DataFrame:
    """One row per distinct element of an array column."""
    return (df.withColumn(name, F.explode(F.array_distinct(F.col(array_col))))
            .drop(array_col))
