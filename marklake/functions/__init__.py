"""Column expressions shared by the operators (all built-in, JVM-side)."""

from marklake.functions.expressions import (
    PASS_MARK,
    exact_mean,
    inverted_year,
    mean_passes,
    pack_time_int,
    passed,
    points,
    unpack_int,
    unpack_time,
    version_seek_key,
)

__all__ = ["PASS_MARK", "exact_mean", "inverted_year", "mean_passes", "pack_time_int", "passed",
           "points", "unpack_int", "unpack_time", "version_seek_key"]
