"""Scalar expressions on marks and store keys.

Marks are integers in hundredths of a point.  Means and pass decisions are
computed on integer sums and divided once, so a student whose mean is
exactly the pass mark passes whatever order the marks arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pass mark in hundredths of a point; a mark equal to it passes.
PASS_MARK = 1000

# Highest year the store's inverted-year keys can express (keys hold 9999 - year).
YEAR_INVERSION_BASE = 9999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points(grade_centi: str | Column = "grade_centi") -> Column:
    """Mark in points, as a double."""
    return _col(grade_centi) / F.lit(100)


def passed(grade_centi: str | Column = "grade_centi") -> Column:
    """Whether a single mark reaches the (inclusive) pass mark."""
    return _col(grade_centi) >= F.lit(PASS_MARK)


def exact_mean(total: str | Column, count: str | Column) -> Column:
    """Mean in points from an integer sum of hundredths and a count, divided once."""
    return _col(total).cast("long") / (_col(count).cast("long") * F.lit(100))


def mean_passes(total: str | Column, count: str | Column) -> Column:
    """Whether a mean reaches the pass mark, decided on integers."""
    return _col(total).cast("long") >= _col(count).cast("long") * F.lit(PASS_MARK)


def inverted_year(year: str | Column) -> Column:
    """Four-digit text of 9999 - year, as the store writes course versions."""
    return F.lpad((F.lit(YEAR_INVERSION_BASE) - _col(year)).cast("string"), 4, "0")


def version_seek_key(course_id: str | Column, year: str | Column) -> Column:
    """Store key ``course_id/(9999 - year)``; newer versions sort first."""
    return F.concat(_col(course_id), F.lit("/"), inverted_year(year))


# Packing (timestamp, int) into one DECIMAL(38,0) that orders like the pair:
# micros * 2^32 + (value + 2^31).  Any timestamp and any 32-bit integer fit, and
# the maximum of the packed value is the latest time, then the largest value.
# Unlike a struct, a decimal is a mutable aggregation buffer, so Spark keeps a
# max over it in a hash aggregate with map-side combining instead of sorting.
_PACK_SHIFT = 2 ** 32
_PACK_OFFSET = 2 ** 31
_PACKED = "decimal(38,0)"


def pack_time_int(ts: str | Column, value: str | Column) -> Column:
    """Order-preserving packing of (timestamp, int) into DECIMAL(38,0)."""
    shift = F.lit(_PACK_SHIFT).cast(_PACKED)
    return (F.unix_micros(_col(ts)).cast(_PACKED) * shift
            + (_col(value).cast("long") + F.lit(_PACK_OFFSET)).cast(_PACKED)).cast(_PACKED)


def unpack_int(packed: str | Column) -> Column:
    """The integer half of a packed (timestamp, int)."""
    rest = F.pmod(_col(packed), F.lit(_PACK_SHIFT).cast(_PACKED))
    return (rest.cast("long") - F.lit(_PACK_OFFSET)).cast("int")


def unpack_time(packed: str | Column) -> Column:
    """The timestamp half of a packed (timestamp, int), exactly."""
    shift = F.lit(_PACK_SHIFT).cast(_PACKED)
    exact_multiple = _col(packed) - F.pmod(_col(packed), shift)
    return F.timestamp_micros((exact_multiple / shift).cast("long"))
