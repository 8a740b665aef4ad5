"""The wide-column store as a cell table: (row_key, family, qualifier, value[, written_at]).

Raw exports hold one row per cell *version*; the version in force is the one
with the latest ``written_at``.  Decoders turn cells into typed rows and set
malformed cells aside with their row key and a reason instead of failing a
whole job on one bad cell.  Encoders write report rows in the store's
packed layouts, and ``upsert_cells`` applies new cells over existing ones
the way a store write does: rewritten cells are replaced, all others stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklake.functions.expressions import YEAR_INVERSION_BASE, pack_time_int, unpack_int
from marklake.schemas import CELL_KEY, MARK_KEY
from marklake.session import materialize

# Valid shapes in the legacy store.
YEAR_PATTERN = r"^[0-9]{4}\z"                  # four ASCII digits
MARK_VALUE_PATTERN = r"^[0-9]{1,9}\z"          # unsigned integer, no point or spaces
VERSION_KEY_PATTERN = r"(?s)^(.+)/([0-9]{4})\z"  # course_id/(9999 - version_year); ids may hold line breaks
STUDENT_PART_LENGTH = 12                       # 2 characters of semester, 10 of student id


def select_cells(cells: DataFrame, family: str, qualifier: str | None = None) -> DataFrame:
    """Restricts a cell table to one family, or one column; pushed to the scan."""
    cond = F.col("family") == family
    if qualifier is not None:
        cond = cond & (F.col("qualifier") == qualifier)
    return cells.where(cond)


def latest_cells(cells: DataFrame, key: Sequence[str] = CELL_KEY) -> DataFrame:
    """The version in force of each cell: the latest ``written_at``.

    Versions sharing a ``written_at`` are copies of each other; the larger
    value is taken so the result never depends on input order.  Cells are dealt
    by row key first, so that they are sorted once, after the shuffle, and not
    before it as well.
    """
    latest = F.max(F.struct("written_at", "value")).alias("_v")
    return (cells.select(*key, "written_at", "value").repartition(key[0]).groupBy(*key).agg(latest)
            .select(*key, F.col("_v.value").alias("value"),
                    F.col("_v.written_at").alias("written_at")))


# ---------------------------------------------------------------- marks


def _mark_parts(row_key: Column):
    parts = F.split(row_key, "/", -1)
    return [F.get(parts, i) for i in range(3)], F.size(parts)


def _mark_key_ok(row_key: Column) -> Column:
    (year, middle, course), n = _mark_parts(row_key)
    return ((n == 3) & year.rlike(YEAR_PATTERN)
            & (F.length(middle) >= STUDENT_PART_LENGTH) & (F.length(course) > 0))


def _mark_cells_in_force(cells: DataFrame) -> DataFrame:
    return (latest_cells(select_cells(cells, "#", "G"), ["row_key"])
            .withColumn("_key_ok", _mark_key_ok(F.col("row_key")))
            .withColumn("_value_ok", F.col("value").rlike(MARK_VALUE_PATTERN)))


def decode_grade_cells(cells: DataFrame, share: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed marks from the raw mark store, and the cells set aside.

    Reads only ``#:G``; per row key the latest version is in force.  Keys are
    ``YEAR/SS NNNNNNNNNN.../COURSE`` (characters after the 12th of the middle
    part are ignored) and values 1 to 9 ASCII digits.  Two row keys that decode
    to one mark key keep the later cell, then the larger mark.

    Returns ``(marks, rejects)``; rejects hold ``row_key, value, reason`` with
    reason ``key`` for a malformed key, else ``value``.  With ``share`` the
    in-force cells are written once to the work folder, so using both results
    does not aggregate the raw store twice.
    """
    in_force = _mark_cells_in_force(cells)
    if share:
        in_force = materialize(in_force, "grade-cells-in-force")
    (year, middle, course), _ = _mark_parts(F.col("row_key"))
    valid = (in_force.where(F.col("_key_ok") & F.col("_value_ok"))
             .select(year.cast("int").alias("year"),
                     F.substring(middle, 1, 2).alias("semester"),
                     F.substring(middle, 3, 10).alias("student_id"),
                     course.alias("course_id"),
                     F.col("value").cast("int").alias("grade_centi"),
                     "written_at"))
    latest = F.max(pack_time_int("written_at", "grade_centi")).alias("_m")
    marks = (valid.groupBy(*MARK_KEY).agg(latest)
             .select(*MARK_KEY, unpack_int("_m").alias("grade_centi")))
    rejects = (in_force.where(~(F.col("_key_ok") & F.col("_value_ok")))
               .select("row_key", "value",
                       F.when(~F.col("_key_ok"), F.lit("key")).otherwise(F.lit("value"))
                       .alias("reason")))
    return marks, rejects


def first_cells(cells: DataFrame) -> DataFrame:
    """Each row's first cell in (family, qualifier) byte order, latest version,
    unvalidated: how a reader that takes "the first value" of a row sees it."""
    latest = latest_cells(cells)
    first = F.min(F.struct("family", "qualifier", "value")).alias("_c")
    return (latest.groupBy("row_key").agg(first)
            .select("row_key", "_c.family", "_c.qualifier", "_c.value"))


# ---------------------------------------------------------------- courses and students


def _version_key(cells: DataFrame) -> DataFrame:
    return (cells
            .withColumn("_key_ok", F.col("row_key").rlike(VERSION_KEY_PATTERN))
            .withColumn("course_id", F.regexp_extract("row_key", VERSION_KEY_PATTERN, 1))
            .withColumn("version_year",
                        F.lit(YEAR_INVERSION_BASE)
                        - F.regexp_extract("row_key", VERSION_KEY_PATTERN, 2).cast("int")))


def _key_rejects(decoded: DataFrame) -> DataFrame:
    return (decoded.where(~F.col("_key_ok"))
            .select("row_key", "family", "qualifier", "value", F.lit("key").alias("reason")))


def decode_course_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Course names per version from ``#:N`` cells of ``course_id/(9999 - year)`` rows.

    Returns ``(versions, rejects)``: ``course_id, version_year, course_name`` and
    the in-force cells whose key has another shape.
    """
    names = latest_cells(select_cells(cells, "#", "N"))
    decoded = _version_key(names)
    versions = (decoded.where(F.col("_key_ok"))
                .select("course_id", "version_year", F.col("value").alias("course_name")))
    return versions, _key_rejects(decoded)


def decode_course_staff_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Instructors per course version from family ``I`` (qualifier = slot)."""
    staff = latest_cells(select_cells(cells, "I"))
    decoded = _version_key(staff)
    rows = (decoded.where(F.col("_key_ok"))
            .select("course_id", "version_year", F.col("qualifier").alias("slot"),
                    F.col("value").alias("instructor")))
    return rows, _key_rejects(decoded)


def decode_student_cells(cells: DataFrame) -> DataFrame:
    """Each student's program from the latest ``#:P`` cell; row key = student id."""
    programs = latest_cells(select_cells(cells, "#", "P"))
    return programs.select(F.col("row_key").alias("student_id"), F.col("value").alias("program"))


# ---------------------------------------------------------------- upsert


def upsert_cells(existing: DataFrame, updates: DataFrame,
                 key: Sequence[str] = CELL_KEY) -> DataFrame:
    """Store-write semantics: an update replaces the cell with its key, every
    other existing cell survives.  Keys compare as exact, null-safe values.

    Applying the same updates twice gives the same table.
    """
    key = list(key)
    update_keys = updates.select(*[F.col(k).alias(f"_u{i}") for i, k in enumerate(key)])
    cond = [F.col(k).eqNullSafe(F.col(f"_u{i}")) for i, k in enumerate(key)]
    kept = existing.join(update_keys, cond, "left_anti")
    return kept.unionByName(updates.select(*existing.columns))
