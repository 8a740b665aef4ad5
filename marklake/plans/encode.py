"""The seven reports in the store's cell layout, and decoders of stored cells.

Layouts (row_key | qualifier | value, family always ``#``):

==========================  ===========================  ============================  =====================
report                      row_key                      qualifier                     value
==========================  ===========================  ============================  =====================
student_transcripts         year/semester/student_id     course_id/course_name         grade_centi
semester_pass_rate          semester/year                S                             pass_rate
course_pass_rate            course_name/course_id        G                             pass_rate
course_year_pass_rate       year/course_id               R                             course_name/pass_rate
program_course_averages     program/year                 course_id/course_name         avg_grade
instructor_pass_rates       instructor                   course_id/year/course_name    pass_rate
program_student_ranking     program/year                 position                      student_id/avg_grade
==========================  ===========================  ============================  =====================

A ``/`` inside a packed course name would shift the fields when the cell is
read back, so such rows are left out (and reported) everywhere except in
``course_pass_rate``, whose key is never split again.  A null program is
written as the text ``null``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORTS = [
    "student_transcripts", "semester_pass_rate", "course_pass_rate", "course_year_pass_rate",
    "program_course_averages", "instructor_pass_rates", "program_student_ranking",
]

def _s(c: str) -> Column:
    return F.col(c).cast("string")


def _packed(*cols: Column) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit("/"), c)
    return out


_LAYOUTS: dict[str, tuple[Callable[[], Column], Callable[[], Column], Callable[[], Column], bool]] = {
    "student_transcripts": (lambda: _packed(_s("year"), _s("semester"), _s("student_id")),
                            lambda: _packed(_s("course_id"), _s("course_name")),
                            lambda: _s("grade_centi"), True),
    "semester_pass_rate": (lambda: _packed(_s("semester"), _s("year")),
                           lambda: F.lit("S"), lambda: _s("pass_rate"), False),
    "course_pass_rate": (lambda: _packed(_s("course_name"), _s("course_id")),
                         lambda: F.lit("G"), lambda: _s("pass_rate"), False),
    "course_year_pass_rate": (lambda: _packed(_s("year"), _s("course_id")),
                              lambda: F.lit("R"),
                              lambda: _packed(_s("course_name"), _s("pass_rate")), True),
    "program_course_averages": (lambda: _packed(F.coalesce(_s("program"), F.lit("null")),
                                                _s("year")),
                                lambda: _packed(_s("course_id"), _s("course_name")),
                                lambda: _s("avg_grade"), True),
    "instructor_pass_rates": (lambda: _s("instructor"),
                              lambda: _packed(_s("course_id"), _s("year"), _s("course_name")),
                              lambda: _s("pass_rate"), True),
    "program_student_ranking": (lambda: _packed(_s("program"), _s("year")),
                                lambda: _s("position"),
                                lambda: _packed(_s("student_id"), _s("avg_grade")), False),
}


def packs_course_name(report: str) -> bool:
    """Whether a report packs a course name that could hold ``/`` into a cell field."""
    return _LAYOUTS[report][3]


def cell_key(report: str) -> tuple[Column, Column]:
    """Row key and qualifier of the cell that a report row is stored in."""
    row_key, qualifier, _, _ = _LAYOUTS[report]
    return row_key(), qualifier()


def encode_report(report: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells of one report, and the rows left out for a ``/`` in a packed name.

    Returns ``(cells, left_out)``: cells have row_key, family, qualifier, value;
    left_out has report, row_key, qualifier, reason.
    """
    row_key, qualifier, value, checks_name = _LAYOUTS[report]
    cells = rows.select(row_key().alias("row_key"), F.lit("#").alias("family"),
                        qualifier().alias("qualifier"), value().alias("value"))
    if not checks_name:
        return cells, cells.where(F.lit(False)).select(
            F.lit(report).alias("report"), "row_key", "qualifier",
            F.lit("slash in course_name").alias("reason"))
    slash = F.col("course_name").contains("/")
    kept = rows.where(~slash)
    dropped = rows.where(slash)
    cells = kept.select(row_key().alias("row_key"), F.lit("#").alias("family"),
                        qualifier().alias("qualifier"), value().alias("value"))
    left_out = dropped.select(F.lit(report).alias("report"), row_key().alias("row_key"),
                              qualifier().alias("qualifier"),
                              F.lit("slash in course_name").alias("reason"))
    return cells, left_out


def encode_report_tagged(report: str, rows: DataFrame) -> DataFrame:
    """Cells of one report in a single pass, each tagged with ``kind``:
    ``cell`` for a cell to store, ``left_out`` for a row that cannot be packed.

    Writing this once (partitioned by ``kind``) gives both results without
    computing the report twice.
    """
    row_key, qualifier, value, checks_name = _LAYOUTS[report]
    kind = (F.when(F.col("course_name").contains("/"), F.lit("left_out")).otherwise(F.lit("cell"))
            if checks_name else F.lit("cell"))
    return rows.select(row_key().alias("row_key"), F.lit("#").alias("family"),
                       qualifier().alias("qualifier"), value().alias("value"),
                       kind.alias("kind"))


def report_cells(reports: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Cells of several reports with a ``report`` column, and all left-out rows."""
    cells, left = None, None
    for name in REPORTS:
        if name not in reports:
            continue
        c, lo = encode_report(name, reports[name])
        c = c.select(F.lit(name).alias("report"), "*")
        cells = c if cells is None else cells.unionByName(c)
        left = lo if left is None else left.unionByName(lo)
    return cells, left


def _fail(what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot decode {what} cell with row key "),
                                  F.coalesce(F.col("row_key"), F.lit("<null>"))))


def decode_transcript_cells(cells: DataFrame) -> DataFrame:
    """Typed transcript rows from stored transcript cells.

    The row key splits into year, semester and student; the qualifier splits
    at its first ``/`` into course_id and course_name.  A cell that cannot be
    parsed fails the job with its row key.
    """
    parts = F.split("row_key", "/", -1)
    year = F.get(parts, 0).try_cast("int")
    grade = F.col("value").try_cast("int")
    slash = F.instr("qualifier", "/")
    ok = (F.size(parts) == 3) & year.isNotNull() & (slash > 0) & grade.isNotNull()
    checked = cells.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(_fail("transcript")))
    return (checked.where("_ok")
            .select(year.alias("year"), F.get(parts, 1).alias("semester"),
                    F.get(parts, 2).alias("student_id"),
                    F.substring_index("qualifier", "/", 1).alias("course_id"),
                    F.expr("substr(qualifier, instr(qualifier, '/') + 1)").alias("course_name"),
                    grade.alias("grade_centi")))


def decode_course_year_rate_cells(cells: DataFrame) -> DataFrame:
    """Typed course-year rates from stored cells: key ``year/course_id``,
    value ``course_name/pass_rate`` split at its last ``/``."""
    slash = F.instr("row_key", "/")
    year = F.substring_index("row_key", "/", 1).try_cast("int")
    rate_text = F.substring_index("value", "/", -1)
    rate = rate_text.try_cast("double")
    ok = (slash > 0) & year.isNotNull() & F.col("value").contains("/") & rate.isNotNull()
    checked = cells.withColumn("_ok", F.when(ok, F.lit(True)).otherwise(_fail("course-year rate")))
    name = F.expr("substr(value, 1, length(value) - length(substring_index(value, '/', -1)) - 1)")
    return (checked.where("_ok")
            .select(year.alias("year"),
                    F.expr("substr(row_key, instr(row_key, '/') + 1)").alias("course_id"),
                    name.alias("course_name"), rate.alias("pass_rate")))
