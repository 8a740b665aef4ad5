"""The seven reports, as functions of DataFrames.

``marks`` is always the table of marks in force (one row per key, see
``operators.current.marks_in_force``).  Lookups of course names, staff and
programs follow one of two rules, chosen with ``lookup``:

* ``"bounded"`` (default) stays within the entity: as-of course names,
  as-of staff, exact student programs;
* ``"ceiling"`` reproduces the legacy store's forward seek, which can borrow
  the next course's name or staff or the next student's program.

Jobs that need several reports store ``student_terms`` and ``course_years``
once and pass them, with ``summed``, in place of the marks; the marks
themselves are then read once for each of the two and not for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklake.functions.expressions import PASS_MARK
from marklake.operators import lookups
from marklake.operators.aggregates import (grouped_mean, grouped_pass_rate, member_pass_rate,
                                           member_totals, pass_totals)
from marklake.operators.ranking import rank_in_group
from marklake.operators.reshape import fan_out
from marklake.functions.expressions import exact_mean
from marklake.session import materialize

BOUNDED = "bounded"
CEILING = "ceiling"

TRANSCRIPT_COLUMNS = ["year", "semester", "student_id", "course_id", "course_name", "grade_centi"]
RANKING_COLUMNS = ["program", "year", "position", "student_id", "avg_grade"]


def _check_lookup(lookup: str) -> None:
    if lookup not in (BOUNDED, CEILING):
        raise ValueError(f"lookup must be {BOUNDED!r} or {CEILING!r}, not {lookup!r}")


def student_transcripts(marks: DataFrame, course_versions: DataFrame,
                        lookup: str = BOUNDED, probes: DataFrame | None = None) -> DataFrame:
    """Each mark labelled with the course name in force in its year.

    Marks without a course version (unknown course, or a year before its
    first named version) are dropped; unknown students are kept.  The catalog's
    year spans are joined to the marks, so the feed is read once and the small
    catalog can be broadcast.  Only the forward seek resolves ``probes`` first,
    the distinct (course_id, year) pairs, by default taken from ``marks``.
    """
    _check_lookup(lookup)
    if lookup == BOUNDED:
        spans = lookups.version_periods(lookups.named_versions(course_versions)).withColumnRenamed("course_id", "_course")
        year = F.col("year")
        in_force = (year >= F.col("version_year")) & (F.col("valid_to").isNull() | (year < F.col("valid_to")))
        return marks.join(spans, (F.col("course_id") == F.col("_course")) & in_force).select(*TRANSCRIPT_COLUMNS)
    pairs = (probes if probes is not None else marks).select("course_id", "year")
    names = lookups.course_name_ceiling(pairs, course_versions).select("course_id", "year", "course_name")
    return marks.join(names, ["course_id", "year"]).select(*TRANSCRIPT_COLUMNS)


def student_terms(marks: DataFrame) -> DataFrame:
    """Totals of each student's marks per term: all that semester rates and rankings need."""
    return member_totals(marks, ["year", "semester", "student_id"])


def course_years(marks: DataFrame) -> DataFrame:
    """Marks and passing marks per course and year: all that both course rates need."""
    return pass_totals(marks, ["year", "course_id"])


def semester_pass_rate(marks: DataFrame, summed: bool = False) -> DataFrame:
    """Share of students per term whose mean mark reaches the pass mark."""
    return (member_pass_rate(marks, ["semester", "year"], "student_id", summed=summed)
            .select("semester", "year", "pass_rate"))


def exact_year_matches(marks: DataFrame, course_versions: DataFrame) -> DataFrame:
    """Marks with the name of the course version of exactly their year; others dropped."""
    names = lookups.named_versions(course_versions).select(
        "course_id", F.col("version_year").alias("year"), "course_name")
    return marks.join(names, ["course_id", "year"])


def course_pass_rate(marks: DataFrame, course_versions: DataFrame, summed: bool = False) -> DataFrame:
    """Share of passing marks per course and name over all years; marks match
    the version of exactly their year."""
    matched = exact_year_matches(marks, course_versions)
    return grouped_pass_rate(matched, ["course_id", "course_name"], summed=summed).select(
        "course_id", "course_name", "pass_rate")


def course_year_pass_rate(marks: DataFrame, course_versions: DataFrame, summed: bool = False) -> DataFrame:
    """Share of passing marks per course and year, both semesters pooled."""
    matched = exact_year_matches(marks, course_versions)
    return grouped_pass_rate(matched, ["year", "course_id", "course_name"], summed=summed).select(
        "year", "course_id", "course_name", "pass_rate")


def program_course_averages(transcripts: DataFrame, student_programs: DataFrame) -> DataFrame:
    """Mean mark in points per program, year and course.

    Students without a program row, or with a null program, form one group
    with a null program.  Retakes in both semesters count as two rows.
    """
    programs = student_programs.select("student_id", "program")
    labelled = transcripts.join(programs, "student_id", "left")
    return (grouped_mean(labelled, ["program", "year", "course_id", "course_name"])
            .select("program", "year", "course_id", "course_name", "avg_grade"))


def instructor_pass_rates(course_year_rates: DataFrame, course_staff: DataFrame,
                          lookup: str = BOUNDED) -> DataFrame:
    """Copies each course-year rate to every instructor in force; never re-averaged.

    The rates (one row per course and year) are written once, since both the
    staff lookup and the fan-out read them.
    """
    _check_lookup(lookup)
    course_year_rates = materialize(course_year_rates, "course-year-rates")
    if lookup == BOUNDED:
        staff = lookups.staff_asof(course_year_rates, course_staff)
    else:
        staff = lookups.staff_ceiling(course_year_rates, course_staff)
    staff = staff.select("course_id", "year", "instructors")
    return (fan_out(course_year_rates.join(staff, ["course_id", "year"]), "instructors",
                    "instructor")
            .select("instructor", "course_id", "year", "course_name", "pass_rate"))


def student_year_means(marks: DataFrame, summed: bool = False) -> DataFrame:
    """Integer total, count and exact mean of each student's marks per year."""
    return (member_totals(marks, ["year", "student_id"], summed=summed)
            .withColumn("avg_grade", exact_mean("total", "marks")))


def program_student_ranking(marks: DataFrame, student_programs: DataFrame,
                            lookup: str = BOUNDED, limit: int | None = None,
                            probes: DataFrame | None = None, summed: bool = False) -> DataFrame:
    """Students ranked from 0 within each program and year by their mean over
    all marks of the year; equal means by ascending student_id.

    Marks are summed per student and year before the program lookup, so the
    join and the ranking see one row per student and year; that table is
    written once because the ranking reads it several times.  ``probes``
    (student ids to resolve for the forward seek) default to those of
    ``marks``.
    """
    _check_lookup(lookup)
    means = student_year_means(marks, summed)
    if lookup == BOUNDED:
        programs = lookups.registered_programs(student_programs)
    else:
        ids = (probes if probes is not None else marks).select("student_id")
        programs = lookups.student_program_ceiling(ids, student_programs).select(
            "student_id", "program")
    labelled = materialize(means.join(programs, "student_id"), "student-year-means")
    ranked = rank_in_group(labelled, ["program", "year"], "avg_grade", "student_id",
                           limit=limit)
    return ranked.select(*RANKING_COLUMNS)


__all__ = [
    "BOUNDED", "CEILING", "PASS_MARK", "student_transcripts", "semester_pass_rate",
    "course_pass_rate", "course_year_pass_rate", "program_course_averages",
    "instructor_pass_rates", "program_student_ranking", "student_year_means", "student_terms",
    "course_years",
]
