"""Runnable jobs: one function per report or audit, taking (spark, base_dir).

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Each job reads only the tables it needs, with their declared schemas, and
returns a DataFrame.  Small intermediates that a plan reads twice are
written to the work folder first (see ``session.materialize``); nothing is
collected on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators import current, lookups
from marklake.plans import reports
from marklake.sources.tables import Tables

# Cutoff of the reproducible "as recorded then" reports.
AS_OF_CUTOFF = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _marks(spark: SparkSession, base_dir: str) -> DataFrame:
    return current.marks_in_force(Tables(spark, base_dir).grade_records)


# ---------------------------------------------------------------- marks


def current_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mark in force per key: latest recording, larger mark on a tie."""
    return _marks(spark, base_dir)


def grade_records_as_of(spark: SparkSession, base_dir: str,
                        cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """Marks in force counting only recordings up to ``cutoff``."""
    return current.marks_in_force(Tables(spark, base_dir).grade_records, cutoff)


def grade_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose latest instant carries two different marks."""
    return current.conflicting_marks(Tables(spark, base_dir).grade_records)


def grade_corrections_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose mark changed after its first recording."""
    return current.corrected_marks(Tables(spark, base_dir).grade_records)


# ---------------------------------------------------------------- the seven reports


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(course_id, year) pairs with a mark, read from the feed's key columns only."""
    return current.mark_keys(Tables(spark, base_dir).grade_records, ["course_id", "year"])


def student_transcripts(spark: SparkSession, base_dir: str,
                        lookup: str = reports.BOUNDED) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.student_transcripts(_marks(spark, base_dir), t.course_versions, lookup,
                                       probes=_pairs(spark, base_dir))


def student_transcripts_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_transcripts(spark, base_dir, reports.CEILING)


def semester_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.semester_pass_rate(_marks(spark, base_dir))


def semester_pass_rate_as_of(spark: SparkSession, base_dir: str,
                             cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    return reports.semester_pass_rate(grade_records_as_of(spark, base_dir, cutoff))


def course_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.course_pass_rate(_marks(spark, base_dir), t.course_versions)


def course_year_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.course_year_pass_rate(_marks(spark, base_dir), t.course_versions)


def program_course_averages(spark: SparkSession, base_dir: str,
                            lookup: str = reports.BOUNDED) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.program_course_averages(student_transcripts(spark, base_dir, lookup),
                                           t.student_programs)


def program_course_averages_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    return program_course_averages(spark, base_dir, reports.CEILING)


def instructor_pass_rates(spark: SparkSession, base_dir: str,
                          lookup: str = reports.BOUNDED) -> DataFrame:
    t = Tables(spark, base_dir)
    return reports.instructor_pass_rates(course_year_pass_rate(spark, base_dir),
                                         t.course_staff, lookup)


def instructor_pass_rates_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    return instructor_pass_rates(spark, base_dir, reports.CEILING)


def program_student_ranking(spark: SparkSession, base_dir: str,
                            lookup: str = reports.BOUNDED) -> DataFrame:
    t = Tables(spark, base_dir)
    ids = current.mark_keys(t.grade_records, ["student_id"])
    return reports.program_student_ranking(_marks(spark, base_dir), t.student_programs, lookup,
                                           probes=ids)


def program_student_ranking_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    return program_student_ranking(spark, base_dir, reports.CEILING)


def top_students_per_program(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` best students of every program and year (a top-k report)."""
    t = Tables(spark, base_dir)
    return reports.program_student_ranking(_marks(spark, base_dir), t.student_programs,
                                           limit=top)


# ---------------------------------------------------------------- lookups on their own


def student_ceiling_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each graded student id and the registered student the forward seek lands on."""
    t = Tables(spark, base_dir)
    probes = current.mark_keys(t.grade_records, ["student_id"])
    found = lookups.student_program_ceiling(probes, t.student_programs)
    return found.select("student_id", "matched_student_id", "program",
                        (F.col("matched_student_id") == F.col("student_id")).alias("exact"))


def course_ceiling_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each graded (course, year) and the course version the forward seek lands on."""
    t = Tables(spark, base_dir)
    found = lookups.course_name_ceiling(_pairs(spark, base_dir), t.course_versions)
    return found.select("course_id", "year", "matched_course_id", "matched_version_year",
                        "course_name",
                        (F.col("matched_course_id") == F.col("course_id")).alias("own"))
