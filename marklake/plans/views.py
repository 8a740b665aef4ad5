"""Nested views of the reports: maps and ordered lists, and back to rows.

A nested row holds a whole group, so these are views at the edge; the
reports themselves stay long (one row per entry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators.ranking import collect_ranking
from marklake.operators.reshape import nest_to_map, unnest_map
from marklake.plans import jobs


def _key(*cols: str):
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("/"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def transcript_maps(transcripts: DataFrame) -> DataFrame:
    """One row per student and term: map of ``course_id/course_name`` to mark."""
    return nest_to_map(transcripts, ["year", "semester", "student_id"],
                       _key("course_id", "course_name"), F.col("grade_centi"), "courses")


def average_maps(averages: DataFrame) -> DataFrame:
    """One row per program and year: map of ``course_id/course_name`` to mean."""
    return nest_to_map(averages, ["program", "year"], _key("course_id", "course_name"),
                       F.col("avg_grade"), "averages")


def instructor_maps(rates: DataFrame) -> DataFrame:
    """One row per instructor: map of ``course_id/year/course_name`` to pass rate."""
    return nest_to_map(rates, ["instructor"], _key("course_id", "year", "course_name"),
                       F.col("pass_rate"), "rates")


def ranking_lists(ranked: DataFrame) -> DataFrame:
    """One row per program and year: the ranking as a list ordered by position."""
    return collect_ranking(ranked, ["program", "year"], ["position", "student_id", "avg_grade"])


def transcript_course_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return transcript_maps(jobs.student_transcripts(spark, base_dir))


def program_average_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return average_maps(jobs.program_course_averages(spark, base_dir))


def instructor_course_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return instructor_maps(jobs.instructor_pass_rates(spark, base_dir))


def program_ranking_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking_lists(jobs.program_student_ranking(spark, base_dir))


def transcript_rows_from_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcript maps unnested back to one row per course."""
    return unnest_map(transcript_course_maps(spark, base_dir), ["year", "semester", "student_id"],
                      "courses", "course_key", "grade_centi")
