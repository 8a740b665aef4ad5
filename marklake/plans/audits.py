"""Audits across runs, stores and courses: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.functions.expressions import inverted_year, pack_time_int, passed, unpack_int, unpack_time
from marklake.operators.current import marks_in_force
from marklake.operators.lookups import named_versions, registered_programs
from marklake.plans import cell_jobs, jobs
from marklake.plans.encode import cell_key
from marklake.schemas import CELL_KEY, MARK_KEY
from marklake.session import materialize
from marklake.sources.cells import latest_cells, select_cells
from marklake.sources.tables import Tables

#: Column that holds the figure of a report row, where it is not ``pass_rate``.
FIGURES = {"student_transcripts": "grade_centi", "program_course_averages": "avg_grade",
           "program_student_ranking": "position"}


def _ascii_lower(column: str) -> Column:
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def repaired_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marks in force after course ids in the wrong letter case take the catalog's spelling.

    An id unknown to the catalog is replaced if exactly one catalog id differs from it
    in the case of A-Z only.  ``repaired`` is false where an unchanged row says the same.
    """
    t = Tables(spark, base_dir)
    spellings = (t.course_versions.where("course_id is not null")
                 .groupBy(_ascii_lower("course_id").alias("_folded")).agg(F.collect_set("course_id").alias("_known")))
    wrong = (F.size("_known") == 1) & (F.get("_known", F.lit(0)) != F.col("course_id"))
    rows = (t.grade_records.where("grade_centi is not null").withColumn("_folded", _ascii_lower("course_id"))
            .join(spellings, "_folded", "left").withColumn("_wrong", F.coalesce(wrong, F.lit(False)))
            .withColumn("course_id", F.when(F.col("_wrong"), F.get("_known", F.lit(0))).otherwise(F.col("course_id"))))
    recorded = pack_time_int("recorded_at", "grade_centi")
    latest = rows.groupBy(*MARK_KEY).agg(F.max(recorded).alias("_m"),
                                         F.max(F.when(~F.col("_wrong"), recorded)).alias("_unchanged"))
    return latest.select(*MARK_KEY, unpack_int("_m").alias("grade_centi"), unpack_time("_m").alias("recorded_at"),
                         (~F.col("_m").eqNullSafe(F.col("_unchanged"))).alias("repaired"))


def report_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of the reports as published at the cutoff that later marks and corrections changed.

    A figure is named by report, row key and qualifier of its store cell; in rankings it
    is a student's position.  One pass over the feed gives the marks of both runs, and
    both meet in one aggregate, so no figure is joined.
    """
    present = materialize(marks_in_force(Tables(spark, base_dir).grade_records, earlier=jobs.AS_OF_CUTOFF)
                          .drop("recorded_at"), "marks-in-force")
    published = materialize(present.where("earlier_grade is not null")
                            .select(*MARK_KEY, F.col("earlier_grade").alias("grade_centi")), "published-marks")
    figures = None
    for run, marks in (("old_value", published), ("new_value", present)):
        for report, rows in cell_jobs.typed_reports(spark, base_dir, marks).items():
            row_key, qualifier = cell_key(report)
            if report == "program_student_ranking":
                qualifier = F.col("student_id")
            value = F.col(FIGURES.get(report, "pass_rate")).cast("double")
            part = rows.select(F.lit(report).alias("report"), row_key.alias("row_key"), qualifier.alias("qualifier"),
                               F.lit(run == "old_value").alias("published"), value.alias("value"))
            figures = part if figures is None else figures.unionByName(part)
    # A figure has one row a run, so there is nothing to combine before the shuffle.
    return (figures.repartition("row_key", "qualifier").groupBy("report", "row_key", "qualifier")
            .agg(F.max(F.when(F.col("published"), F.col("value"))).alias("old_value"),
                 F.max(F.when(~F.col("published"), F.col("value"))).alias("new_value"))
            .where("old_value != new_value"))


def store_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells that only the typed feeds or only the raw stores have, or that differ as text."""
    t = Tables(spark, base_dir)
    version_key = F.concat("course_id", F.lit("/"), inverted_year("version_year"))
    names, staff = named_versions(t.course_versions), t.course_staff
    feeds = [
        ("grades", cell_jobs.mark_update_cells(jobs.current_grades(spark, base_dir))),
        ("students", registered_programs(t.student_programs).select(
            F.col("student_id").alias("row_key"), F.lit("#").alias("family"), F.lit("P").alias("qualifier"),
            F.col("program").alias("value"))),
        ("courses", names.select(version_key.alias("row_key"), F.lit("#").alias("family"), F.lit("N").alias("qualifier"),
                                 F.col("course_name").alias("value"))),
        ("courses", staff.select(version_key.alias("row_key"), F.lit("I").alias("family"), F.col("slot").alias("qualifier"),
                                 F.col("instructor").alias("value"))),
    ]
    stores = [("grades", select_cells(t.grade_cells, "#", "G")), ("students", select_cells(t.student_cells, "#", "P")),
              ("courses", select_cells(t.course_cells, "#", "N")), ("courses", select_cells(t.course_cells, "I"))]
    both = None
    for side, tables in (("feed", feeds), ("store", [(name, latest_cells(cells)) for name, cells in stores])):
        for name, cells in tables:
            part = cells.select(F.lit(name).alias("store"), *CELL_KEY, F.lit(side).alias("side"), "value")
            both = part if both is None else both.unionByName(part)
    on = {side: F.col("side") == side for side in ("feed", "store")}
    return (both.groupBy("store", *CELL_KEY)
            .agg(*[F.max(F.when(on[side], F.col("value"))).alias(f"{side}_value") for side in on],
                 F.min("side").alias("_first"), F.max("side").alias("_last"))
            .where((F.col("_first") == F.col("_last")) | ~F.col("feed_value").eqNullSafe(F.col("store_value")))
            .drop("_first", "_last"))


def course_preparation_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How students fare in a course by whether they had passed another one before.

    Compares first attempts at ``course_id`` of students who passed ``prior_course_id`` in an
    earlier term with those of all its other students.  The others are never listed: their
    numbers are the course's totals less the prepared students.
    """
    term = F.struct("year", "semester")
    attempts = materialize(
        jobs.current_grades(spark, base_dir).groupBy("student_id", "course_id")
        .agg(F.min(F.struct("year", "semester", passed().alias("passed"))).alias("first"),
             F.min(F.when(passed(), term)).alias("passed_at"))
        .select("student_id", "course_id", F.struct("first.year", "first.semester").alias("tried_at"),
                F.col("first.passed").cast("int").alias("passes"), "passed_at"), "first-attempts")
    totals = attempts.groupBy("course_id").agg(F.count("*").alias("students"), F.sum("passes").alias("all_passes"))
    prior = (attempts.where("passed_at is not null")
             .select("student_id", F.col("course_id").alias("prior_course_id"), F.col("passed_at").alias("prior_at")))
    pairs = (attempts.join(prior, "student_id").where("prior_at < tried_at and prior_course_id != course_id")
             .groupBy("course_id", "prior_course_id").agg(F.count("*").alias("prepared"), F.sum("passes").alias("passes")))
    unprepared = F.col("students") - F.col("prepared")
    return pairs.join(totals, "course_id").select(
        "course_id", "prior_course_id", "prepared", (F.col("passes") / F.col("prepared")).alias("prepared_pass_rate"),
        unprepared.alias("unprepared"),
        F.try_divide(F.col("all_passes") - F.col("passes"), unprepared).alias("unprepared_pass_rate"))
