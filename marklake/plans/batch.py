"""All seven reports in one run, each stored as its own table.

The marks in force are computed once and written first; the reports then
read that table instead of re-scanning and re-deduplicating the feed.  It is
read three times: for the transcripts and for the totals per student and term
and per course and year, which give the rates and the ranking.
Transcripts feed the program averages and course-year rates feed the
instructor rates, both read back from their stored tables.  Reports are
written in order, so a failure stops the run with the earlier tables in
place; by default each run replaces a report's earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators.current import marks_in_force
from marklake.plans import reports
from marklake.plans.encode import REPORTS
from marklake.session import materialize, scratch_path
from marklake.sources import cells
from marklake.sources.store import OVERWRITE, UPSERT, TableStore, default_store_root
from marklake.sources.tables import Tables


#: Fields that name a row of each report; a rerun replaces the rows that agree in them.
REPORT_KEYS = {
    "student_transcripts": ["year", "semester", "student_id", "course_id", "course_name"],
    "semester_pass_rate": ["year", "semester"],
    "course_pass_rate": ["course_id", "course_name"],
    "course_year_pass_rate": ["course_id", "year"],
    "program_course_averages": ["program", "year", "course_id", "course_name"],
    "instructor_pass_rates": ["instructor", "course_id", "year", "course_name"],
    "program_student_ranking": ["program", "year", "position"],
}


def _store_reports(store: TableStore, marks: DataFrame, versions: DataFrame, staff: DataFrame,
                   programs: DataFrame, mode: str, lookup: str) -> dict[str, int]:
    """Computes and stores the seven reports in order; rows written by report.

    Program averages and instructor rates read the stored transcripts and rates.
    A report that replaces its table goes straight there; one that is merged
    into stored rows is needed twice and so computed first.
    """
    written = {}

    def write(name: str, report: DataFrame) -> DataFrame:
        if mode == UPSERT:
            report = materialize(report, name)
        stored = store.write(name, report, mode, REPORT_KEYS[name])
        written[name] = (report if mode == UPSERT else stored).count()
        return stored

    transcripts = write("student_transcripts", reports.student_transcripts(marks, versions, lookup))
    terms = materialize(reports.student_terms(marks), "student-terms")
    years = materialize(reports.course_years(marks), "course-years")
    write("semester_pass_rate", reports.semester_pass_rate(terms, summed=True))
    write("course_pass_rate", reports.course_pass_rate(years, versions, summed=True))
    rates = write("course_year_pass_rate", reports.course_year_pass_rate(years, versions, summed=True))
    write("program_course_averages", reports.program_course_averages(transcripts, programs))
    write("instructor_pass_rates", reports.instructor_pass_rates(rates, staff, lookup))
    write("program_student_ranking", reports.program_student_ranking(terms, programs, lookup, summed=True))
    return written


def run_all_reports(spark: SparkSession, base_dir: str, out_root: str,
                    mode: str = OVERWRITE, lookup: str = reports.BOUNDED) -> DataFrame:
    """Computes and stores the seven reports; one row per report with its row count."""
    t = Tables(spark, base_dir)
    store = TableStore(spark, out_root)
    marks = store.write("current_grades", marks_in_force(t.grade_records), OVERWRITE)
    written = _store_reports(store, marks, t.course_versions, t.course_staff, t.student_programs, mode, lookup)
    counts = [(name, store.read(name).count() if mode == UPSERT else written[name]) for name in REPORTS]
    return spark.createDataFrame(counts, "report string, rows long")


def rerun_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports of the typed feeds written onto those of the raw store exports.

    The earlier run is made from the exports, then the seven reports of the typed
    tables replace the rows that agree in the report's key and keep the others.
    One row per report: ``written``, ``kept`` and ``rows`` stored afterwards.
    """
    t = Tables(spark, base_dir)
    store = TableStore(spark, scratch_path(spark, "reruns"))
    marks = cells.decode_grade_cells(t.grade_cells, share=True)[0]
    # Course versions and programs serve several reports, so they are decoded once.
    _store_reports(store, materialize(marks, "marks"),
                   materialize(cells.decode_course_cells(t.course_cells)[0], "course-versions"),
                   cells.decode_course_staff_cells(t.course_cells)[0],
                   materialize(cells.decode_student_cells(t.student_cells), "student-programs"),
                   OVERWRITE, reports.BOUNDED)
    written = _store_reports(store, materialize(marks_in_force(t.grade_records).drop("recorded_at"), "marks"), t.course_versions,
                             t.course_staff, t.student_programs, UPSERT, reports.BOUNDED)
    stored = {name: store.read(name).count() for name in REPORTS}
    return spark.createDataFrame([(name, written[name], stored[name] - written[name], stored[name]) for name in REPORTS],
                                 "report string, written long, kept long, rows long")


def all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the seven reports into the default report folder for ``base_dir``."""
    return run_all_reports(spark, base_dir, default_store_root(spark, base_dir) + "/reports")


def current_grades_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the marks in force as a table and returns it read back.

    The table is replaced on every run; since the rule is deterministic, a
    rerun or a restart after a failure writes the same rows.
    """
    store = TableStore(spark, default_store_root(spark, base_dir) + "/tables")
    return store.write("current_grades", marks_in_force(Tables(spark, base_dir).grade_records),
                       OVERWRITE)
