"""Jobs over the raw store exports and over report cells: (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.operators import current
from marklake.plans import encode, jobs, reports
from marklake.plans.reports import BOUNDED
from marklake.schemas import CELL_KEY, MARK_KEY
from marklake.session import materialize, scratch_path
from marklake.sources.store import OVERWRITE, TableStore, default_store_root, read_existing
from marklake.sources import cells as cellops
from marklake.sources.tables import Tables


def _store(spark: SparkSession, base_dir: str) -> TableStore:
    return TableStore(spark, default_store_root(spark, base_dir) + "/tables")


def quarantine(spark: SparkSession, base_dir: str, name: str, rejects: DataFrame) -> DataFrame:
    """Writes rows set aside by a job to ``quarantine/<name>`` (replacing the last run's)."""
    return _store(spark, base_dir).write(f"quarantine/{name}", rejects, OVERWRITE)


def decode_grade_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed marks decoded from the raw mark store; invalid cells go to quarantine."""
    marks, rejects = cellops.decode_grade_cells(Tables(spark, base_dir).grade_cells, share=True)
    quarantine(spark, base_dir, "grade_cells", rejects)
    return marks


def grade_cell_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw mark cells in force that cannot be decoded, with the reason."""
    _, rejects = cellops.decode_grade_cells(Tables(spark, base_dir).grade_cells)
    return rejects


def first_cell_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw mark row read by its first cell."""
    return cellops.first_cells(Tables(spark, base_dir).grade_cells)


def decode_course_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named course versions from the raw course store; keys of a wrong shape
    go to quarantine."""
    versions, rejects = cellops.decode_course_cells(Tables(spark, base_dir).course_cells)
    quarantine(spark, base_dir, "course_cells", rejects)
    return versions


def decode_course_staff_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff per course version from the raw course store; keys of a wrong
    shape go to quarantine."""
    staff, rejects = cellops.decode_course_staff_cells(Tables(spark, base_dir).course_cells)
    quarantine(spark, base_dir, "course_staff_cells", rejects)
    return staff


def decode_student_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return cellops.decode_student_cells(Tables(spark, base_dir).student_cells)


def mark_update_cells(marks: DataFrame) -> DataFrame:
    """Marks in force as ``#:G`` cells of the mark store, versioned at recorded_at."""
    row_key = F.concat(F.col("year").cast("string"), F.lit("/"), F.col("semester"),
                       F.col("student_id"), F.lit("/"), F.col("course_id"))
    return marks.select(row_key.alias("row_key"), F.lit("#").alias("family"),
                        F.lit("G").alias("qualifier"),
                        F.col("grade_centi").cast("string").alias("value"),
                        F.col("recorded_at").alias("written_at"))


def merge_records_into_grade_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw mark store with the typed marks in force upserted into it.

    Existing cells are the latest version of each cell, valid or not; each
    mark replaces the cell with its key whatever the timestamps, and all
    other cells are kept.  The merged store is written as a new table version, never over its input.
    """
    t = Tables(spark, base_dir)
    existing = cellops.latest_cells(t.grade_cells).select(*CELL_KEY, "value", "written_at")
    updates = mark_update_cells(jobs.current_grades(spark, base_dir))
    return _store(spark, base_dir).write("grade_store_merged",
                                         cellops.upsert_cells(existing, updates), OVERWRITE)


def typed_reports(spark: SparkSession, base_dir: str, marks: DataFrame | None = None) -> dict[str, DataFrame]:
    """The seven reports over ``marks``, a stored table; by default the marks in force, written first.

    The marks are read three times: for the transcripts and for the totals per
    student and term and per course and year, which give the other reports.
    These three and the course-year rates are written to the work folder because
    more than one report is built on each.
    """
    t = Tables(spark, base_dir)
    if marks is None:
        marks = materialize(current.marks_in_force(t.grade_records).select(*MARK_KEY, "grade_centi"), "marks-in-force")
    transcripts = materialize(reports.student_transcripts(marks, t.course_versions, BOUNDED),
                              "transcripts")
    terms = materialize(reports.student_terms(marks), "student-terms")
    years = materialize(reports.course_years(marks), "course-years")
    rates = materialize(reports.course_year_pass_rate(years, t.course_versions, summed=True), "course-year")
    return {
        "student_transcripts": transcripts,
        "semester_pass_rate": reports.semester_pass_rate(terms, summed=True),
        "course_pass_rate": reports.course_pass_rate(years, t.course_versions, summed=True),
        "course_year_pass_rate": rates,
        "program_course_averages": reports.program_course_averages(transcripts,
                                                                   t.student_programs),
        "instructor_pass_rates": reports.instructor_pass_rates(rates, t.course_staff, BOUNDED),
        "program_student_ranking": reports.program_student_ranking(terms, t.student_programs,
                                                                   BOUNDED, summed=True),
    }


def report_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven reports encoded in the store's cell layout, one row per cell.

    Each report is encoded once; cells and rows left out for a ``/`` in a
    packed course name are written together, and the left-out rows go to
    ``quarantine/report_cells``.
    """
    tagged = None
    for name, rows in typed_reports(spark, base_dir).items():
        part = encode.encode_report_tagged(name, rows).withColumn("report", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    path = scratch_path(spark, "report-cells")
    tagged.write.partitionBy("kind").parquet(path)
    schema = "row_key STRING, family STRING, qualifier STRING, value STRING, report STRING"
    parts = {}
    for kind in ("cell", "left_out"):
        part = read_existing(lambda: spark.read.parquet(f"{path}/kind={kind}"))
        parts[kind] = spark.createDataFrame([], schema) if part is None else part
    quarantine(spark, base_dir, "report_cells",
               parts["left_out"].select("report", "row_key", "qualifier",
                                        F.lit("slash in course_name").alias("reason")))
    return parts["cell"].select("report", "row_key", "family", "qualifier", "value")


def report_cells_left_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows that cannot be packed because their course name holds ``/``.

    Only the reports that pack a course name between other fields are computed.
    """
    computed = typed_reports(spark, base_dir)
    return encode.report_cells({name: rows for name, rows in computed.items() if encode.packs_course_name(name)})[1]


def decode_transcript_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcript cells read back as typed rows (encode, then decode)."""
    cells, _ = encode.encode_report("student_transcripts", jobs.student_transcripts(spark, base_dir))
    return encode.decode_transcript_cells(cells)


def decode_course_year_rate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Course-year rate cells read back as typed rows."""
    cells, _ = encode.encode_report("course_year_pass_rate",
                                    jobs.course_year_pass_rate(spark, base_dir))
    return encode.decode_course_year_rate_cells(cells)
