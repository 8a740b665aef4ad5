"""Physical plans: no cartesian products, nested-loop joins or Python UDFs, and
filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from marklake.plans import cell_jobs, jobs, statistics
from marklake.sources import cells
from marklake.sources.tables import Tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas"]

QUERIES = [jobs.student_transcripts, jobs.student_transcripts_ceiling, jobs.semester_pass_rate,
           jobs.course_pass_rate, jobs.course_year_pass_rate, jobs.program_course_averages,
           jobs.instructor_pass_rates, jobs.instructor_pass_rates_ceiling,
           jobs.program_student_ranking, jobs.program_student_ranking_ceiling,
           cell_jobs.decode_grade_cells, cell_jobs.report_cells, statistics.orphan_grades,
           statistics.course_version_staff]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_slow_operators(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, op


def test_cell_filters_pushed_to_scan(spark, small_dir):
    marks, _ = cells.decode_grade_cells(Tables(spark, small_dir).grade_cells)
    text = plan(marks)
    assert "EqualTo(family,#)" in text and "EqualTo(qualifier,G)" in text


def test_scan_reads_only_used_columns(spark, small_dir):
    text = plan(jobs.semester_pass_rate(spark, small_dir))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("course_name" not in line for line in schema_lines)
    assert any("grade_centi" in line and "recorded_at" in line for line in schema_lines)


def test_as_of_cutoff_pushed_to_scan(spark, small_dir):
    text = plan(jobs.grade_records_as_of(spark, small_dir))
    assert "LessThanOrEqual(recorded_at" in text
