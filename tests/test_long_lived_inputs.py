"""Folder feeds, late arrivals, reruns and stops: what long-lived inputs do to the jobs."""

import shutil

import pytest

from marklake.operators.additive import fit_additive
from marklake.plans import batch, jobs, store_jobs
from marklake.sources.cells import decode_course_cells, decode_course_staff_cells, decode_grade_cells
from marklake.sources.tables import Tables
from marklake.streaming import marks as streams


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_streams_read_a_folder_that_gains_files(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/grade_records.parquet")
    table = f"{tmp_path}/grade_records.parquet"
    feed.where("grade_centi is null").coalesce(1).write.parquet(table)
    assert streams.stream_current_grades(spark, str(tmp_path)).count() == 0
    feed.where("grade_centi is not null").repartition(3).write.mode("append").parquet(table)
    assert _rows(streams.stream_current_grades(spark, str(tmp_path))) == _rows(jobs.current_grades(spark, str(tmp_path)))


def test_additive_model_reports_that_it_did_not_converge(spark, small_dir):
    with pytest.raises(RuntimeError, match="no solution after 1 iterations"):
        fit_additive(jobs.current_grades(spark, small_dir), max_iter=1)


def test_values_that_end_in_a_newline_are_malformed(spark):
    # Corrupted on purpose for the test.
    cell = "row_key string, family string, qualifier string, value string, written_at timestamp"
    marks = [("2017\n/010000000001/ALG101", "#", "G", "1200", None), ("2017/010000000001/ALG101", "#", "G", "1200\n", None)]
    assert decode_grade_cells(spark.createDataFrame(marks, cell))[0].count() == 0
    assert decode_course_cells(spark.createDataFrame([("ALG/7983\n", "#", "N", "Algebra", None)], cell))[0].count() == 0


def test_course_ids_may_hold_line_breaks(spark):
    # Made-up ids; only the last field of a key is the inverted year.
    cell = "row_key string, family string, qualifier string, value string, written_at timestamp"
    cells = [("AL\nG/7/7983", "#", "N", "Algebra", None), ("\n/7983", "#", "N", "Blank", None), ("AL\nG/7983", "I", "1", "Ada", None)]
    table = spark.createDataFrame(cells, cell)
    assert _rows(decode_course_cells(table)[0]) == [("AL\nG/7", 2016, "Algebra"), ("\n", 2016, "Blank")]
    assert _rows(decode_course_staff_cells(table)[0]) == [("AL\nG", 2016, "1", "Ada")]


def test_transcripts_read_the_feed_once(spark, small_dir):
    plan = jobs.student_transcripts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [year") == 1


def test_store_run_resumes_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    folder = shutil.copytree(small_dir, f"{tmp_path}/in")
    ran, run_job = [], store_jobs.StoreRun.run_job

    def stopping(self, job):
        if job == "store_course_pass_rate" and job not in ran:
            ran.append(job)
            raise OSError("stopped for the test")
        ran.append(job)
        return run_job(self, job)

    monkeypatch.setattr(store_jobs.StoreRun, "run_job", stopping)
    with pytest.raises(OSError):
        store_jobs.store_all_reports(spark, folder)
    assert store_jobs.store_all_reports(spark, folder).count() == 7
    assert ran.count("store_transcripts") == 1 and ran.count("store_student_ranking") == 1


def test_rerun_keeps_rows_it_does_not_rewrite(spark, small_dir):
    got = batch.rerun_all_reports(spark, small_dir).collect()
    assert [r.report for r in got] == list(batch.REPORT_KEYS)
    assert all(r.rows == r.written + r.kept for r in got) and any(r.kept for r in got)
    transcripts = jobs.student_transcripts(spark, small_dir)
    assert got[0].written == transcripts.count() and Tables(spark, small_dir).grade_cells.count() > 0
