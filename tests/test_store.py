"""The store run: upserts keep stale cells, a restart resumes without duplicates."""

import tempfile

import pytest
from pyspark.sql import functions as F

from marklake.plans.store_jobs import JOB_ORDER, JOB_TABLES, StoreRun
from marklake.schemas import REPORT_CELLS
from marklake.sources.cells import upsert_cells
from marklake.sources.store import TableStore


def table_rows(store, name):
    return sorted((tuple(r) for r in store.read(name).collect()), key=repr)


@pytest.fixture(scope="module")
def uninterrupted(spark, small_dir):
    root = tempfile.mkdtemp(prefix="store-a-")
    run = StoreRun(spark, small_dir, root, run_id="run1")
    counts = {r.job: r.cells for r in run.run_all().collect()}
    return run, counts


def test_counts_equal_cells_written(uninterrupted):
    run, counts = uninterrupted
    assert list(counts) == JOB_ORDER or set(counts) == set(JOB_ORDER)
    for job in JOB_ORDER:
        assert counts[job] == run.store.read(JOB_TABLES[job]).count()
        assert counts[job] > 0


def test_restart_resumes_at_failed_job(spark, small_dir, uninterrupted, monkeypatch):
    ref, ref_counts = uninterrupted
    root = tempfile.mkdtemp(prefix="store-b-")
    failing = StoreRun(spark, small_dir, root, run_id="r")
    original = StoreRun._report

    def broken(self, job):
        if job == "store_program_course_averages":
            raise RuntimeError("stopped for the test")
        return original(self, job)

    monkeypatch.setattr(StoreRun, "_report", broken)
    with pytest.raises(RuntimeError):
        failing.run_all()
    assert failing.done() == set(JOB_ORDER[:4])
    assert not failing.store.exists("program_course_averages")
    monkeypatch.setattr(StoreRun, "_report", original)
    resumed = StoreRun(spark, small_dir, root, run_id="r")
    counts = {r.job: r.cells for r in resumed.run_all().collect()}
    assert counts == ref_counts
    for job in JOB_ORDER:
        assert table_rows(resumed.store, JOB_TABLES[job]) == table_rows(ref.store, JOB_TABLES[job])


def test_rerun_upserts_and_keeps_stale_cells(spark, small_dir):
    root = tempfile.mkdtemp(prefix="store-c-")
    store = TableStore(spark, root)
    # A made-up stale cell from an earlier run that this run does not rewrite.
    stale = spark.createDataFrame([("XX/1999", "#", "S", "0.25")], REPORT_CELLS)
    store.write("semester_pass_rate", stale)
    run = StoreRun(spark, small_dir, root)
    run.run_job("store_semester_pass_rate")
    once = table_rows(store, "semester_pass_rate")
    assert ("XX/1999", "#", "S", "0.25") in once
    StoreRun(spark, small_dir, root).run_job("store_semester_pass_rate")
    assert table_rows(store, "semester_pass_rate") == once


def test_upsert_cells_semantics(spark):
    # Made-up cells.
    existing = spark.createDataFrame([("k", "#", "a", "1"), ("k", "#", "b", "2"),
                                      ("null/2020", "#", "X/y", "3")], REPORT_CELLS)
    updates = spark.createDataFrame([("k", "#", "b", "3"), ("k", "#", "c", "4"),
                                     ("null/2020", "#", "X/y", "5")], REPORT_CELLS)
    merged = upsert_cells(existing, updates)
    want = [("k", "#", "a", "1"), ("k", "#", "b", "3"), ("k", "#", "c", "4"),
            ("null/2020", "#", "X/y", "5")]
    assert sorted(tuple(r) for r in merged.collect()) == sorted(want)
    again = upsert_cells(merged, updates)
    assert sorted(tuple(r) for r in again.collect()) == sorted(want)
    assert F is not None


def test_empty_marks_give_seven_empty_results(spark, small_dir):
    import shutil

    import pyarrow.parquet as pq

    from marklake.plans.batch import run_all_reports

    folder = tempfile.mkdtemp(prefix="empty-inputs-")
    for name in ["student_programs", "student_cells", "course_versions", "course_staff",
                 "course_cells"]:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    for name in ["grade_records", "grade_cells"]:
        table = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(table.slice(0, 0), f"{folder}/{name}.parquet")
    reports = {r.report: r.rows for r in
               run_all_reports(spark, folder, tempfile.mkdtemp(prefix="empty-out-")).collect()}
    assert len(reports) == 7 and set(reports.values()) == {0}
    run = StoreRun(spark, folder, tempfile.mkdtemp(prefix="empty-store-"))
    cells = {r.job: r.cells for r in run.run_all().collect()}
    assert set(cells) == set(JOB_ORDER) and set(cells.values()) == {0}


def test_second_rerun_of_reports_changes_no_table(spark, small_dir):
    from marklake.operators.current import marks_in_force
    from marklake.plans.batch import REPORT_KEYS, _store_reports
    from marklake.sources.store import UPSERT
    from marklake.sources.tables import Tables

    t = Tables(spark, small_dir)
    store = TableStore(spark, tempfile.mkdtemp(prefix="rerun-"))
    # A made-up row of an earlier run, which no later run writes.
    store.write("semester_pass_rate", spark.createDataFrame([("03", 1999, 0.25)], "semester string, year int, pass_rate double"))
    seen = []
    for _ in range(2):
        written = _store_reports(store, marks_in_force(t.grade_records), t.course_versions, t.course_staff, t.student_programs, UPSERT, "bounded")
        seen.append({name: table_rows(store, name) for name in REPORT_KEYS} | {"written": written})
    assert seen[0] == seen[1] and ("03", 1999, 0.25) in seen[1]["semester_pass_rate"]
    assert written["semester_pass_rate"] == len(seen[1]["semester_pass_rate"]) - 1


def test_reports_read_marks_stored_in_key_order(spark, small_dir, tmp_path):
    import pyarrow.parquet as pq
    from marklake.plans.batch import run_all_reports
    run_all_reports(spark, small_dir, str(tmp_path))
    files = list((tmp_path / "current_grades").rglob("*.parquet"))
    assert files
    for path in files:
        keys = [tuple(row.values()) for row in pq.ParquetFile(path).read(["year", "semester", "student_id", "course_id"]).to_pylist()]
        assert keys == sorted(keys)
