"""Streams fed in shuffled pieces, stopped and restarted, end where the batch jobs do."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marklake.operators.current import marks_in_force
from marklake.plans import reports
from marklake.sources.tables import scan_table
from marklake.streaming.marks import MarkStreamJob, mark_stream

from helpers import assert_same_rows


def split_feed(src_dir, pieces, seed):
    table = pq.read_table(f"{src_dir}/grade_records.parquet")
    order = np.random.default_rng(seed).permutation(table.num_rows)
    folder = tempfile.mkdtemp(prefix="feed-")
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.take(order[i::pieces]), path)
        paths.append(path)
    return folder, paths


@pytest.fixture(scope="module")
def feed(small_dir):
    folder, paths = split_feed(small_dir, 6, seed=11)
    staging = tempfile.mkdtemp(prefix="feed-later-")
    # Hold back the last two pieces to arrive after a restart.
    for p in paths[4:]:
        os.replace(p, os.path.join(staging, os.path.basename(p)))
    return folder, staging


def run_in_two_sessions(spark, feed, job):
    folder, staging = feed
    job.run(mark_stream(spark, folder, "part-*.parquet", 1))
    for name in sorted(os.listdir(staging)):
        os.replace(os.path.join(staging, name), os.path.join(folder, name))
    # A new job over the same folder, as after a restart; a third start finds nothing new and changes nothing.
    for _ in range(2):
        job = MarkStreamJob(spark, job.root, job.report)
        job.run(mark_stream(spark, folder, "part-*.parquet", 1))
    return job


def test_stream_marks_and_term_rates_after_restart(spark, small_dir, feed):
    job = run_in_two_sessions(spark, feed, MarkStreamJob(spark, tempfile.mkdtemp(prefix="stream-"), reports.semester_pass_rate))
    batch_marks = marks_in_force(scan_table(spark, small_dir, "grade_records"))
    assert_same_rows(job.current().toPandas().sort_index(axis=1),
                     batch_marks.toPandas().sort_index(axis=1))
    assert_same_rows(job.result().toPandas(), reports.semester_pass_rate(batch_marks).toPandas())


def test_streamed_ranking_in_pieces_equals_batch(spark, small_dir):
    folder, _ = split_feed(small_dir, 4, seed=9)
    programs = scan_table(spark, small_dir, "student_programs")
    job = MarkStreamJob(spark, tempfile.mkdtemp(prefix="stream-rank-"), lambda marks: reports.program_student_ranking(marks, programs))
    job.run(mark_stream(spark, folder, "part-*.parquet", 1))
    want = reports.program_student_ranking(marks_in_force(scan_table(spark, small_dir, "grade_records")), programs)
    assert_same_rows(job.result().toPandas(), want.toPandas())


def test_batch_stopped_in_its_report_is_replayed(spark, small_dir):
    folder, _ = split_feed(small_dir, 3, seed=5)
    batches = []

    def report(marks):
        batches.append(1)
        if len(batches) == 2:
            raise RuntimeError("stopped for the test")
        return reports.semester_pass_rate(marks)

    job = MarkStreamJob(spark, tempfile.mkdtemp(prefix="stream-replay-"), report)
    with pytest.raises(StreamingQueryException):
        job.run(mark_stream(spark, folder, "part-*.parquet", 1))
    job.run(mark_stream(spark, folder, "part-*.parquet", 1))
    want = marks_in_force(scan_table(spark, small_dir, "grade_records"))
    assert_same_rows(job.result().toPandas(), reports.semester_pass_rate(want).toPandas())
    assert_same_rows(job.current().toPandas().sort_index(axis=1), want.toPandas().sort_index(axis=1))


def test_reports_of_empty_feeds_are_empty(spark, small_dir, tmp_path):
    job = MarkStreamJob(spark, str(tmp_path / "state"), reports.semester_pass_rate)
    assert job.result().count() == job.current().count() == 0
    scan_table(spark, small_dir, "grade_records").limit(0).write.parquet(str(tmp_path / "grade_records.parquet"))
    job.run(mark_stream(spark, str(tmp_path)))
    assert job.result().count() == job.current().count() == 0


def test_batches_keep_no_rows_in_worker_memory_and_touch_only_their_years(spark, small_dir, tmp_path):
    job = MarkStreamJob(spark, str(tmp_path / "state"), reports.semester_pass_rate)
    feed = tmp_path / "feed"
    records = scan_table(spark, small_dir, "grade_records")
    records.write.parquet(str(feed / "all"))
    job.run(mark_stream(spark, str(feed), "*"))
    before = set(job.current().inputFiles())
    year = records.agg({"year": "max"}).first()[0]
    records.where(f"year = {year}").write.parquet(str(feed / "later"))
    job = MarkStreamJob(spark, job.root, job.report)
    job.run(mark_stream(spark, str(feed), "*"))
    assert {f.split("part=")[1][:4] for f in before ^ set(job.current().inputFiles())} == {str(year)}
    # Rows in force are a stored table, not state that every worker must hold.
    assert not os.path.exists(f"{job.checkpoint}/state")
    want = marks_in_force(records)
    assert_same_rows(job.current().toPandas().sort_index(axis=1), want.toPandas().sort_index(axis=1))
    assert_same_rows(job.result().toPandas(), reports.semester_pass_rate(want).toPandas())


def test_stored_marks_lie_in_key_order(spark, small_dir, tmp_path):
    job = MarkStreamJob(spark, str(tmp_path / "state"))
    job.run(mark_stream(spark, small_dir))
    files = list((tmp_path / "state" / "marks" / "rows").rglob("*.parquet"))
    assert files
    for path in files:
        stored = pq.ParquetFile(path).read(["semester", "student_id", "course_id"]).to_pylist()
        keys = [tuple(row.values()) for row in stored]
        assert keys == sorted(keys)
