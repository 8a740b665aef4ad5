"""Decoding the raw store, encoding reports as cells, and reading them back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marklake.plans import encode, jobs
from marklake.schemas import CELLS, REPORT_CELLS
from marklake.sources import cells as cellops

T = dt.datetime(2020, 1, 1)


def test_grade_cell_validation(spark):
    # Made-up raw cells covering each malformed shape.
    rows = [
        ("2017/010000000001/ALG", "#", "G", "1200", T),
        ("2017/010000000001/ALG", "#", "G", "abc", T - dt.timedelta(days=1)),  # superseded
        ("2017/010000000002XYZ/ALG", "#", "G", "900", T),  # extra characters ignored
        ("2017/0112/ALG", "#", "G", "1106", T),  # middle part too short
        ("2017", "#", "G", "273", T),
        ("17/010000000003/ALG", "#", "G", "500", T),
        ("2017/010000000004/", "#", "G", "500", T),
        ("2017/010000000005/ALG", "#", "G", "12.5", T),
        ("2017/010000000006/ALG", "#", "G", " 1200 ", T),
        ("2017/010000000007/ALG", "#", "G", "", T),
        ("2017/010000000008/ALG", "#", "G", "1234567890", T),
        ("2017/010000000009/ALG", "#", "A", "note", T),
        ("２017/010000000010/ALG", "#", "G", "700", T),  # non-ASCII digit
    ]
    marks, rejects = cellops.decode_grade_cells(spark.createDataFrame(rows, CELLS))
    assert sorted(tuple(r) for r in marks.collect()) == [
        (2017, "01", "0000000001", "ALG", 1200), (2017, "01", "0000000002", "ALG", 900)]
    reasons = {r.row_key: r.reason for r in rejects.collect()}
    assert reasons == {
        "2017/0112/ALG": "key", "2017": "key", "17/010000000003/ALG": "key",
        "2017/010000000004/": "key", "２017/010000000010/ALG": "key",
        "2017/010000000005/ALG": "value", "2017/010000000006/ALG": "value",
        "2017/010000000007/ALG": "value", "2017/010000000008/ALG": "value"}


def test_first_cell_reads_other_qualifier(spark):
    # Made-up cells.
    rows = [("k1", "#", "G", "1000", T), ("k1", "#", "A", "x", T), ("k2", "#", "G", "900", T)]
    got = sorted(tuple(r) for r in cellops.first_cells(spark.createDataFrame(rows, CELLS)).collect())
    assert got == [("k1", "#", "A", "x"), ("k2", "#", "G", "900")]


def test_transcripts_round_trip(spark, small_dir):
    tr = jobs.student_transcripts(spark, small_dir)
    cells, left_out = encode.encode_report("student_transcripts", tr)
    back = encode.decode_transcript_cells(cells)
    kept = tr.where(~F.col("course_name").contains("/"))
    assert sorted(back.collect()) == sorted(kept.collect())
    assert left_out.count() == tr.count() - kept.count()


def test_decoder_names_the_bad_row_key(spark):
    # A made-up, deliberately corrupted stored cell.
    bad = spark.createDataFrame([("2017/01/0000000001", "#", "ALG/Algebra", "12x")], REPORT_CELLS)
    with pytest.raises(Exception, match="2017/01/0000000001"):
        encode.decode_transcript_cells(bad).collect()


def test_unicode_names_survive(spark):
    rows = spark.createDataFrame([(2020, "01", "0000000001", "ALG", "Algèbre ", 1500)],
                                 "year int, semester string, student_id string, course_id string, "
                                 "course_name string, grade_centi int")
    cells, _ = encode.encode_report("student_transcripts", rows)
    assert sorted(encode.decode_transcript_cells(cells).collect()) == sorted(rows.collect())


def test_positions_are_numbers_in_lists(spark):
    from marklake.plans.views import ranking_lists
    ranked = spark.createDataFrame([("P", 2020, i, f"{i:02d}", 20.0 - i) for i in range(12)],
                                   "program string, year int, position int, student_id string, "
                                   "avg_grade double")
    (row,) = ranking_lists(ranked).collect()
    assert [e.position for e in row.ranking] == list(range(12))
