"""A twelve-mark example whose results are worked out by hand, in both lookup modes.

All students, courses, names and marks here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marklake.operators.current import corrected_marks, marks_in_force
from marklake.plans import reports, views
from marklake.schemas import COURSE_STAFF, COURSE_VERSIONS, GRADE_RECORDS, STUDENT_PROGRAMS


def sid(n):
    return f"{n:010d}"


T0 = dt.datetime(2019, 1, 1)
GRADES = [
    (2016, "01", sid(1), "ALG", 1000), (2016, "01", sid(2), "ALG", 999),
    (2016, "01", sid(1), "DB", 1400), (2017, "01", sid(1), "ALG", 800),
    (2017, "01", sid(1), "DB", 1200), (2017, "01", sid(2), "DB", 500),
    (2017, "02", sid(2), "DB", 1500), (2017, "02", sid(3), "NET", 1600),
    (2017, "02", sid(4), "NET", 900), (2018, "01", sid(4), "ALG", 2000),
    (2018, "01", sid(9), "ALG", 0), (2018, "01", sid(4), "ZZZ", 700),
]


@pytest.fixture(scope="module")
def inputs(spark):
    recs = [(*g, T0) for g in GRADES]
    # A superseded recording, a redelivered row and an empty recording must not change anything.
    recs += [(2016, "01", sid(1), "ALG", 400, T0 - dt.timedelta(days=30)),
             (2016, "01", sid(2), "ALG", 999, T0),
             (2017, "01", sid(1), "DB", None, T0 + dt.timedelta(days=30))]
    grades = spark.createDataFrame(recs, GRADE_RECORDS)
    students = spark.createDataFrame([(sid(1), "CS"), (sid(2), "CS"), (sid(4), "MATH")],
                                     STUDENT_PROGRAMS)
    courses = spark.createDataFrame([("ALG", 2016, "Algebra"), ("ALG", 2018, "Linear Algebra"),
                                     ("DB", 2017, "Databases"), ("NET", 2017, "Networks")],
                                    COURSE_VERSIONS)
    staff = spark.createDataFrame([("ALG", 2016, "1", "Ada"), ("NET", 2017, "1", "Bo"),
                                   ("NET", 2017, "2", "Cy"), ("NET", 2017, "3", "Bo")],
                                  COURSE_STAFF)
    return marks_in_force(grades), students, courses, staff


def collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def s(rows):
    return sorted(rows, key=repr)


def test_marks_in_force(inputs):
    marks = inputs[0]
    assert marks.count() == 12
    assert collect(marks.where("student_id = '0000000001' AND year = 2016 AND course_id = 'ALG'")
                   .select("grade_centi")) == [(1000,)]


def test_transcripts(inputs):
    marks, _, courses, _ = inputs
    bounded = collect(reports.student_transcripts(marks, courses))
    assert bounded == s([
        (2016, "01", sid(1), "ALG", "Algebra", 1000), (2016, "01", sid(2), "ALG", "Algebra", 999),
        (2017, "01", sid(1), "ALG", "Algebra", 800), (2017, "01", sid(1), "DB", "Databases", 1200),
        (2017, "01", sid(2), "DB", "Databases", 500), (2017, "02", sid(2), "DB", "Databases", 1500),
        (2017, "02", sid(3), "NET", "Networks", 1600), (2017, "02", sid(4), "NET", "Networks", 900),
        (2018, "01", sid(4), "ALG", "Linear Algebra", 2000),
        (2018, "01", sid(9), "ALG", "Linear Algebra", 0)])
    ceiling = collect(reports.student_transcripts(marks, courses, reports.CEILING))
    assert ceiling == s(bounded + [(2016, "01", sid(1), "DB", "Networks", 1400)])


def test_rates(inputs):
    marks, _, courses, _ = inputs
    assert collect(reports.semester_pass_rate(marks)) == s([
        ("01", 2016, 0.5), ("01", 2017, 0.5), ("01", 2018, 0.5), ("02", 2017, 2 / 3)])
    assert collect(reports.course_pass_rate(marks, courses)) == s([
        ("ALG", "Algebra", 0.5), ("ALG", "Linear Algebra", 0.5), ("DB", "Databases", 2 / 3),
        ("NET", "Networks", 0.5)])
    assert collect(reports.course_year_pass_rate(marks, courses)) == s([
        (2016, "ALG", "Algebra", 0.5), (2017, "DB", "Databases", 2 / 3),
        (2017, "NET", "Networks", 0.5), (2018, "ALG", "Linear Algebra", 0.5)])


def test_program_averages(inputs):
    marks, students, courses, _ = inputs
    got = reports.program_course_averages(reports.student_transcripts(marks, courses), students)
    rows = sorted(collect(got), key=repr)
    want = sorted([("CS", 2016, "ALG", "Algebra", 9.995), ("CS", 2017, "ALG", "Algebra", 8.0),
                   ("CS", 2017, "DB", "Databases", 32 / 3), ("MATH", 2017, "NET", "Networks", 9.0),
                   ("MATH", 2018, "ALG", "Linear Algebra", 20.0),
                   (None, 2017, "NET", "Networks", 16.0),
                   (None, 2018, "ALG", "Linear Algebra", 0.0)], key=repr)
    assert rows == want
    ceiling = reports.program_course_averages(
        reports.student_transcripts(marks, courses, reports.CEILING), students)
    extra = set(collect(ceiling)) - set(collect(got))
    assert extra == {("CS", 2016, "DB", "Networks", 14.0)}


def test_instructor_rates(inputs):
    marks, _, courses, staff = inputs
    rates = reports.course_year_pass_rate(marks, courses)
    bounded = collect(reports.instructor_pass_rates(rates, staff))
    assert bounded == s([("Ada", "ALG", 2016, "Algebra", 0.5),
                         ("Ada", "ALG", 2018, "Linear Algebra", 0.5),
                         ("Bo", "NET", 2017, "Networks", 0.5), ("Cy", "NET", 2017, "Networks", 0.5)])
    ceiling = collect(reports.instructor_pass_rates(rates, staff, reports.CEILING))
    assert ceiling == s(bounded + [("Bo", "DB", 2017, "Databases", 2 / 3),
                                   ("Cy", "DB", 2017, "Databases", 2 / 3)])


def test_nested_views(inputs):
    marks, students, courses, staff = inputs
    averages = reports.program_course_averages(reports.student_transcripts(marks, courses), students)
    got = {(r.program, r.year): r.averages for r in views.average_maps(averages).collect()}
    assert got == {("CS", 2016): {"ALG/Algebra": 9.995}, ("CS", 2017): {"ALG/Algebra": 8.0, "DB/Databases": 32 / 3},
                   ("MATH", 2017): {"NET/Networks": 9.0}, ("MATH", 2018): {"ALG/Linear Algebra": 20.0},
                   (None, 2017): {"NET/Networks": 16.0}, (None, 2018): {"ALG/Linear Algebra": 0.0}}
    rates = reports.instructor_pass_rates(reports.course_year_pass_rate(marks, courses), staff)
    assert {r.instructor: r.rates for r in views.instructor_maps(rates).collect()} == {
        "Ada": {"ALG/2016/Algebra": 0.5, "ALG/2018/Linear Algebra": 0.5},
        "Bo": {"NET/2017/Networks": 0.5}, "Cy": {"NET/2017/Networks": 0.5}}


def test_ranking(inputs):
    marks, students, _, _ = inputs
    bounded = collect(reports.program_student_ranking(marks, students))
    assert bounded == s([("CS", 2016, 0, sid(1), 12.0), ("CS", 2016, 1, sid(2), 9.99),
                         ("CS", 2017, 0, sid(1), 10.0), ("CS", 2017, 1, sid(2), 10.0),
                         ("MATH", 2017, 0, sid(4), 9.0), ("MATH", 2018, 0, sid(4), 13.5)])
    ceiling = set(collect(reports.program_student_ranking(marks, students, reports.CEILING)))
    assert ceiling - set(bounded) == {("MATH", 2017, 0, sid(3), 16.0), ("MATH", 2017, 1, sid(4), 9.0)}
    assert set(bounded) - ceiling == {("MATH", 2017, 0, sid(4), 9.0)}


def test_exact_mean_passes(spark):
    recs = [(2020, "01", sid(7), c, g, T0) for c, g in [("A", 801), ("B", 804), ("C", 1395)]]
    marks = marks_in_force(spark.createDataFrame(recs, GRADE_RECORDS))
    assert collect(reports.semester_pass_rate(marks)) == [("01", 2020, 1.0)]
    ranked = reports.program_student_ranking(
        marks, spark.createDataFrame([(sid(7), "X")], STUDENT_PROGRAMS))
    assert collect(ranked.select("avg_grade")) == [(10.0,)]


def test_empty_marks_give_empty_reports(spark, inputs):
    _, students, courses, staff = inputs
    marks = marks_in_force(spark.createDataFrame([], GRADE_RECORDS))
    tr = reports.student_transcripts(marks, courses)
    assert tr.count() == 0
    assert reports.semester_pass_rate(marks).count() == 0
    assert reports.program_course_averages(tr, students).count() == 0
    assert reports.instructor_pass_rates(reports.course_year_pass_rate(marks, courses),
                                         staff).count() == 0
    assert reports.program_student_ranking(marks, students).columns == reports.RANKING_COLUMNS
    assert F is not None


def test_reports_of_shared_totals_equal_those_of_the_marks(spark, inputs):
    _, students, courses, _ = inputs
    # Null keys, a key whose only mark has no time (so its mark is null), and repeated rows.
    recs = [(*g, T0) for g in GRADES] + [(*GRADES[0], T0), (None, "01", sid(1), "ALG", 300, T0), (2017, None, sid(2), "DB", 700, T0),
                                         (2017, "01", None, "DB", 1300, T0), (2017, "01", sid(1), None, 100, T0),
                                         (2018, "02", sid(4), "ALG", 900, None)]
    marks = marks_in_force(spark.createDataFrame(recs, GRADE_RECORDS))
    terms, years = reports.student_terms(marks), reports.course_years(marks)
    for report, totals, table in [(reports.semester_pass_rate, terms, []), (reports.course_pass_rate, years, [courses]),
                                  (reports.course_year_pass_rate, years, [courses]),
                                  (reports.program_student_ranking, terms, [students])]:
        assert collect(report(totals, *table, summed=True)) == collect(report(marks, *table)) != []


def test_earlier_marks_equal_those_at_the_cutoff(spark):
    late, key = T0 + dt.timedelta(days=1), ["year", "semester", "student_id", "course_id"]
    # Corrected, tied, emptied, untimed, repeated and late recordings, and a null key.
    recs = [(2018, "01", sid(n), "ALG", grade, at) for n, grade, at in [
        (1, 500, T0), (1, 700, late), (2, 500, T0), (2, 600, T0), (3, 800, T0), (3, None, T0), (3, None, late), (4, 900, None),
        (5, 900, None), (5, 400, T0), (6, 300, late), (7, 100, T0), (7, 100, T0)]] + [(None, "01", sid(8), None, 200, T0)]
    feed = spark.createDataFrame(recs, GRADE_RECORDS)
    both = marks_in_force(feed, earlier=T0)
    assert collect(both.drop("earlier_grade")) == collect(marks_in_force(feed))
    assert collect(both.where("earlier_grade is not null").select(*key, "earlier_grade")) == collect(
        marks_in_force(feed, T0).select(*key, "grade_centi"))


def test_corrected_marks_of_odd_recordings(spark):
    late = T0 + dt.timedelta(days=1)
    recs = [(2018, "01", sid(n), course, grade, at) for n, course, grade, at in [
        (1, "ALG", 500, T0), (1, "ALG", 700, late), (1, "ALG", 700, late),      # corrected, then sent again
        (2, "ALG", 600, T0), (2, "ALG", 500, T0),                              # two marks at one instant
        (3, "ALG", 800, T0), (3, "ALG", 800, late),                            # the same mark again
        (4, "ALG", 800, T0), (4, "ALG", None, late),                           # an empty recording
        (5, "ALG", 400, None), (5, "ALG", 300, T0),                            # a recording without a time
        (6, None, 100, T0), (6, None, 200, late), (6, None, 100, late + dt.timedelta(days=1))]]  # no course, changed back
    assert collect(corrected_marks(spark.createDataFrame(recs, GRADE_RECORDS)).drop("year", "semester")) == s([
        (sid(1), "ALG", 2, 500, 700, T0, late), (sid(2), "ALG", 2, 500, 600, T0, T0), (sid(5), "ALG", 2, 400, 300, None, T0),
        (sid(6), None, 3, 100, 100, T0, late + dt.timedelta(days=1))])
