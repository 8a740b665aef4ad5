"""Queries without a fixed SQL answer: sketches within their error bounds, the
additive model against a dense solve, the risk model against a majority guess."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marklake.plans import jobs, statistics


def test_quantiles_within_rank_tolerance(spark, medium_dir):
    approx = {(r.course_id, r.year): r for r in
              statistics.approx_course_grade_quantiles(spark, medium_dir).collect()}
    marks = jobs.current_grades(spark, medium_dir).select("course_id", "year", "grade_centi")
    groups = marks.toPandas().groupby(["course_id", "year"])["grade_centi"]
    for key, values in groups:
        v = np.sort(values.to_numpy())
        n = len(v)
        row = approx[key]
        assert row.marks == n
        for q, got in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            lo = np.searchsorted(v, got, "left") + 1
            hi = np.searchsorted(v, got, "right")
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert lo <= target + slack and hi >= target - slack, (key, q, got)


def test_distinct_students_within_bounds(spark, medium_dir):
    approx = {r.course_id: r.students for r in
              statistics.approx_distinct_students_per_course(spark, medium_dir).collect()}
    exact = (jobs.current_grades(spark, medium_dir).groupBy("course_id")
             .agg(F.count_distinct("student_id")).toPandas())
    for cid, n in zip(exact.iloc[:, 0], exact.iloc[:, 1]):
        bound = 2 if n < 40 else 0.05 * n
        assert abs(approx[cid] - n) <= bound, (cid, approx[cid], n)


def test_abilities_match_dense_solution(spark, small_dir):
    got = statistics.course_adjusted_student_means(spark, small_dir).toPandas()
    m = jobs.current_grades(spark, small_dir).select("student_id", "course_id",
                                                     "grade_centi").toPandas()
    students = sorted(m.student_id.unique())
    courses = sorted(m.course_id.unique())
    si = m.student_id.map({s: i for i, s in enumerate(students)}).to_numpy()
    ci = m.course_id.map({c: i for i, c in enumerate(courses)}).to_numpy() + len(students)
    size = len(students) + len(courses)
    h = np.zeros((size, size))
    rhs = np.zeros(size)
    g = m.grade_centi.to_numpy() / 100.0
    for a, b in [(si, si), (ci, ci), (si, ci), (ci, si)]:
        np.add.at(h, (a, b), 1.0)
    h[np.arange(len(students), size), np.arange(len(students), size)] += 1.0
    np.add.at(rhs, si, g)
    np.add.at(rhs, ci, g)
    solution = np.linalg.solve(h, rhs)
    exact = solution[:len(students)]
    effects = statistics.course_difficulty_effects(spark, small_dir).toPandas()
    effects = effects.set_index("course_id").reindex(courses)
    assert np.all(np.abs(effects.effect.to_numpy() - solution[len(students):]) <= 1e-6)
    got = got.set_index("student_id").reindex(students)
    assert np.all(np.abs(got.ability.to_numpy() - exact) <= 1e-4 * np.abs(exact) + 1e-9)
    assert (got.marks.to_numpy() == m.groupby("student_id").size().reindex(students).to_numpy()).all()


def test_risk_model_beats_majority_guess(spark, medium_dir):
    scored = statistics.pass_risk_model(spark, medium_dir).toPandas()
    assert len(scored) > 0
    assert scored.year.min() >= statistics.RISK_FIRST_SCORED_YEAR
    accuracy = (scored.passed == scored.predicted_pass).mean()
    majority = max(scored.passed.mean(), 1 - scored.passed.mean())
    assert accuracy > majority + 0.05
    assert scored.pass_probability.between(0, 1).all()


def test_courses_meet_once_for_all_iterations(spark):
    from marklake.operators.additive import shared_students
    marks = [("s1", "A", 1 / 3), ("s1", "A", 1 / 3), ("s1", "B", 1 / 3), ("s2", "B", 0.5), ("s2", None, 0.5), (None, "A", 0.5), (None, "C", 0.5)]
    got = {(r.course_id, r.other): r.weight for r in
           shared_students(spark.createDataFrame(marks, "student_id string, course_id string, inv_n double")).collect()}
    want = {("A", "A"): 4 / 3 + 0.5, ("A", "B"): 2 / 3, ("B", "A"): 2 / 3, ("B", "B"): 1 / 3 + 0.5,
            ("A", "C"): 0.5, ("C", "A"): 0.5, ("C", "C"): 0.5}
    assert got == pytest.approx(want)
