"""Store jobs and the all-reports run checked against independent DuckDB
computations over the same exports, with packed doubles compared as numbers."""

import math
import tempfile

import pytest
from marklake.plans.reference import reference_sql
from marklake.plans.store_jobs import StoreRun

from helpers import duck


def cte(name: str) -> str:
    return f"{name} AS ({reference_sql(name)})"


EXPECTED = {
    "store_semester_pass_rate": f"""
        WITH {cte('decode_grade_cells')},
        per AS (SELECT semester, year, student_id, sum(grade_centi) >= 1000 * count(*) AS pass
                FROM decode_grade_cells GROUP BY ALL)
        SELECT semester || '/' || CAST(year AS VARCHAR) AS row_key, 'S' AS qualifier,
               CAST(count(*) FILTER (WHERE pass) AS DOUBLE) / count(*) AS num, NULL AS txt
        FROM per GROUP BY semester, year""",
    "store_course_year_pass_rate": f"""
        WITH {cte('decode_grade_cells')}, {cte('decode_course_cells')}
        SELECT CAST(m.year AS VARCHAR) || '/' || m.course_id AS row_key, 'R' AS qualifier,
               CAST(count(*) FILTER (WHERE m.grade_centi >= 1000) AS DOUBLE) / count(*) AS num,
               c.course_name AS txt
        FROM decode_grade_cells m JOIN decode_course_cells c
          ON m.course_id = c.course_id AND m.year = c.version_year
        WHERE NOT contains(c.course_name, '/')
        GROUP BY m.year, m.course_id, c.course_name""",
    "store_student_ranking": f"""
        WITH {cte('decode_grade_cells')}, {cte('decode_student_cells')},
        means AS (SELECT year, student_id, CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS a
                  FROM decode_grade_cells GROUP BY ALL),
        ranked AS (
          SELECT p.program, m.year, m.student_id, m.a,
                 row_number() OVER (PARTITION BY p.program, m.year
                                    ORDER BY m.a DESC, m.student_id) - 1 AS position
          FROM means m JOIN decode_student_cells p ON p.student_id = m.student_id)
        SELECT program || '/' || CAST(year AS VARCHAR) AS row_key,
               CAST(position AS VARCHAR) AS qualifier, a AS num, student_id AS txt
        FROM ranked""",
}


def split_value(job, value):
    if job == "store_semester_pass_rate":
        return float(value), None
    name, _, number = value.rpartition("/")
    return float(number), name


@pytest.fixture(scope="module")
def store_run(spark, small_dir):
    run = StoreRun(spark, small_dir, tempfile.mkdtemp(prefix="store-sql-"))
    run.run_all()
    return run


@pytest.mark.parametrize("job", sorted(EXPECTED))
def test_store_job_matches_sql(store_run, small_dir, job):
    got = {}
    for r in store_run.run_cells(job).collect():
        assert r.family == "#"
        got[(r.row_key, r.qualifier)] = split_value(job, r.value)
    want = {(r[0], r[1]): (r[2], r[3])
            for r in duck(small_dir).execute(EXPECTED[job]).fetchall()}
    assert set(got) == set(want)
    for key, (num, txt) in want.items():
        assert math.isclose(got[key][0], num, rel_tol=1e-12, abs_tol=1e-15), key
        assert got[key][1] == txt, key
