-- Share of students per term whose exact mean reaches 1000.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
per_student AS (
  SELECT semester, year, student_id, sum(grade_centi) >= 1000 * count(*) AS pass
  FROM marks GROUP BY semester, year, student_id)
SELECT semester, year, CAST(count(*) FILTER (WHERE pass) AS DOUBLE) / count(*) AS pass_rate
FROM per_student GROUP BY semester, year
