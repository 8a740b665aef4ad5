-- Keys recorded with two or more different marks, first and final mark.
WITH p AS (
  SELECT DISTINCT year, semester, student_id, course_id, recorded_at, grade_centi
  FROM grade_records WHERE grade_centi IS NOT NULL),
q AS (
  SELECT *, min(recorded_at) OVER w AS first_at, max(recorded_at) OVER w AS last_at
  FROM p WINDOW w AS (PARTITION BY year, semester, student_id, course_id))
SELECT year, semester, student_id, course_id, CAST(count(*) AS BIGINT) AS recordings,
       min(grade_centi) FILTER (WHERE recorded_at = first_at) AS first_grade,
       max(grade_centi) FILTER (WHERE recorded_at = last_at) AS final_grade,
       timezone('UTC', min(recorded_at)) AS first_recorded_at,
       timezone('UTC', max(recorded_at)) AS last_recorded_at
FROM q GROUP BY year, semester, student_id, course_id
HAVING count(DISTINCT grade_centi) >= 2
