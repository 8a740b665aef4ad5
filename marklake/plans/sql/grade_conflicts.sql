-- Keys whose latest instant carries two or more different marks.
WITH r AS (
  SELECT *, max(recorded_at) OVER (PARTITION BY year, semester, student_id, course_id) AS last_at
  FROM grade_records WHERE grade_centi IS NOT NULL)
SELECT year, semester, student_id, course_id, timezone('UTC', recorded_at) AS recorded_at,
       list_sort(list(DISTINCT grade_centi)) AS marks
FROM r WHERE recorded_at = last_at
GROUP BY year, semester, student_id, course_id, recorded_at
HAVING count(DISTINCT grade_centi) >= 2
