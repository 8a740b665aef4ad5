-- Yearly pass rate of students grouped by the year of their first mark.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
per AS (
  SELECT student_id, year, sum(grade_centi) >= 1000 * count(*) AS pass
  FROM marks GROUP BY student_id, year),
c AS (SELECT *, min(year) OVER (PARTITION BY student_id) AS cohort FROM per)
SELECT cohort, year, CAST(count(*) AS BIGINT) AS students,
       CAST(count(*) FILTER (WHERE pass) AS DOUBLE) / count(*) AS pass_rate
FROM c GROUP BY cohort, year
