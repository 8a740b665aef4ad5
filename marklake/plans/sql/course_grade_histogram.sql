-- Number of marks per whole point per course and year.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT course_id, year, CAST(grade_centi // 100 AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS marks
FROM marks GROUP BY course_id, year, grade_centi // 100
