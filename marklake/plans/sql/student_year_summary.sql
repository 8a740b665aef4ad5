-- Yearly record of each student.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT year, student_id, CAST(count(*) AS BIGINT) AS marks,
       CAST(count(*) FILTER (WHERE grade_centi >= 1000) AS BIGINT) AS passed_marks,
       CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade,
       max(grade_centi) AS best_grade, min(grade_centi) AS worst_grade
FROM marks GROUP BY year, student_id
