-- Mean and exact pass flag of every student in every term.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT year, semester, student_id, CAST(count(*) AS BIGINT) AS marks,
       CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade,
       sum(grade_centi) >= 1000 * count(*) AS passed
FROM marks GROUP BY year, semester, student_id
