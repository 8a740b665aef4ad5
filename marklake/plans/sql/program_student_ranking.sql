-- Students ranked from 0 per program and year by exact yearly mean, ties by student_id.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
means AS (
  SELECT year, student_id, CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade
  FROM marks GROUP BY year, student_id)
SELECT p.program, m.year,
       CAST(row_number() OVER (PARTITION BY p.program, m.year
                               ORDER BY m.avg_grade DESC, m.student_id) - 1 AS INTEGER) AS position,
       m.student_id, m.avg_grade
FROM means m JOIN student_programs p ON p.student_id = m.student_id AND p.program IS NOT NULL
