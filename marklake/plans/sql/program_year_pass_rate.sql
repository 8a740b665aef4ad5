-- Share of registered students per program and year whose yearly mean passes.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
per AS (
  SELECT p.program, m.year, m.student_id, sum(m.grade_centi) >= 1000 * count(*) AS pass
  FROM marks m JOIN student_programs p ON p.student_id = m.student_id AND p.program IS NOT NULL
  GROUP BY p.program, m.year, m.student_id)
SELECT program, year, CAST(count(*) AS BIGINT) AS students,
       CAST(count(*) FILTER (WHERE pass) AS DOUBLE) / count(*) AS pass_rate
FROM per GROUP BY program, year
