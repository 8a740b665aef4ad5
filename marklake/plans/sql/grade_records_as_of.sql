-- Marks in force counting only recordings up to 2020-01-01 00:00 UTC.
SELECT year, semester, student_id, course_id, grade_centi, timezone('UTC', recorded_at) AS recorded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                               ORDER BY recorded_at DESC, grade_centi DESC) AS rn
  FROM grade_records
  WHERE grade_centi IS NOT NULL AND recorded_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00')
WHERE rn = 1
