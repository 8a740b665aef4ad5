-- Marks in force: per key the latest recording, the larger mark on a tie.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT year, semester, student_id, course_id, grade_centi, timezone('UTC', recorded_at) AS recorded_at
FROM marks
