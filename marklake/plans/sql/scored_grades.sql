-- Marks in force in points with an inclusive pass flag.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT year, semester, student_id, course_id, grade_centi, grade_centi / 100.0::DOUBLE AS grade,
       grade_centi >= 1000 AS passed
FROM marks
