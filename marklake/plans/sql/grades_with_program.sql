-- Marks in force labelled with the student's program (null when unknown).
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT m.year, m.semester, m.student_id, m.course_id, m.grade_centi, p.program
FROM marks m LEFT JOIN student_programs p ON p.student_id = m.student_id
