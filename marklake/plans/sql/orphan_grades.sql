-- Marks without a registered student or without a named course version in force.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
flags AS (
  SELECT m.year, m.semester, m.student_id, m.course_id, m.grade_centi,
         EXISTS (SELECT 1 FROM student_programs p
                 WHERE p.student_id = m.student_id AND p.program IS NOT NULL) AS student_known,
         EXISTS (SELECT 1 FROM course_versions c
                 WHERE c.course_id = m.course_id AND c.course_name IS NOT NULL
                   AND c.version_year <= m.year) AS course_known
  FROM marks m)
SELECT * FROM flags WHERE NOT student_known OR NOT course_known
