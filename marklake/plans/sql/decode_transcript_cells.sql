-- Transcripts read back from their cells: the rows whose course name has no '/'.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL),
transcripts AS (
  SELECT m.year, m.semester, m.student_id, m.course_id, v.course_name, m.grade_centi
  FROM marks m ASOF JOIN named v ON m.course_id = v.course_id AND m.year >= v.version_year)
SELECT * FROM transcripts WHERE NOT contains(course_name, '/')
