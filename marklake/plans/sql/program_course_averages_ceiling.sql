-- Program course averages over the forward-seek transcripts.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
cands AS (
  SELECT DISTINCT course_id || '/' || lpad(CAST(9999 - version_year AS VARCHAR), 4, '0') AS k, course_name
  FROM course_versions WHERE course_name IS NOT NULL),
transcripts AS (
  SELECT m.year, m.semester, m.student_id, m.course_id, c.course_name, m.grade_centi
  FROM (SELECT *, course_id || '/' || lpad(CAST(9999 - year AS VARCHAR), 4, '0') AS k FROM marks) m
  ASOF JOIN cands c ON m.k <= c.k)
SELECT p.program, t.year, t.course_id, t.course_name,
       CAST(sum(t.grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade
FROM transcripts t LEFT JOIN student_programs p ON p.student_id = t.student_id
GROUP BY p.program, t.year, t.course_id, t.course_name
