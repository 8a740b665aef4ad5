-- Each graded (course, year) and the named version the forward seek lands on.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
probes AS (
  SELECT DISTINCT course_id, year, course_id || '/' || lpad(CAST(9999 - year AS VARCHAR), 4, '0') AS k
  FROM marks),
cands AS (
  SELECT DISTINCT course_id AS matched_course_id, version_year AS matched_version_year, course_name,
         course_id || '/' || lpad(CAST(9999 - version_year AS VARCHAR), 4, '0') AS k
  FROM course_versions WHERE course_name IS NOT NULL)
SELECT p.course_id, p.year, c.matched_course_id, c.matched_version_year, c.course_name,
       c.matched_course_id = p.course_id AS own
FROM probes p ASOF JOIN cands c ON p.k <= c.k
