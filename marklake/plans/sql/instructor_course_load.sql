-- Number of distinct courses per instructor and year in the instructor pass rates.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL),
course_year_rates AS (
  SELECT m.year, m.course_id, v.course_name,
         CAST(count(*) FILTER (WHERE m.grade_centi >= 1000) AS DOUBLE) / count(*) AS pass_rate
  FROM marks m JOIN named v ON m.course_id = v.course_id AND m.year = v.version_year
  GROUP BY m.year, m.course_id, v.course_name),
staffed AS (
  SELECT course_id, version_year, list_sort(list(DISTINCT instructor)) AS instructors
  FROM (SELECT DISTINCT course_id, version_year, slot, instructor FROM course_staff)
  GROUP BY course_id, version_year)
, rates AS (SELECT unnest(s.instructors) AS instructor, r.course_id, r.year, r.course_name, r.pass_rate
FROM course_year_rates r ASOF JOIN staffed s ON r.course_id = s.course_id AND r.year >= s.version_year)
SELECT instructor, year, CAST(count(DISTINCT course_id) AS BIGINT) AS courses FROM rates GROUP BY instructor, year
