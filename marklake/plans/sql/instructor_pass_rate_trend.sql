-- Per instructor and year, the pass rate pooled over the marks of the course-years credited to them.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL),
per_course AS (
  SELECT m.year, m.course_id, count(*) AS n, count(*) FILTER (WHERE m.grade_centi >= 1000) AS passes
  FROM marks m JOIN named v ON m.course_id = v.course_id AND m.year = v.version_year
  GROUP BY m.year, m.course_id),
staffed AS (
  SELECT course_id, version_year, list(DISTINCT instructor) AS instructors
  FROM course_staff GROUP BY course_id, version_year),
credited AS (
  SELECT unnest(s.instructors) AS instructor, p.course_id, p.year, p.n, p.passes
  FROM per_course p ASOF JOIN staffed s ON p.course_id = s.course_id AND p.year >= s.version_year)
SELECT instructor, year, CAST(count(DISTINCT course_id) AS BIGINT) AS courses,
       CAST(sum(n) AS BIGINT) AS marks, CAST(sum(passes) AS DOUBLE) / sum(n) AS pass_rate
FROM credited GROUP BY instructor, year
