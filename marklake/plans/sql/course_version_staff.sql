-- Every course version with its own staff, or those of the latest earlier staffed version.
WITH keys AS (
  SELECT course_id, version_year FROM course_versions
  UNION SELECT course_id, version_year FROM course_staff),
staffed AS (
  SELECT course_id, version_year, list_sort(list(DISTINCT instructor)) AS instructors
  FROM course_staff GROUP BY course_id, version_year),
found AS (
  SELECT k.course_id, k.version_year, s.version_year AS from_year, s.instructors
  FROM keys k ASOF LEFT JOIN staffed s
    ON k.course_id = s.course_id AND k.version_year >= s.version_year)
SELECT course_id, version_year, coalesce(instructors, []::VARCHAR[]) AS instructors,
       coalesce(from_year < version_year, false) AS inherited
FROM found
