-- Consecutive named versions of a course whose names differ.
WITH named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL),
p AS (
  SELECT course_id, version_year AS to_year, course_name AS new_name,
         lag(version_year) OVER w AS from_year, lag(course_name) OVER w AS old_name
  FROM named WINDOW w AS (PARTITION BY course_id ORDER BY version_year))
SELECT course_id, from_year, to_year, old_name, new_name FROM p
WHERE from_year IS NOT NULL AND old_name <> new_name
