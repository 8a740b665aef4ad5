-- Named course versions with the start of the next named version.
WITH named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL)
SELECT course_id, version_year,
       lead(version_year) OVER (PARTITION BY course_id ORDER BY version_year) AS valid_to,
       course_name
FROM named
