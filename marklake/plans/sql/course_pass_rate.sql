-- Share of passing marks per course and name, marks matched to the version of their exact year.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL)
SELECT m.course_id, v.course_name,
       CAST(count(*) FILTER (WHERE m.grade_centi >= 1000) AS DOUBLE) / count(*) AS pass_rate
FROM marks m JOIN named v ON m.course_id = v.course_id AND m.year = v.version_year
GROUP BY m.course_id, v.course_name
