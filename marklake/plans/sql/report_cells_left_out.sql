-- Report rows whose course name holds '/', which cannot be packed into cells.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions
  WHERE course_name IS NOT NULL),
transcripts AS (
  SELECT m.year, m.semester, m.student_id, m.course_id, v.course_name, m.grade_centi
  FROM marks m ASOF JOIN named v ON m.course_id = v.course_id AND m.year >= v.version_year),
course_year_rates AS (
  SELECT DISTINCT m.year, m.course_id, v.course_name
  FROM marks m JOIN named v ON m.course_id = v.course_id AND m.year = v.version_year),
averages AS (
  SELECT DISTINCT p.program, t.year, t.course_id, t.course_name
  FROM transcripts t LEFT JOIN student_programs p ON p.student_id = t.student_id),
staffed AS (
  SELECT course_id, version_year, list(DISTINCT instructor) AS instructors
  FROM course_staff GROUP BY course_id, version_year),
instructor_rates AS (
  SELECT unnest(s.instructors) AS instructor, r.course_id, r.year, r.course_name
  FROM course_year_rates r ASOF JOIN staffed s ON r.course_id = s.course_id AND r.year >= s.version_year)
SELECT 'student_transcripts' AS report, CAST(year AS VARCHAR) || '/' || semester || '/' || student_id AS row_key,
       course_id || '/' || course_name AS qualifier, 'slash in course_name' AS reason
FROM transcripts WHERE contains(course_name, '/')
UNION ALL
SELECT 'course_year_pass_rate', CAST(year AS VARCHAR) || '/' || course_id, 'R', 'slash in course_name'
FROM course_year_rates WHERE contains(course_name, '/')
UNION ALL
SELECT 'program_course_averages', coalesce(program, 'null') || '/' || CAST(year AS VARCHAR),
       course_id || '/' || course_name, 'slash in course_name'
FROM averages WHERE contains(course_name, '/')
UNION ALL
SELECT 'instructor_pass_rates', instructor, course_id || '/' || CAST(year AS VARCHAR) || '/' || course_name,
       'slash in course_name'
FROM instructor_rates WHERE contains(course_name, '/')
