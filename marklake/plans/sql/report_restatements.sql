-- Figures of the seven reports that differ between the marks known at 2020-01-01 00:00 UTC and those of today.
WITH recorded AS (
  SELECT 'old' AS run, * FROM grade_records WHERE recorded_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
  UNION ALL SELECT 'new', * FROM grade_records),
marks AS (
  SELECT * FROM recorded WHERE grade_centi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run, year, semester, student_id, course_id
                             ORDER BY recorded_at DESC, grade_centi DESC) = 1),
named AS (
  SELECT DISTINCT course_id, version_year, course_name FROM course_versions WHERE course_name IS NOT NULL),
transcripts AS (
  SELECT m.*, v.course_name
  FROM marks m ASOF JOIN named v ON m.course_id = v.course_id AND m.year >= v.version_year),
terms AS (
  SELECT run, semester, year, sum(grade_centi) >= 1000 * count(*) AS pass
  FROM marks GROUP BY run, semester, year, student_id),
matched AS (
  SELECT m.*, v.course_name, CAST(m.grade_centi >= 1000 AS INTEGER) AS pass
  FROM marks m JOIN named v ON m.course_id = v.course_id AND m.year = v.version_year),
rates AS (
  SELECT run, year, course_id, course_name, avg(pass) AS pass_rate FROM matched GROUP BY ALL),
staffed AS (
  SELECT course_id, version_year, list(DISTINCT instructor) AS instructors FROM course_staff GROUP BY ALL),
taught AS (
  SELECT r.*, unnest(s.instructors) AS instructor
  FROM rates r ASOF JOIN staffed s ON r.course_id = s.course_id AND r.year >= s.version_year),
means AS (
  SELECT run, year, student_id, CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*)) AS avg_grade
  FROM marks GROUP BY run, year, student_id),
figures AS (
  SELECT run, 'student_transcripts' AS report, year || '/' || semester || '/' || student_id AS row_key,
         course_id || '/' || course_name AS qualifier, CAST(grade_centi AS DOUBLE) AS value FROM transcripts
  UNION ALL
  SELECT run, 'semester_pass_rate', semester || '/' || year, 'S', avg(CAST(pass AS INTEGER)) FROM terms GROUP BY ALL
  UNION ALL
  SELECT run, 'course_pass_rate', course_name || '/' || course_id, 'G', avg(pass) FROM matched GROUP BY ALL
  UNION ALL
  SELECT run, 'course_year_pass_rate', year || '/' || course_id, 'R', pass_rate FROM rates
  UNION ALL
  SELECT run, 'program_course_averages', coalesce(program, 'null') || '/' || year, course_id || '/' || course_name,
         CAST(sum(grade_centi) AS DOUBLE) / (100 * count(*))
  FROM transcripts LEFT JOIN student_programs USING (student_id) GROUP BY run, program, year, course_id, course_name
  UNION ALL
  SELECT run, 'instructor_pass_rates', instructor, course_id || '/' || year || '/' || course_name, pass_rate FROM taught
  UNION ALL
  SELECT run, 'program_student_ranking', program || '/' || year, student_id,
         row_number() OVER (PARTITION BY run, program, year ORDER BY avg_grade DESC, student_id) - 1
  FROM means JOIN student_programs USING (student_id) WHERE program IS NOT NULL)
SELECT report, row_key, qualifier, o.value AS old_value, n.value AS new_value
FROM (SELECT * FROM figures WHERE run = 'old') o JOIN (SELECT * FROM figures WHERE run = 'new') n
  USING (report, row_key, qualifier)
WHERE o.value <> n.value
