-- Cells of the typed feeds and of the raw stores that lack a partner or differ as text.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
feed AS (
  SELECT 'grades' AS store, year || '/' || semester || student_id || '/' || course_id AS row_key, '#' AS family,
         'G' AS qualifier, CAST(grade_centi AS VARCHAR) AS value FROM marks
  UNION SELECT 'students', student_id, '#', 'P', program FROM student_programs WHERE program IS NOT NULL
  UNION SELECT 'courses', course_id || '/' || (9999 - version_year), '#', 'N', course_name FROM course_versions
        WHERE course_name IS NOT NULL
  UNION SELECT 'courses', course_id || '/' || (9999 - version_year), 'I', slot, instructor FROM course_staff),
exported AS (
  SELECT 'grades' AS store, * FROM grade_cells WHERE family = '#' AND qualifier = 'G'
  UNION ALL SELECT 'students', * FROM student_cells WHERE family = '#' AND qualifier = 'P'
  UNION ALL SELECT 'courses', * FROM course_cells WHERE family = 'I' OR family = '#' AND qualifier = 'N'),
raw AS (
  SELECT store, row_key, family, qualifier, arg_max(value, written_at) AS value FROM exported GROUP BY ALL)
SELECT store, row_key, family, qualifier, feed.value AS feed_value, raw.value AS store_value
FROM feed FULL JOIN raw USING (store, row_key, family, qualifier)
WHERE feed.value IS DISTINCT FROM raw.value
