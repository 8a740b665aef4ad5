-- Typed marks from the in-force #:G cells with a valid key and value.
WITH g AS (
  SELECT row_key, arg_max(value, written_at) AS value, max(written_at) AS written_at
  FROM grade_cells WHERE family = '#' AND qualifier = 'G' GROUP BY row_key),
v AS (
  SELECT *, coalesce(len(parts) = 3 AND regexp_full_match(parts[1], '[0-9]{4}')
                     AND length(parts[2]) >= 12 AND length(parts[3]) > 0, false) AS key_ok,
         regexp_full_match(value, '[0-9]{1,9}') AS value_ok
  FROM (SELECT *, string_split(row_key, '/') AS parts FROM g)),
ok AS (
  SELECT TRY_CAST(parts[1] AS INTEGER) AS year, substr(parts[2], 1, 2) AS semester,
         substr(parts[2], 3, 10) AS student_id, parts[3] AS course_id,
         TRY_CAST(value AS INTEGER) AS grade_centi, written_at
  FROM v WHERE key_ok AND value_ok)
SELECT year, semester, student_id, course_id, grade_centi FROM (
  SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                               ORDER BY written_at DESC, grade_centi DESC) AS rn FROM ok)
WHERE rn = 1
