-- Course names per version from in-force #:N cells keyed course_id/(9999 - year).
WITH l AS (
  SELECT row_key, arg_max(value, written_at) AS value
  FROM course_cells WHERE family = '#' AND qualifier = 'N' GROUP BY row_key)
SELECT regexp_extract(row_key, '^(.+)/([0-9]{4})$', 1) AS course_id,
       9999 - CAST(regexp_extract(row_key, '^(.+)/([0-9]{4})$', 2) AS INTEGER) AS version_year,
       value AS course_name
FROM l WHERE regexp_full_match(row_key, '(.+)/([0-9]{4})')
