-- Instructors per course version from in-force cells of family I (qualifier = slot).
WITH l AS (
  SELECT row_key, qualifier, arg_max(value, written_at) AS value
  FROM course_cells WHERE family = 'I' GROUP BY row_key, qualifier)
SELECT regexp_extract(row_key, '^(.+)/([0-9]{4})$', 1) AS course_id,
       9999 - CAST(regexp_extract(row_key, '^(.+)/([0-9]{4})$', 2) AS INTEGER) AS version_year,
       qualifier AS slot, value AS instructor
FROM l WHERE regexp_full_match(row_key, '(.+)/([0-9]{4})')
