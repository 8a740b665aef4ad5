-- In-force #:G cells that cannot be decoded: key shape first, then value.
WITH g AS (
  SELECT row_key, arg_max(value, written_at) AS value, max(written_at) AS written_at
  FROM grade_cells WHERE family = '#' AND qualifier = 'G' GROUP BY row_key),
v AS (
  SELECT *, coalesce(len(parts) = 3 AND regexp_full_match(parts[1], '[0-9]{4}')
                     AND length(parts[2]) >= 12 AND length(parts[3]) > 0, false) AS key_ok,
         regexp_full_match(value, '[0-9]{1,9}') AS value_ok
  FROM (SELECT *, string_split(row_key, '/') AS parts FROM g))
SELECT row_key, value, CASE WHEN NOT key_ok THEN 'key' ELSE 'value' END AS reason
FROM v WHERE NOT (key_ok AND value_ok)
