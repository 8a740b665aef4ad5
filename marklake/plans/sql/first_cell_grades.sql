-- Each row's first (family, qualifier) cell, latest version.
WITH l AS (
  SELECT row_key, family, qualifier, arg_max(value, written_at) AS value
  FROM grade_cells GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) AS rn FROM l)
WHERE rn = 1
