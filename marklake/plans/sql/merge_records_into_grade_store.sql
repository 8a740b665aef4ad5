-- Latest version of every mark-store cell, with the marks in force upserted as #:G cells.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
upd AS (
  SELECT CAST(year AS VARCHAR) || '/' || semester || student_id || '/' || course_id AS row_key,
         '#' AS family, 'G' AS qualifier, CAST(grade_centi AS VARCHAR) AS value,
         recorded_at AS written_at
  FROM marks),
ex AS (
  SELECT row_key, family, qualifier, arg_max(value, written_at) AS value,
         max(written_at) AS written_at
  FROM grade_cells GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, value, timezone('UTC', written_at) AS written_at FROM upd
UNION ALL
SELECT row_key, family, qualifier, value, timezone('UTC', written_at) AS written_at FROM ex
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.row_key = ex.row_key AND u.family = ex.family
                  AND u.qualifier = ex.qualifier)
