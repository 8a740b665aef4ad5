-- Marks in force after unknown course ids take the only catalog spelling that differs in the case of A-Z.
WITH known AS (SELECT DISTINCT course_id AS id FROM course_versions),
fixes AS (
  SELECT r.course_id, min(k.id) AS fixed
  FROM (SELECT DISTINCT course_id FROM grade_records WHERE course_id NOT IN (SELECT id FROM known)) r
  JOIN known k ON translate(k.id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                = translate(r.course_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY r.course_id HAVING count(*) = 1),
fixed AS (
  SELECT r.year, r.semester, r.student_id, coalesce(f.fixed, r.course_id) AS course_id, r.grade_centi, r.recorded_at,
         f.fixed IS NOT NULL AS repaired
  FROM grade_records r LEFT JOIN fixes f USING (course_id) WHERE r.grade_centi IS NOT NULL)
SELECT year, semester, student_id, course_id, grade_centi, timezone('UTC', recorded_at) AS recorded_at, repaired
FROM fixed
QUALIFY row_number() OVER (PARTITION BY year, semester, student_id, course_id
                           ORDER BY fixed.recorded_at DESC, grade_centi DESC, repaired) = 1
