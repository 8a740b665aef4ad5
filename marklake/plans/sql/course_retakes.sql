-- Students with marks for one course in two or more terms.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1)
SELECT student_id, course_id, CAST(count(*) AS BIGINT) AS attempts,
       arg_min(grade_centi, year * 10 + CAST(semester AS INTEGER)) AS first_grade,
       arg_max(grade_centi, year * 10 + CAST(semester AS INTEGER)) AS last_grade,
       max(grade_centi) AS best_grade, bool_or(grade_centi >= 1000) AS passed_eventually
FROM marks GROUP BY student_id, course_id HAVING count(*) >= 2
