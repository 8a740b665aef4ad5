WITH first AS (
  SELECT year, semester, student_id, course_id, min(recorded_at) AS first_at
  FROM grade_records WHERE grade_centi IS NOT NULL GROUP BY ALL
)
SELECT f.year, f.semester, f.course_id, count(*) AS marks,
       count(*) FILTER (WHERE first_at > ends_at + INTERVAL 1440 HOUR) AS late_marks,
       CAST(floor((epoch_us(max(first_at)) - epoch_us(any_value(ends_at))) / 86400000000) AS INTEGER) AS max_delay_days
FROM first f JOIN academic_terms t ON t.year = f.year AND t.semester = f.semester
GROUP BY f.year, f.semester, f.course_id
HAVING count(*) FILTER (WHERE first_at > ends_at + INTERVAL 1440 HOUR) > 0
