-- First attempts at a course by whether the student had passed another course in an earlier term.
WITH marks AS (
  SELECT year, semester, student_id, course_id, grade_centi, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY year, semester, student_id, course_id
                                 ORDER BY recorded_at DESC, grade_centi DESC) AS rn
    FROM grade_records WHERE grade_centi IS NOT NULL) WHERE rn = 1),
tries AS (
  SELECT student_id, course_id, year || semester AS term, grade_centi >= 1000 AS pass FROM marks
  QUALIFY row_number() OVER (PARTITION BY student_id, course_id ORDER BY year, semester) = 1),
courses AS (SELECT DISTINCT course_id FROM marks),
compared AS (
  SELECT t.course_id, p.course_id AS prior_course_id, t.pass,
         EXISTS (SELECT 1 FROM marks m WHERE m.student_id = t.student_id AND m.course_id = p.course_id
                 AND m.grade_centi >= 1000 AND m.year || m.semester < t.term) AS ready
  FROM tries t JOIN courses p ON p.course_id <> t.course_id)
SELECT course_id, prior_course_id, count(*) FILTER (WHERE ready) AS prepared,
       avg(CAST(pass AS INTEGER)) FILTER (WHERE ready) AS prepared_pass_rate,
       count(*) FILTER (WHERE NOT ready) AS unprepared,
       avg(CAST(pass AS INTEGER)) FILTER (WHERE NOT ready) AS unprepared_pass_rate
FROM compared GROUP BY ALL HAVING prepared > 0
